"""Monitor sensor temperatures: run the live monitor, a batch job or a named query."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from degreewatch.catalog import QUERIES
from degreewatch.jobs.backfill import Backfill
from degreewatch.jobs.consolidate import Consolidation
from degreewatch.jobs.incremental import IncrementalTotals
from degreewatch.jobs.reconcile import Reconciliation
from degreewatch.jobs.repair import PayloadRepair
from degreewatch.jobs.retention import RetainedHistory
from degreewatch.jobs.strict import StrictRun
from degreewatch.jobs.takeover import Takeover
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import get_session
from degreewatch.sources.broker import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    Subscription,
    as_text_records,
    read_wire_stream,
)
from degreewatch.sources.tables import (
    RECORD_SCHEMA,
    SCHEMAS,
    WIRE_SCHEMA,
    read_files,
    stream_in_bounded_batches,
)
from degreewatch.streaming import averages, exactly_once, health, logs, window_events
from degreewatch.streaming.doors import (
    DEFAULT_DOOR_TOPIC,
    DEFAULT_LOOK_BACK_SECONDS,
    DoorAlerts,
)
from degreewatch.streaming.job import StreamJob
from degreewatch.streaming.monitor import TemperatureMonitor

logger = logging.getLogger(__name__)

SUCCESS, FAILURE = 0, 1

STREAM_JOBS = {
    "archive": exactly_once.OrderedTopicArchive,
    "unordered-archive": exactly_once.TopicArchive,
    "raw-log": logs.RawRecordLog,
    "reading-log": logs.ReadingLog,
    "closed-windows": window_events.ClosedWindows,
    "notifications": window_events.AlertNotifications,
    "deduplicated-averages": exactly_once.DeduplicatedAverages,
    "watermarked-averages": averages.WatermarkedAverages,
    "moving-averages": averages.MovingAverages,
    "latest-readings": health.LatestReadings,
    "silences": health.SensorSilences,
    "reject-rates": health.RejectRates,
}

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("degreewatch").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    try:
        args.rules = Rules(
            args.window_seconds, args.grace_seconds, args.threshold, args.exact_mean
        )
        return args.run(
            get_session(f"degreewatch {args.command}", dict(args.conf)), args
        )
    except (ValueError, FileNotFoundError, AnalysisException) as mistake:
        logger.error("%s", mistake, exc_info=args.verbose)
    except Exception:
        logger.exception("%s failed", args.command)
    return FAILURE


def monitor(spark: SparkSession, args: argparse.Namespace) -> int:
    """Average a live feed per key and window, and alert when it is too hot."""
    job = TemperatureMonitor(
        spark,
        _get_application_dir(args, "temperature-monitor"),
        args.rules,
        trace=not args.no_trace,
        fail_on_invalid=args.fail_on_invalid,
        echo_lines=args.echo_lines,
    )
    return _run_stream(job, _read_record_stream(spark, args), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run another streaming job on a live feed."""
    kind = STREAM_JOBS[args.job]
    options = _validate_options(kind, forget_after_seconds=args.forget_after_seconds)
    job = kind(spark, _get_application_dir(args, args.job), args.rules, **options)
    return _run_stream(job, _read_record_stream(spark, args), args)


def sites(spark: SparkSession, args: argparse.Namespace) -> int:
    """Average a live feed per site of the device register."""
    sensors = _read_table(spark, args.sensors, "sensors")
    folder = _get_application_dir(args, "sites")
    job = averages.SiteAverages(
        spark, folder, sensors, args.rules, args.forget_after_seconds
    )
    return _run_stream(job, _read_record_stream(spark, args), args)


def doors(spark: SparkSession, args: argparse.Namespace) -> int:
    """Match live alerts with the doors that were opened shortly before."""
    if args.source:
        raise ValueError(
            "doors reads two topics, so it needs --brokers or --wire-source"
        )
    folder = _get_application_dir(args, "doors")
    job = DoorAlerts(
        spark, folder, args.rules, args.topic, args.door_topic, args.look_back_seconds
    )
    return _run_stream(job, _read_raw_stream(spark, args, args.door_topic), args)


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the final averages and alerts from stored records."""
    job = Backfill(spark, args.output, args.rules)
    job.run(_read_sensor_records(spark, args))
    return _output_result(job.alerts.read(), args)


def strict(spark: SparkSession, args: argparse.Namespace) -> int:
    """Process each partition up to its first invalid payload; fail if there is one."""
    job = StrictRun(spark, args.output, args.rules)
    job.run(_read_sensor_records(spark, args))
    _output_result(job.report.read(), args)
    if stopped := job.stopped_partitions():
        logger.error("%d partitions stopped at an invalid payload", stopped)
    return FAILURE if stopped else SUCCESS


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the records that are new since the last load into the stored totals."""
    job = IncrementalTotals(spark, args.output, args.rules)
    _check_columns(spark, args.input, "sensor_records")
    job.load_files(args.input)
    return _output_result(job.totals.read(), args)


def reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge late readings into a backfill's averages and alerts."""
    job = Reconciliation(spark, args.output, args.rules)
    return _output_result(job.run(_read_sensor_records(spark, args)), args)


def repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply repaired payloads to the stored totals and the quarantine."""
    job = PayloadRepair(spark, args.output, args.rules)
    fixes = _read_table(spark, args.fixes, "payload_fixes")
    return _output_result(job.run(_read_sensor_records(spark, args), fixes), args)


def takeover(spark: SparkSession, args: argparse.Namespace) -> int:
    """Continue from the totals that an earlier monitor saved."""
    job = Takeover(spark, args.output, args.rules)
    job.restore(_read_table(spark, args.saves, "saved_totals"))
    job.merge(_read_sensor_records(spark, args))
    return _output_result(job.totals.read(), args)


def consolidate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load stored records, the broker's records and the loggers' history into one table."""
    job = Consolidation(spark, args.output)
    job.run(
        _read_sensor_records(spark, args),
        as_text_records(_read_table(spark, args.wire, "wire_records"), args.topic),
        _read_table(spark, args.history, "reading_history"),
        _read_table(spark, args.sensors, "sensors"),
    )
    return _output_result(job.readings.read(), args)


def retain(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the loggers' new readings, and fold all before a cutoff into daily totals."""
    job = RetainedHistory(spark, args.output)
    job.load(_read_table(spark, args.input, "reading_history"), args.cutoff)
    return _output_result(job.read(), args)


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query on the tables of a data folder."""
    function = QUERIES[args.name]
    rules = None if args.rules == DEFAULT_RULES else args.rules
    options = _validate_options(
        function, rules=rules, output=args.output, cutoff=args.cutoff
    )
    return _output_result(function(spark, args.data, **options), args)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="degreewatch", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="also log debugging lines"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        run: Command, *option_sets: argparse.ArgumentParser, ruled: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            parents=[*option_sets, _rule_options()] if ruled else list(option_sets),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run, **asdict(DEFAULT_RULES))
        return command

    live = _stream_options()
    retention = _retention_options()
    batch = _batch_options()
    result = _result_options()

    add(monitor, live, _monitor_options())
    add(stream, live, retention).add_argument("job", choices=STREAM_JOBS)
    add(sites, live, retention).add_argument(
        "--sensors", required=True, help="the device register"
    )
    command = add(doors, live)
    command.add_argument(
        "--door-topic", default=DEFAULT_DOOR_TOPIC, help="default %(default)s"
    )
    command.add_argument(
        "--look-back-seconds", type=int, default=DEFAULT_LOOK_BACK_SECONDS
    )

    for run in (backfill, strict, load, reconcile):
        add(run, batch, result)
    add(repair, batch, result).add_argument(
        "--fixes", required=True, help="the log of fixes"
    )
    add(takeover, batch, result).add_argument(
        "--saves", required=True, help="the saved totals"
    )

    command = add(consolidate, batch, result, ruled=False)
    command.add_argument("--wire", required=True, help="stored wire records")
    command.add_argument("--topic", default=DEFAULT_TOPIC, help="default %(default)s")
    command.add_argument("--history", required=True, help="the loggers' readings")
    command.add_argument("--sensors", required=True, help="the device register")

    command = add(retain, _batch_options("the loggers' readings"), result, ruled=False)
    command.add_argument(
        "--cutoff", type=_instant, required=True, help="ISO time to keep from"
    )

    command = add(query, result)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--data", required=True, help="folder with the tables, as NAME.parquet"
    )
    command.add_argument(
        "--output", help="folder for the tables or model that the query stores"
    )
    command.add_argument(
        "--cutoff", type=_instant, help="ISO time that ends training or expiry"
    )
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    return parser


def _rule_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    rules = options.add_argument_group("rules")
    whole_number = {"type": int, "metavar": "N", "help": "default %(default)s"}
    rules.add_argument(
        "--window-seconds", default=DEFAULT_RULES.window_seconds, **whole_number
    )
    rules.add_argument(
        "--grace-seconds", default=DEFAULT_RULES.grace_seconds, **whole_number
    )
    rules.add_argument("--threshold", default=DEFAULT_RULES.threshold, **whole_number)
    rules.add_argument(
        "--exact-mean", action="store_true", help="do not truncate averages"
    )
    return options


def _monitor_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--no-trace", action="store_true", help="skip the per-record logs"
    )
    options.add_argument(
        "--fail-on-invalid", action="store_true", help="fail at a bad payload"
    )
    options.add_argument(
        "--echo-lines", type=int, default=20, help="lines to show per flush"
    )
    return options


def _stream_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--output", required=True, help="folder with a subfolder per application"
    )
    options.add_argument("--application-id", help="a restart under the same id resumes")
    options.add_argument(
        "--flush-seconds", type=int, default=30, help="time between micro-batches"
    )
    options.add_argument(
        "--once", action="store_true", help="stop at the feed's present end"
    )

    feed = options.add_argument_group("feed")
    origin = feed.add_mutually_exclusive_group()
    origin.add_argument(
        "--brokers", default=DEFAULT_BROKERS, help=f"default {DEFAULT_BROKERS}"
    )
    origin.add_argument(
        "--source", help="read text records from files that arrive in offset order"
    )
    origin.add_argument(
        "--wire-source", help="read such files of raw wire records instead"
    )
    feed.add_argument(
        "--batch-bytes", type=int, help="of files per batch; default 128 MB per core"
    )
    feed.add_argument("--topic", default=DEFAULT_TOPIC, help=f"default {DEFAULT_TOPIC}")
    feed.add_argument(
        "--truststore",
        default=os.environ.get("TRUSTSTORE_LOCATION"),
        help="turns TLS on; default $TRUSTSTORE_LOCATION, password from $TRUSTSTORE_PASSWORD",
    )
    feed.add_argument(
        "--client-config", type=Path, help="file of NAME=VALUE client settings"
    )
    return options


def _retention_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--forget-after-seconds",
        type=int,
        help="close moving or site windows this long after",
    )
    return options


def _batch_options(
    what: str = "stored text records, or an archive",
) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--input", required=True, help=what)
    options.add_argument("--output", required=True, help="folder for the job's tables")
    return options


def _result_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--export", help="new folder for the result, which is else previewed"
    )
    return options


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name.strip(), value.strip()


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _validate_options(target: Callable, **options: object) -> dict[str, object]:
    """The options that were given. One that the target would ignore is an error."""
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(target).parameters.keys():
        raise ValueError(f"{target.__name__} takes no {' or '.join(sorted(unknown))}")
    return given


def _get_application_dir(args: argparse.Namespace, default_id: str) -> str:
    return f"{args.output.rstrip('/')}/{args.application_id or default_id}"


def _check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Refuse files that do not hold a table. Spark would read a column that they lack as null."""
    table = read_files(spark, path, SCHEMAS[name])
    for file in table.inputFiles()[:1]:
        if missing := set(table.columns) - set(
            spark.read.parquet(unquote(file)).columns
        ):
            raise ValueError(
                f"{path} is not {name}: it lacks {', '.join(sorted(missing))}"
            )


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    _check_columns(spark, path, name)
    return read_files(spark, path, SCHEMAS[name])


def _read_sensor_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _read_table(spark, args.input, "sensor_records")


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.export:
        result.write.parquet(args.export)
    else:
        result.show(truncate=80)
    return SUCCESS


def build_subscription(args: argparse.Namespace) -> Subscription:
    """The broker settings of a streaming command. Secrets come from the environment or a file."""
    lines = (
        args.client_config.read_text("utf-8").splitlines() if args.client_config else []
    )
    settings = (
        _setting(line) for line in map(str.strip, lines) if line and line[0] != "#"
    )
    return Subscription(
        brokers=args.brokers,
        topic=args.topic,
        truststore=args.truststore,
        truststore_password=os.environ.get("TRUSTSTORE_PASSWORD"),
        client_settings=dict(settings),
    )


def _read_record_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source:
        return stream_in_bounded_batches(
            spark, args.source, RECORD_SCHEMA, args.batch_bytes
        )
    return as_text_records(_read_raw_stream(spark, args), args.topic)


def _read_raw_stream(
    spark: SparkSession, args: argparse.Namespace, *more_topics: str
) -> DataFrame:
    if args.wire_source:
        return stream_in_bounded_batches(
            spark, args.wire_source, WIRE_SCHEMA, args.batch_bytes
        )
    return read_wire_stream(spark, build_subscription(args), *more_topics)


def _run_stream(job: StreamJob, records: DataFrame, args: argparse.Namespace) -> int:
    """Run a job until its feed ends, it fails, or the process is asked to stop."""
    interval = f"{args.flush_seconds} seconds"
    trigger = {"availableNow": True} if args.once else {"processingTime": interval}

    stop_requested = threading.Event()
    handlers = {
        number: signal.signal(number, lambda *_: stop_requested.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        running = job.start(records, **trigger)
        logger.info("streaming into %s", job.folder)
        while not running.awaitTermination(0.5):
            if stop_requested.is_set():
                _stop_gracefully(running)
                break
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)
    return SUCCESS


def _stop_gracefully(running: StreamingQuery) -> None:
    """Let the current micro-batch finish. Should the next have begun, a restart repeats it."""
    logger.info("stopping after the current batch")

    def last_finished() -> str | None:
        progress = running.lastProgress
        return progress and progress["timestamp"]

    at_request = last_finished()
    while running.status["isTriggerActive"] and last_finished() == at_request:
        if running.awaitTermination(0.2):
            break
    running.stop()
