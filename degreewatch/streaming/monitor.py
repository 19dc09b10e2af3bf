"""The streaming temperature monitor: decode, average per key and window, and alert."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.functions.messages import (
    format_alert_message,
    format_alert_trace,
    format_average,
)
from degreewatch.operators.decoding import (
    add_detail_columns,
    filter_keyed_readings,
    rejects,
    validate,
)
from degreewatch.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    assign_windows,
    finalize_windows,
)
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.fan_out import cached, run_together
from degreewatch.sinks.tables import BatchLog
from degreewatch.sources.broker import DEFAULT_TOPIC, Subscription, subscribe
from degreewatch.sources.replay import Replay
from degreewatch.sources.tables import read_table
from degreewatch.streaming.job import StreamJob
from degreewatch.streaming.logs import (
    RAW_LINE_SCHEMA,
    READING_LINE_SCHEMA,
    format_raw_lines,
    format_reading_lines,
)
from degreewatch.streaming.open_windows import OpenWindows

logger = logging.getLogger(__name__)

AVERAGE_LOG_SCHEMA = (
    f"partition_id BIGINT, {schemas.AVERAGE_SCHEMA}, added_sum BIGINT, added_count BIGINT,"
    " is_open BOOLEAN, line STRING"
)
ALERT_LOG_SCHEMA = (
    f"partition_id BIGINT, {schemas.ALERT_SCHEMA}, trace STRING, message STRING"
)


class InvalidPayloadError(RuntimeError):
    """Raised when a batch contains an invalid payload and ``fail_on_invalid`` is enabled."""


class TemperatureMonitor(StreamJob):
    """Reads the records once, in offset order per partition, and fans out to five logs.

    Every micro-batch appends the new state of each updated window to ``averages``, and also to
    ``alerts`` if it is above the threshold. Alerts are never retracted. Invalid records go to
    ``quarantine``, and ``raw_log`` and ``reading_log`` trace the input.

    Args:
        trace: Whether to write ``raw_log`` and ``reading_log``, which are as large as the input.
        fail_on_invalid: Whether to fail on an invalid payload, before any of its batch is written.
        echo_lines: Maximum number of average lines and of alerts per batch to also send to the
            application logger. The stored logs are always complete.
    """

    stores_verdicts = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        trace: bool = True,
        fail_on_invalid: bool = False,
        echo_lines: int = 0,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.trace = trace
        self.fail_on_invalid = fail_on_invalid
        self.echo_lines = echo_lines
        self.raw_log = BatchLog(spark, f"{folder}/raw_log", RAW_LINE_SCHEMA)
        self.reading_log = BatchLog(spark, f"{folder}/reading_log", READING_LINE_SCHEMA)
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", schemas.QUARANTINE_SCHEMA
        )
        self.averages = BatchLog(spark, f"{folder}/averages", AVERAGE_LOG_SCHEMA)
        self.alerts = BatchLog(spark, f"{folder}/alerts", ALERT_LOG_SCHEMA)
        self.open_windows = OpenWindows(spark, folder, rules)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return validate(records).writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        """Return each window's current totals, average and alert flag across all partitions."""
        totals = (
            self.averages.read()
            .groupBy(*WINDOW_KEY_COLUMNS)
            .agg(
                F.sum("added_sum").alias("temperature_sum"),
                F.sum("added_count").alias("reading_count"),
            )
        )
        return finalize_windows(totals, self.rules).select(
            *WINDOW_KEY_COLUMNS,
            "window_end",
            *TOTAL_COLUMNS,
            "avg_temperature",
            "is_alert",
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated:
            decoded = add_detail_columns(validated)
            # This materializes the cache. Otherwise each concurrent write would decode the batch.
            self._set_aside(rejects(decoded), batch_id)

            writes = [lambda: self._revise_windows(decoded, batch_id)]
            if self.trace:
                writes.append(
                    lambda: self.raw_log.append(format_raw_lines(decoded), batch_id)
                )
                writes.append(
                    lambda: self.reading_log.append(
                        format_reading_lines(decoded), batch_id
                    )
                )
            run_together(self.spark, *writes)

    def _set_aside(self, rejected: DataFrame, batch_id: int) -> None:
        def format_error(invalid_count: int) -> str:
            return f"batch {batch_id} has {invalid_count} invalid payloads"

        if self.fail_on_invalid and (invalid_count := rejected.count()):
            sample_row = rejected.select(
                "partition_id", "record_offset", "reason"
            ).first()
            raise InvalidPayloadError(
                f"{format_error(invalid_count)}, such as {sample_row.asDict()}"
            )

        self.quarantine.append(rejected, batch_id)
        quarantined = self.quarantine.read_batches(batch_id)
        if logger.isEnabledFor(logging.INFO) and (invalid_count := quarantined.count()):
            logger.info("%s; they go to the quarantine", format_error(invalid_count))

    def _revise_windows(self, decoded: DataFrame, batch_id: int) -> None:
        readings = assign_windows(filter_keyed_readings(decoded), self.rules)
        self.open_windows.advance(
            readings, batch_id, partial(self._publish, batch_id=batch_id)
        )

    def _publish(self, windows: DataFrame, batch_id: int) -> None:
        averages = finalize_windows(
            windows.where("added_count > 0"), self.rules
        ).withColumn("line", format_average())
        alerts = averages.where("is_alert").withColumns(
            {"trace": format_alert_trace(), "message": format_alert_message(self.rules)}
        )
        run_together(
            self.spark,
            lambda: self.averages.append(averages, batch_id),
            lambda: self.alerts.append(alerts, batch_id),
        )
        if self.echo_lines:
            for row in averages.select("line").take(self.echo_lines):
                logger.info(row.line)
            for row in alerts.select("trace", "message").take(self.echo_lines):
                logger.debug(row.trace)
                logger.info(row.message)


def temperature_monitor_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay ``sensor_records`` through the monitor and return each window's latest state."""
    monitor = TemperatureMonitor(spark, new_work_dir(spark, "monitor"), rules)
    return monitor.consume(
        Replay.in_offset_order(read_table(spark, data_dir, "sensor_records"))
    )


def temperature_monitor_from_broker(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Monitor one topic of ``wire_records`` and return the windows that end above the threshold."""
    monitor = TemperatureMonitor(
        spark, new_work_dir(spark, "monitor"), rules, trace=False
    )
    wire_records = read_table(spark, data_dir, "wire_records").where(
        col("topic") == topic
    )
    with Replay.in_offset_order(wire_records) as replay:
        records = subscribe(spark, Subscription(topic=topic), stand_in=replay.stream)
        replay.play(monitor.start(records))
    alerts = monitor.result().where("is_alert")
    return alerts.select(
        *WINDOW_KEY_COLUMNS, "window_end", "reading_count", "avg_temperature"
    )


def temperature_monitor_restart(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stop the monitor partway through ``sensor_records``, then resume from its checkpoint."""
    folder = new_work_dir(spark, "monitor")
    with Replay.in_offset_order(
        read_table(spark, data_dir, "sensor_records")
    ) as replay:
        interrupted = TemperatureMonitor(spark, folder, rules, trace=False)
        replay.play(interrupted.start(replay.stream), slices=1)
        restarted = TemperatureMonitor(spark, folder, rules, trace=False)
        replay.play(restarted.start(replay.stream))
    return restarted.result().select(
        *WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS, "avg_temperature"
    )
