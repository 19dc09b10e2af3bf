"""The CLI passes options to jobs and reports their outcome in its exit status."""

import os
import signal
import threading
import time

import pytest

from degreewatch.cli import build_parser, main, build_subscription
from degreewatch.sources.tables import WIRE_SCHEMA, table_path
from degreewatch.streaming.doors import DoorAlerts
from tests.builders import (
    add_parquet_file,
    at,
    write_data_dir,
    make_record,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_monitor_applies_rules_and_stops_gracefully_on_sigterm(spark, tmp_path, caplog):
    source = add_parquet_file(
        tmp_path / "in", [make_record(0, 10, 12), make_record(1, 250, 10)]
    )
    first_offset_file = tmp_path / "plant" / "checkpoint" / "offsets" / "0"

    def terminate_during_first_batch():
        while not first_offset_file.exists():
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_during_first_batch, daemon=True).start()
    options = ["--application-id", "plant", "--window-seconds", 300, "--threshold", 10]
    assert run("monitor", "--source", source, "--output", tmp_path, *options) == 0
    alerts_df = spark.read.parquet(str(tmp_path / "plant" / "alerts"))
    assert collect_sorted_rows(alerts_df, "trace") == [("[a@0/300000] => 11.0",)]
    assert "Average temperature is 11.0, higher than 10°" in caplog.text


def test_file_backlog_is_processed_in_ordered_micro_batches(spark, tmp_path):
    for offset, ts in enumerate([0, 10, 500, 20]):
        source = add_parquet_file(tmp_path / "in", [make_record(offset, ts, 1)])
        time.sleep(0.01)
    options = [
        "--output",
        tmp_path,
        "--application-id",
        "app",
        "--batch-bytes",
        1,
        "--no-trace",
    ]
    assert run("monitor", "--source", source, *options, "--once") == 0
    averages_df = spark.read.parquet(str(tmp_path / "app" / "averages"))
    assert collect_sorted_rows(averages_df, "batch_id", "reading_count") == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]


def test_consolidate_retain_and_doors_commands(spark, tmp_path, capsys):
    wire = [("t", 0, 0, b"a", b'{"temperature":30}', at(0))]
    history_rows = [(1, "a", at(0), 5, None)]
    data_dir = write_data_dir(tmp_path, wire_records=wire, reading_history=history_rows)
    records, wire, history, sensors = (
        table_path(data_dir, name)
        for name in ("sensor_records", "wire_records", "reading_history", "sensors")
    )
    sources = [
        "--wire",
        wire,
        "--topic",
        "t",
        "--history",
        history,
        "--sensors",
        sensors,
    ]
    assert (
        run("consolidate", "--input", records, *sources, "--output", tmp_path / "all")
        == 0
    )
    assert "broker" in capsys.readouterr().out
    assert (
        run(
            "retain", "--input", history, "--cutoff", "1970-01-02", "--output", tmp_path
        )
        == 0
    )
    assert "daily" in capsys.readouterr().out
    assert (
        run(
            "doors",
            "--wire-source",
            wire,
            "--topic",
            "t",
            "--once",
            "--output",
            tmp_path,
        )
        == 0
    )
    assert collect_sorted_rows(DoorAlerts(spark, str(tmp_path / "doors")).result()) == [
        ("a", 0, 30.0, 0, None)
    ]


def test_monitor_failure_returns_nonzero_exit_status(tmp_path):
    source = add_parquet_file(tmp_path / "in", [make_record(0, 10, "?")])
    assert (
        run("monitor", "--source", source, "--output", tmp_path, "--fail-on-invalid")
        == 1
    )


def test_archived_topic_can_be_backfilled(spark, tmp_path):
    topics = ["north", "north", "south"]
    rows = [(topic, 0, 0, b"a", b'{"temperature":30}', at(0)) for topic in topics]
    wire = add_parquet_file(tmp_path / "wire", rows, WIRE_SCHEMA)
    source_options = ["--wire-source", wire, "--topic", "north"]
    assert (
        run("stream", "archive", *source_options, "--output", tmp_path, "--once") == 0
    )

    archive = tmp_path / "archive" / "archive"
    export = tmp_path / "export"
    assert (
        run("backfill", "--input", archive, "--output", tmp_path, "--export", export)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(export))) == [
        ("a", 0, 60, 1, 30.0)
    ]


@pytest.mark.parametrize(("payload", "status"), [("{}", 0), ("{", 1)])
def test_strict_mode_fails_if_a_partition_stopped(tmp_path, payload, status):
    records = add_parquet_file(tmp_path / "in", [make_record(0, 0, payload)])
    assert run("strict", "--input", records, "--output", tmp_path / "out") == status


def test_rejects_input_with_missing_columns(tmp_path, caplog):
    wire = add_parquet_file(
        tmp_path / "raw feed", [("t", 0, 0, b"a", b"{}", at(0))], WIRE_SCHEMA
    )
    assert run("backfill", "--input", wire, "--output", tmp_path / "out") == 1
    assert "it lacks payload, record_key" in caplog.text


def test_query_accepts_only_supported_options(tmp_path, capsys):
    data_dir = write_data_dir(
        tmp_path, sensor_records=[make_record(0, 0, 23), make_record(1, 0, 24)]
    )
    assert (
        run("query", "high_temperature_alerts", "--data", data_dir, "--exact-mean") == 0
    )
    assert "23.5" in capsys.readouterr().out
    assert run("query", "decode_readings", "--data", data_dir, "--exact-mean") == 1


def test_loads_broker_secrets_from_environment_and_config_file(tmp_path, monkeypatch):
    # These are fake test credentials.
    monkeypatch.setenv("TRUSTSTORE_LOCATION", "trust.jks")
    monkeypatch.setenv("TRUSTSTORE_PASSWORD", "made-up")
    config = tmp_path / "client.properties"
    config.write_text(
        "# hosted brokers\nsecurity.protocol = SASL_SSL\n\nsasl.jaas.config=Login user='x';\n"
    )

    args = [
        "monitor",
        "--output",
        "out",
        "--brokers",
        "b:9093",
        "--client-config",
        str(config),
    ]
    options = build_subscription(build_parser().parse_args(args)).source_options()
    assert options["kafka.bootstrap.servers"] == "b:9093"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"] == "Login user='x';"
    assert options["kafka.ssl.truststore.password"] == "made-up"
