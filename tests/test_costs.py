"""Jobs process only what their new rows require, measured across all their Spark jobs."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import arrow_udf

from degreewatch.catalog import QUERIES
from degreewatch.functions import payloads
from degreewatch.jobs.incremental import IncrementalTotals
from degreewatch.jobs.repair import PayloadRepair
from degreewatch.session import defaults
from degreewatch.sources.tables import RECORD_SCHEMA, SCHEMAS, read_files, read_table
from degreewatch.streaming import averages, exactly_once, health
from degreewatch.streaming.monitor import TemperatureMonitor
from tests.builders import (
    add_parquet_file,
    at,
    make_df,
    make_record,
    collect_sorted_rows,
)
from tests.feeding import FileStreamSource, in_any_order
from tests.shuffles import get_physical_plan


@pytest.fixture
def decoded_rows(spark, monkeypatch):
    """Return an accumulator that counts decoded payloads across all jobs and checkpoints."""
    counter = spark.sparkContext.accumulator(0)
    decode = payloads.usual_temperature

    @arrow_udf("int")
    def count_rows(temperatures: pa.Array) -> pa.Array:
        counter.add(len(temperatures))
        return temperatures

    monkeypatch.setattr(
        payloads, "usual_temperature", lambda payload: count_rows(decode(payload))
    )
    return counter


def corrupt_parquet_data(folder):
    """Zero out the row data of all Parquet files, preserving footers, sizes and timestamps."""
    for file in Path(folder).rglob("*.parquet"):
        stat, content = file.stat(), file.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function, recording ``capture(*args)`` before each call."""

    def spy_on(target, name, capture):
        captured, original = [], getattr(target, name)

        def wrapper(*args):
            captured.append(capture(*args))
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)
        return captured

    return spy_on


@pytest.mark.parametrize(
    "name",
    [
        "temperature_monitor_backfill",
        "reconcile_late_readings",
        "temperature_monitor_strict",
        "partition_ledger",
        "replay_fixed_payloads",
        "window_totals_incremental_load",
        "window_average_with_grace",
        "site_average_stream",
    ],
)
def test_records_are_decoded_once_unless_late_or_fixed(
    spark, sample_dir, decoded_rows, name
):
    QUERIES[name](spark, sample_dir).write.format("noop").mode("append").save()
    assert (
        0.95
        < decoded_rows.value / read_table(spark, sample_dir, "sensor_records").count()
        < 1.1
    )


def test_repair_decodes_only_new_records(spark, tmp_path, decoded_rows):
    records = [make_record(offset, 0, 1) for offset in range(101)]
    job = PayloadRepair(spark, str(tmp_path))
    for snapshot in (records[:100], records):
        job.run(make_df(spark, snapshot), make_df(spark, [], SCHEMAS["payload_fixes"]))
    assert decoded_rows.value == 101
    assert collect_sorted_rows(job.totals.read(), "reading_count") == [(101,)]


@pytest.mark.parametrize("by_files", [False, True], ids=["by offsets", "by files"])
def test_incremental_load_skips_processed_files(spark, tmp_path, by_files):
    """Single-partition files are pruned by offset; multi-partition files are skipped by name."""
    source = str(tmp_path / "the feed")
    job = IncrementalTotals(spark, str(tmp_path / "out"))
    base_offsets = [3_500_000_000, 7_000_000, 0]
    for load_index in range(3):
        new_records = [
            make_record(base + load_index, 0, 1, "a", partition)
            for partition, base in enumerate(base_offsets)
        ]
        for rows in [new_records] if by_files else zip(new_records):
            add_parquet_file(source, rows)
        if by_files:
            job.load_files(source)
        else:
            job.load(read_files(spark, source, RECORD_SCHEMA))
        corrupt_parquet_data(source)
    assert collect_sorted_rows(job.totals.read(), "reading_count") == [(9,)]


def test_scan_skips_files_of_other_topics(spark, tmp_path):
    wire_path = tmp_path / "wire_records.parquet"
    hot_record = (0, 0, b"a", b'{"temperature":30}', at(0))
    corrupt_parquet_data(
        add_parquet_file(wire_path, [("audit", *hot_record)], SCHEMAS["wire_records"])
    )
    add_parquet_file(
        wire_path, [("temperatures", *hot_record)], SCHEMAS["wire_records"]
    )
    assert QUERIES["temperature_monitor_from_broker"](spark, str(tmp_path)).count() == 1


def site_averages(spark, folder):
    return averages.SiteAverages(spark, folder, make_df(spark, [], SCHEMAS["sensors"]))


@pytest.mark.parametrize(
    ("new_job", "shuffled"),
    [
        (exactly_once.TopicArchive, True),
        (site_averages, True),
        (health.SensorSilences, True),
        (exactly_once.DeduplicatedAverages, False),
    ],
)
def test_batches_have_bounded_writes_and_do_not_read_earlier_output(
    spark, tmp_path, new_job, shuffled
):
    records = [make_record(n, 6 * n, 1, f"key {n % 30}") for n in range(300)]
    batches = in_any_order(records, 10) if shuffled else zip(*[iter(records)] * 30)
    feed = FileStreamSource(spark, tmp_path)
    job = new_job(spark, str(tmp_path / "app"))
    query, rows_written = job.start(feed.stream), []
    try:
        for batch in batches:
            add_parquet_file(feed.folder, batch)
            query.processAllAvailable()
            rows_written.append(count_stored_rows(job.folder) - sum(rows_written))
            for table in ("archive", "averages", "activity", "counted"):
                corrupt_parquet_data(Path(job.folder, table))
    finally:
        query.stop()
    assert 0 < min(rows_written) <= max(rows_written) == rows_written[0]


def test_deduplication_decodes_batch_before_writing(
    spark, tmp_path, decoded_rows, watch
):
    decoded_before_writes = watch(
        exactly_once, "run_together", lambda *_: decoded_rows.value
    )
    job = exactly_once.DeduplicatedAverages(spark, str(tmp_path / "app"))
    FileStreamSource(spark, tmp_path).run(
        job, make_record(0, 0, 1), make_record(1, 1, 1)
    )
    assert decoded_before_writes == [decoded_rows.value] == [2]


def test_deduplication_reads_batch_windows_from_index_only(spark, tmp_path, watch):
    def get_input_dirs(windows_df, _rules):
        return {"/".join(Path(file).parts[-3:-1]) for file in windows_df.inputFiles()}

    input_dirs = watch(exactly_once, "at_times_of", get_input_dirs)
    feed = FileStreamSource(spark, tmp_path)
    job = exactly_once.DeduplicatedAverages(spark, f"{tmp_path}/app")
    for offset in range(2):
        feed.run(job, make_record(offset, offset, 1))
    assert input_dirs == [
        {"counted_index/0000000000-full"},
        {"counted_index/0000000001-changes"},
    ]


def test_deduplication_shuffles_batch_once_and_enables_time_pruning(
    spark, tmp_path, watch
):
    feed = FileStreamSource(spark, tmp_path)
    job = exactly_once.DeduplicatedAverages(spark, f"{tmp_path}/app")
    plans = watch(job.counted, "_publish", lambda df, _name: get_physical_plan(df))
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feed.run(job, *(make_record(offset, 99 - offset, 1) for offset in range(100)))
        result_df = feed.run(job, make_record(100, 99, 1), make_record(101, 100, 1))
    assert collect_sorted_rows(result_df, "window_start", "reading_count") == [
        (0, 60),
        (60, 41),
    ]

    assert "Exchange" not in plans[1].partition("InMemoryTableScan")[0]
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(window_start", plans[1])
    for file in Path(job.folder, "counted").rglob("*.parquet"):
        timestamps = pq.read_table(file)["ts"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_monitor_stores_only_open_windows_and_does_not_reread_them(
    spark, tmp_path, watch
):
    monitor = TemperatureMonitor(spark, str(tmp_path / "app"), trace=False)
    state_dir = Path(monitor.folder, "open_windows")
    logs = (monitor.averages, monitor.alerts)
    input_files = [watch(log, "append", lambda df, _: df.inputFiles()) for log in logs]
    FileStreamSource(spark, tmp_path).run(
        monitor, *(make_record(minute, 60 * minute, 30) for minute in range(50))
    )

    assert (count_stored_rows(state_dir), *(log.read().count() for log in logs)) == (
        2,
        50,
        50,
    )
    assert input_files == [[[]], [[]]]
    assert len(monitor.averages.read().inputFiles()) == 1
