"""Tests for the streaming monitor across micro-batches."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from degreewatch import Rules
from degreewatch.operators.windows import PARTITION_WINDOW_KEY_COLUMNS
from degreewatch.plans.averages.changelogs import merge_between_flushes
from degreewatch.streaming.monitor import TemperatureMonitor
from tests.awkward import generate_edge_case_records
from tests.builders import add_parquet_file, make_df, make_record, collect_sorted_rows
from tests.feeding import FileStreamSource, in_offset_order
from tests.sequential import compute_reference_totals, compute_reference_revisions

TOTAL_COLUMNS = ("record_key", "window_start", "temperature_sum", "reading_count")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def new_monitor(spark, tmp_path):
    """Return a factory for monitors that share a directory, to simulate process restarts."""
    return partial(TemperatureMonitor, spark, str(tmp_path / "app"))


def test_all_logs_are_correct_after_restart_with_open_windows(feed, new_monitor):
    feed.run(
        new_monitor(),
        make_record(0, 10, 30),
        make_record(1, 119, 20),
        make_record(2, 500, "{", key=None),
    )

    monitor = new_monitor()
    query = monitor.start(feed.stream)
    for batch in [
        [make_record(3, 20, 10), make_record(4, 120, 25)],
        [make_record(5, 30, 99)],
    ]:
        add_parquet_file(feed.folder, batch)
        query.processAllAvailable()
    query.stop()

    averages_df = monitor.averages.read()
    assert collect_sorted_rows(
        averages_df, "batch_id", "window_start", "avg_temperature", "is_open"
    ) == [
        (0, 0, 30.0, True),
        (0, 60, 20.0, True),
        (1, 0, 20.0, False),
        (1, 120, 25.0, True),
    ]
    assert collect_sorted_rows(monitor.alerts.read(), "batch_id", "trace") == [
        (0, "[a@0/60000] => 30.0"),
        (1, "[a@120000/180000] => 25.0"),
    ]
    assert collect_sorted_rows(monitor.quarantine.read()) == [
        (0, 2, None, 500, "{", "not a JSON object", 0)
    ]
    assert collect_sorted_rows(monitor.raw_log.read(), "record_offset", "line")[2] == (
        2,
        "null => {",
    )
    assert collect_sorted_rows(monitor.reading_log.read(), "line")[-1] == (
        "Temperature = 99 - Humidity = 40",
    )

    after_idle_restart = collect_sorted_rows(feed.run(new_monitor()), *TOTAL_COLUMNS)
    assert monitor.averages.batch_ids() == [0, 1, 2]
    assert after_idle_restart == [("a", 0, 40, 2), ("a", 60, 20, 1), ("a", 120, 25, 1)]


def test_partially_written_batch_is_retried_without_duplicates(feed, new_monitor):
    def fail(df, batch_id):
        raise OSError("disk full")

    feed.run(new_monitor(), make_record(0, 10, 30))
    failing_monitor = new_monitor()
    failing_monitor.alerts.append = fail
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed.run(failing_monitor, make_record(1, 20, 40), make_record(2, 20, ""))

    monitor = new_monitor()
    assert collect_sorted_rows(feed.run(monitor), *TOTAL_COLUMNS) == [("a", 0, 70, 2)]
    assert collect_sorted_rows(monitor.alerts.read(), "avg_temperature") == [
        (30.0,),
        (35.0,),
    ]
    assert (monitor.raw_log.read().count(), monitor.quarantine.read().count()) == (3, 1)


def test_windows_closed_in_failed_batch_are_published_on_retry(feed, new_monitor):
    def fail(df, batch_id):
        raise OSError("disk full")

    feed.run(new_monitor(trace=False), make_record(0, 10, 30))
    failing_monitor = new_monitor(trace=False)
    failing_monitor.averages.append = fail
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed.run(
            failing_monitor,
            make_record(1, 20, 40),
            make_record(2, 600, 1),
            make_record(3, 30, 99),
        )

    result_df = feed.run(new_monitor(trace=False))
    assert collect_sorted_rows(result_df, *TOTAL_COLUMNS) == [
        ("a", 0, 70, 2),
        ("a", 600, 1, 1),
    ]


def test_handles_edge_case_records_and_batch_without_readings(
    feed, new_monitor, caplog
):
    caplog.set_level("INFO", "degreewatch")
    monitor = new_monitor(trace=False)
    # The invalid payloads are synthetic.
    feed.run(
        monitor,
        make_record(0, 999, 1, key=None),
        make_record(1, 999, None),
        make_record(2, 999, ""),
    )
    same_offset_records = [
        make_record(3, -1, 10),
        make_record(3, -1, 10),
        make_record(3, -1, 20),
    ]
    result_df = feed.run(
        monitor,
        *same_offset_records,
        make_record(4, 0, 5, ""),
        make_record(5, 0, 7)._replace(ts=None)
    )

    assert collect_sorted_rows(result_df, *TOTAL_COLUMNS) == [
        ("", 0, 5, 1),
        ("a", None, 7, 1),
        ("a", -60, 40, 3),
    ]
    assert collect_sorted_rows(monitor.quarantine.read(), "payload") == [(None,), ("",)]
    log_messages = [message for message in caplog.messages if "invalid" in message]
    assert log_messages == ["batch 0 has 2 invalid payloads; they go to the quarantine"]


def test_custom_rules_and_batch_splits_match_sequential_reference(feed, new_monitor):
    rules = Rules(window_seconds=45, grace_seconds=20)
    records = generate_edge_case_records(seed=2)
    for batch in in_offset_order(records, 4):
        result_df = feed.run(new_monitor(rules, trace=False), *batch)
    assert collect_sorted_rows(result_df, *TOTAL_COLUMNS) == compute_reference_totals(
        records, rules
    )


def test_fail_on_invalid_aborts_batch_before_any_write(feed, new_monitor):
    monitor = new_monitor(fail_on_invalid=True)
    with pytest.raises(StreamingQueryException, match="1 invalid payloads"):
        feed.run(monitor, make_record(0, 10, 30), make_record(1, 10, "[]"))
    assert monitor.averages.batch_ids() == monitor.raw_log.batch_ids() == []


def test_restart_rejects_incompatible_rules_or_missing_checkpoint(
    feed, new_monitor, tmp_path
):
    feed.run(new_monitor())
    feed.run(new_monitor(Rules(threshold=30)))
    with pytest.raises(ValueError, match="other rules"):
        feed.run(new_monitor(Rules(window_seconds=30)))
    (tmp_path / "app" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="lost its checkpoint"):
        feed.run(new_monitor())


def test_live_updates_merge_revisions_without_loss(spark):
    updates_df = merge_between_flushes(
        make_df(spark, generate_edge_case_records()), Rules(), 30
    )
    revisions = compute_reference_revisions(generate_edge_case_records(), Rules())

    published = collect_sorted_rows(
        updates_df, *PARTITION_WINDOW_KEY_COLUMNS, "reading_count", "temperature_sum"
    )
    assert set(published) < {
        (*revision[:4], revision.temperature_sum) for revision in revisions
    }
    assert len(
        set(
            collect_sorted_rows(updates_df, *PARTITION_WINDOW_KEY_COLUMNS, "flushed_at")
        )
    ) == len(published)
    assert len(
        set(collect_sorted_rows(updates_df, *PARTITION_WINDOW_KEY_COLUMNS))
    ) < len(published)
    assert sum(
        merged_count
        for (merged_count,) in collect_sorted_rows(updates_df, "merged_revisions")
    ) == len(revisions)
    assert updates_df.where("is_alert <> (message IS NOT NULL)").isEmpty()


def test_live_updates_match_monitor_with_same_flush_boundaries(
    spark, feed, new_monitor
):
    batches = [
        [make_record(0, 10, 30), make_record(1, 40, 20)],
        [make_record(2, 80, 25, "b"), make_record(3, 20, 10)],
        [
            make_record(4, 100, 5),
            make_record(5, 30, 44),
            make_record(6, 130, 1, "b"),
            make_record(7, 30, 99),
        ],
    ]
    monitor = new_monitor(trace=False)
    for batch in batches:
        feed.run(monitor, *batch)
    columns = (*TOTAL_COLUMNS, "is_open", "line")
    records_df = make_df(spark, [record for batch in batches for record in batch])
    for num_partitions in (1, 7):
        updates_df = merge_between_flushes(
            records_df.repartition(num_partitions), Rules(), 45
        )
        assert collect_sorted_rows(updates_df, *columns) == collect_sorted_rows(
            monitor.averages.read(), *columns
        )
