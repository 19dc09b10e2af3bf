"""Tests that the other streaming jobs' results are unaffected by batching, restarts and crashes."""

import pytest

from degreewatch.sources.tables import SCHEMAS, WIRE_SCHEMA, read_table, stream_files
from degreewatch.streaming import (
    averages,
    doors,
    exactly_once,
    health,
    logs,
    window_events,
)
from tests.awkward import generate_edge_case_records
from tests.builders import (
    add_parquet_file,
    at,
    make_df,
    make_record,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_reference_sql
from tests.feeding import (
    FileStreamSource,
    in_any_order,
    in_offset_order,
    delete_last_commit,
)


def run_with_restarts(spark, tmp_path, new_job, split_batches):
    """Run three batches with a new job for each, simulating a crash before the second commit."""
    source = FileStreamSource(spark, tmp_path)
    for batch_index, batch in enumerate(split_batches(generate_edge_case_records(), 3)):
        job = new_job(spark, str(tmp_path / "app"))
        result = source.run(job, *batch)
        if batch_index == 1:
            delete_last_commit(job)
    return result


@pytest.mark.parametrize(
    ("new_job", "query"),
    [
        (window_events.ClosedWindows, window_events.closed_windows_stream),
        (window_events.AlertNotifications, window_events.alert_notifications_stream),
        (exactly_once.DeduplicatedAverages, exactly_once.deduplicated_average_stream),
    ],
)
def test_offset_ordered_jobs_match_sql_after_restarts(
    spark, tmp_path, awkward_dir, new_job, query
):
    result = run_with_restarts(spark, tmp_path, new_job, in_offset_order)
    assert_same_rows(result, run_reference_sql(query, awkward_dir))


@pytest.mark.parametrize(
    ("new_job", "query"),
    [
        (logs.ReadingLog, logs.reading_log),
        (averages.MovingAverages, averages.moving_average_stream),
        (health.LatestReadings, health.latest_reading_stream),
        (health.SensorSilences, health.sensor_silences_stream),
        (health.RejectRates, health.reject_rate_stream),
    ],
)
def test_order_independent_jobs_match_sql_after_restarts(
    spark, tmp_path, awkward_dir, new_job, query
):
    result = run_with_restarts(spark, tmp_path, new_job, in_any_order)
    assert_same_rows(result, run_reference_sql(query, awkward_dir))


def test_site_averages_count_distinct_keys_across_batches(spark, tmp_path, awkward_dir):
    def new_job(spark, job_dir):
        return averages.SiteAverages(
            spark, job_dir, read_table(spark, awkward_dir, "sensors")
        )

    result = run_with_restarts(spark, tmp_path, new_job, in_any_order)
    assert_same_rows(
        result, run_reference_sql(averages.site_average_stream, awkward_dir)
    )


@pytest.mark.parametrize(
    "new_job", [exactly_once.TopicArchive, exactly_once.OrderedTopicArchive]
)
def test_archive_stores_each_record_exactly_once(spark, tmp_path, new_job):
    archive = run_with_restarts(spark, tmp_path, new_job, in_any_order)
    assert_same_rows(archive, make_df(spark, list(set(generate_edge_case_records()))))


def test_deduplication_handles_edge_cases_and_batches_without_valid_readings(
    spark, tmp_path
):
    # The invalid payloads are synthetic test data.
    invalid_records = [
        make_record(0, 999, 1, key=None),
        make_record(1, 999, None),
        make_record(2, 999, ""),
    ]
    batches = [
        invalid_records,
        [
            make_record(3, -1, 10),
            make_record(3, -1, 10),
            make_record(3, -1, 20),
            make_record(4, 600, 5, key=""),
        ],
        [make_record(5, -1, 99)],
        [
            make_record(0, -1, 10, partition=1),
            make_record(1, -2, 30, partition=1),
            make_record(6, 600, 5, key=""),
        ],
        [make_record(7, 0, 7)._replace(ts=None)] * 2,
    ]
    source = FileStreamSource(spark, tmp_path)
    job = exactly_once.DeduplicatedAverages(spark, f"{tmp_path}/app")
    for batch in batches:
        result = source.run(job, *batch)
    assert collect_sorted_rows(result) == [
        ("", 600, 1, 5.0, False),
        ("a", None, 1, 7.0, False),
        ("a", -60, 3, 20.0, False),
    ]


def test_watermark_evicts_closed_windows_from_state(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = averages.WatermarkedAverages(spark, str(tmp_path / "app"))
    query = job.start(source.stream)
    batches = [
        [make_record(0, 10, 30), make_record(1, 119, 20)],
        [make_record(2, 20, 10), make_record(3, 120, 25)],
        [make_record(4, 30, 99)],
    ]
    for batch in batches:
        add_parquet_file(source.folder, batch)
        query.processAllAvailable()
    state_metrics = query.lastProgress["stateOperators"][0]
    query.stop()

    windows = collect_sorted_rows(job.result(), "window_start", "avg_temperature")
    assert windows == [(0, 20), (60, 20), (120, 25)]
    assert (
        state_metrics["numRowsTotal"],
        state_metrics["numRowsDroppedByWatermark"],
    ) == (2, 1)


def test_site_averages_drop_readings_for_expired_windows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    sensors = make_df(spark, [], SCHEMAS["sensors"])
    job = averages.SiteAverages(
        spark, str(tmp_path / "app"), sensors, forget_after_seconds=60
    )
    source.run(job, make_record(0, 0, 1), make_record(1, 119, 1))
    source.run(
        job, make_record(2, 1, 1), make_record(3, 2, 1, "b"), make_record(4, 600, 1)
    )
    windows = collect_sorted_rows(
        source.run(job, make_record(5, 3, 1)),
        "window_start",
        "reading_count",
        "key_count",
    )
    assert windows == [(0, 3, 2), (60, 1, 1), (600, 1, 1)]


def test_door_openings_join_alerts_regardless_of_arrival_order(spark, tmp_path):
    def make_reading(offset, seconds, temperature):
        return (
            "temperatures",
            0,
            offset,
            b"a",
            b'{"temperature":%b}' % temperature,
            at(seconds),
        )

    def make_door_event(seconds, payload=b'{"open":true}'):
        return "door-contacts", 0, 0, b"a", payload, at(seconds)

    batches = [
        [
            make_door_event(299.999999),
            make_door_event(300),
            make_reading(0, 0, b"30"),
            make_reading(1, 0, b"?"),
        ],
        [
            make_door_event(300),
            make_door_event(610, b'{"open": true}'),
            make_reading(2, 600, b"24"),
            make_reading(3, 1, b"17"),
        ],
        [make_door_event(659), make_door_event(660), make_reading(1, 0, b"?")],
    ]
    for batch_index, batch in enumerate(batches):
        job = doors.DoorAlerts(spark, str(tmp_path / "app"))
        job.drain(
            stream_files(
                spark,
                add_parquet_file(tmp_path / "wire", batch, WIRE_SCHEMA),
                WIRE_SCHEMA,
            )
        )
        if batch_index == 1:
            delete_last_commit(job)
    assert collect_sorted_rows(job.result()) == [("a", 600, 24.0, 2, 659)]
    assert collect_sorted_rows(job.quarantine.read(), "reason", "deliveries") == [
        ("not a JSON object", 2)
    ]
