"""Tests for the grace period and per-partition running aggregates in offset order."""

import pytest

from degreewatch import Rules
from degreewatch.operators.changelog import compute_revisions
from degreewatch.operators.offset_order import SkewProfile, measure_skew
from degreewatch.plans.averages.changelogs import average_changelog
from degreewatch.plans.feed.lateness import clock_jumps, diagnose_lags, late_readings
from degreewatch.plans.inputs import decode_windowed_readings
from degreewatch.streaming.open_windows import OpenWindows
from tests.awkward import generate_edge_case_records
from tests.builders import write_data_dir, make_df, make_record, collect_sorted_rows
from tests.feeding import in_offset_order
from tests.sequential import Revision, compute_reference_revisions
from tests.shuffles import get_shuffle_partition_counts


def test_window_closes_exactly_when_grace_period_expires(spark, tmp_path):
    records = [
        make_record(0, 119.999999, 20),
        make_record(1, 20, 10),
        make_record(2, 120, 25),
        make_record(3, 30, 99),
    ]
    data_dir = write_data_dir(tmp_path, sensor_records=records)
    assert collect_sorted_rows(late_readings(spark, data_dir)) == [
        (0, 3, "a", 30, 99, 0, 60, 120)
    ]
    assert collect_sorted_rows(average_changelog(spark, data_dir), "record_offset") == [
        (0,),
        (1,),
        (2,),
    ]


def test_only_readings_in_same_partition_advance_stream_time(spark, tmp_path):
    records = [
        make_record(0, 999, "not json"),
        make_record(1, 999, 20, key=None),
        make_record(2, 999, 20, partition=1),
        make_record(3, 30, 20),
        make_record(4, 999, 20, key="b"),
        make_record(5, 30, 20),
    ]
    data_dir = write_data_dir(tmp_path, sensor_records=records)
    assert collect_sorted_rows(late_readings(spark, data_dir), "record_offset") == [
        (5,)
    ]
    assert collect_sorted_rows(clock_jumps(spark, data_dir)) == [
        (0, 4, "b", 999, 969_000, 1, 1)
    ]


@pytest.mark.parametrize(
    ("window", "grace"), [(60, 0), (60, 25), (45, 100), (300, 60), (7, 21)]
)
def test_changelog_matches_sequential_reference_across_rules(
    spark, awkward_dir, window, grace
):
    rules = Rules(window, grace)
    changelog = collect_sorted_rows(
        average_changelog(spark, awkward_dir, rules), *Revision._fields
    )
    assert changelog == compute_reference_revisions(generate_edge_case_records(), rules)


@pytest.mark.parametrize("crowding", SkewProfile)
def test_skew_mitigation_does_not_change_results(
    spark, tmp_path, monkeypatch, crowding
):
    monkeypatch.setattr("degreewatch.operators.offset_order.BLOCK_BITS", 2)
    rules = Rules()
    records = generate_edge_case_records()
    first_batch, second_batch = in_offset_order(records, 2)
    state = OpenWindows(spark, str(tmp_path), rules)
    state.advance(
        decode_windowed_readings(make_df(spark, first_batch), rules), batch_id=0
    )

    readings_df = decode_windowed_readings(make_df(spark, second_batch), rules)
    new_revisions = collect_sorted_rows(
        compute_revisions(readings_df, rules, crowding, state.before(1)),
        *Revision._fields,
    )
    changelog = sorted(compute_reference_revisions(first_batch, rules) + new_revisions)
    assert changelog == compute_reference_revisions(records, rules)


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ([make_record(0, 0, 1)] * 16 + [make_record(1, 60, 1)], SkewProfile.NONE),
        ([make_record(n * 10**6, 0, 1) for n in range(17)], SkewProfile.BUSY_WINDOW),
        ([make_record(0, 0, 1)] * 17, SkewProfile.FLOOD_OF_COPIES),
    ],
)
def test_detects_skew_profile(spark, monkeypatch, records, expected):
    monkeypatch.setattr("degreewatch.operators.offset_order.MAX_SORTED_ROWS", 16)
    assert measure_skew(make_df(spark, records), Rules()) is expected


@pytest.mark.parametrize("rows_per_core", [250_000, 750_000])
def test_lag_diagnosis_scales_shuffle_partitions_with_row_count(spark, rows_per_core):
    row_count = rows_per_core * spark.sparkContext.defaultParallelism
    records_df = spark.range(row_count).selectExpr(
        "string(id % 1000) AS record_key",
        "'{}' AS payload",
        "timestamp_millis(id) AS ts",
        "0L AS partition_id",
        "id AS record_offset",
    )
    *reading_partition_counts, _histogram, _per_key = get_shuffle_partition_counts(
        diagnose_lags(records_df, Rules())
    )
    # Spark chooses the partition count only for the shuffle with one row per block.
    _per_block, min_partitions, *_ = sorted(reading_partition_counts)
    assert min_partitions * 131_072 >= row_count
