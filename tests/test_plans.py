"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from degreewatch import DEFAULT_RULES
from degreewatch.functions.times import HOUR
from degreewatch.operators.balance import lookup_join, repartition_small_scan
from degreewatch.operators.decoding import POSITION_COLUMNS, decode_readings
from degreewatch.operators.lateness import drop_late
from degreewatch.operators.offset_order import (
    SkewProfile,
    measure_skew,
    running_totals,
    with_stream_time,
)
from degreewatch.operators.time_order import with_time_blocks
from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    assign_windows,
    at_times_of,
    window_totals,
)
from degreewatch.plans.history.climate import (
    compute_mean_kinetic_temperatures,
    summarize_days,
)
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table
from tests.builders import at, make_df, collect_sorted_rows
from tests.shuffles import (
    get_shuffle_partition_counts,
    make_large_history,
    has_pre_shuffle_sort_or_agg,
)

HOT_KEY_ROWS = 1_000_000


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def max_partition_share(df, partition_col):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def readings(spark, sample_dir):
    records = read_table(spark, sample_dir, "sensor_records")
    return assign_windows(decode_readings(records), DEFAULT_RULES)


@pytest.fixture
def one_busy_window(spark):
    """Return one million readings with the same key, partition and one-minute window."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(HOT_KEY_ROWS).selectExpr(
        "0L AS partition_id",
        "id * 10 AS record_offset",
        "'hub' AS record_key",
        "timestamp_micros(id) AS ts",
        "1 AS temperature",
    )
    return assign_windows(df, DEFAULT_RULES)


def test_window_totals_prunes_columns_and_decodes_once_with_codegen(readings):
    plan = get_final_plan(window_totals(readings))
    assert "ReadSchema: struct<record_key:string,payload:string,ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(record_key)]" in plan
    assert plan.count("RLIKE") == plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange") < plan.index("partial_sum")
    assert not re.search(r"- (Project|Filter|Generate|HashAggregate)", plan)


def test_drop_late_avoids_shuffle_and_sort(readings):
    plan = get_final_plan(drop_late(readings, DEFAULT_RULES))
    assert "Exchange hashpartitioning" not in plan
    assert "Sort" not in plan


def test_running_aggregates_scan_input_once(readings):
    stream_time_df = with_stream_time(
        readings.select(*POSITION_COLUMNS, "ts", "record_key"), SkewProfile.BUSY_WINDOW
    )
    for df in (stream_time_df, running_totals(readings, SkewProfile.BUSY_WINDOW)):
        plan = get_final_plan(df)
        assert plan.count("FileScan") == 1
        assert "ExistingRDD" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(80, "BroadcastHashJoin"), (79, "SortMergeJoin")]
)
def test_lookup_join_respects_broadcast_threshold(spark, monkeypatch, limit, join):
    monkeypatch.setattr("degreewatch.operators.balance.MAX_BROADCAST_BYTES", limit)
    lookup = spark.range(5).selectExpr("id", "id * 2 AS twice")
    assert join in get_final_plan(lookup_join(spark.range(100), lookup, ["id"]))


def test_window_time_filter_is_pushed_down_to_scan(spark, tmp_path):
    schema = "record_key STRING, window_start TIMESTAMP"
    table = VersionedTable(spark, str(tmp_path), schema, WINDOW_KEY_COLUMNS)
    for start in (0, 60, 120):
        table.upsert(make_df(spark, [("a", at(start))], schema))

    updated_windows = make_df(spark, [("b", at(60))], schema)
    matching_windows = table.read(
        keys_where=at_times_of(updated_windows, DEFAULT_RULES)
    )
    plan = get_final_plan(matching_windows)
    assert collect_sorted_rows(matching_windows) == [("a", 60)]
    assert plan.count("GreaterThanOrEqual(window_start") == plan.count("FileScan")
    for file in tmp_path.glob("*/*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(1).statistics.has_min_max


def test_time_filter_covers_sparse_windows_with_bounded_range_count(spark):
    windows = spark.range(200).selectExpr(
        "timestamp_seconds(60 * id * id) AS window_start"
    )
    condition = at_times_of(windows, DEFAULT_RULES)
    assert condition.count("BETWEEN") == 32
    assert windows.where(condition).count() == 200


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df, "id") is df


@pytest.mark.parametrize("operator", [running_totals, with_stream_time])
@pytest.mark.parametrize("flooded", [False, True])
def test_hot_window_or_duplicates_do_not_skew_partitions(
    one_busy_window, operator, flooded
):
    df = one_busy_window
    if flooded:
        df = df.withColumns({"record_offset": expr("7L"), "ts": col("window_start")})
    skew = measure_skew(df, DEFAULT_RULES)
    assert max_partition_share(operator(df, skew), spark_partition_id()) < 0.35


def test_hot_key_is_split_into_short_time_blocks(one_busy_window):
    df = one_busy_window.withColumn(
        "ts", expr("timestamp_micros(unix_micros(ts) * 3600)")
    )
    assert max_partition_share(
        with_time_blocks(df, df, HOUR), "block"
    ) == pytest.approx(0.01)


@pytest.mark.parametrize("rows", [20_000_000, 100_000_000])
def test_climate_report_partition_count_scales_with_history_size(spark, rows):
    history = make_large_history(spark, rows)
    kinetic_df = compute_mean_kinetic_temperatures(history)
    daily_df = summarize_days(history, DEFAULT_RULES)
    assert not has_pre_shuffle_sort_or_agg(kinetic_df)
    assert not has_pre_shuffle_sort_or_agg(daily_df)
    assert (
        min(
            *get_shuffle_partition_counts(kinetic_df),
            get_shuffle_partition_counts(daily_df)[0],
        )
        * 400_000
        >= rows
    )
