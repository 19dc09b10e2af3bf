"""Compare consecutive readings per key without sorting all rows of a hot key in one task.

Each key's rows are bucketed into time blocks, which are shorter where traffic is high. A first pass
resolves everything within a block. A second pass per key uses only the first and last rows of
each block to resolve whatever crosses block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    struct,
    when,
)

from degreewatch.functions.times import MICROS_PER_SECOND, period_start
from degreewatch.operators.balance import lookup_join

BLOCK_ROWS = 10_000


def with_time_blocks(
    rows: DataFrame, traffic: DataFrame, period_seconds: int
) -> DataFrame:
    """Add ``block``, a time bucket ID that increases with ``ts`` within each ``record_key``.

    A block spans one period, unless ``traffic`` (any cheap-to-scan rows with the same keys and
    timestamps) has more than ``BLOCK_ROWS`` rows in it, in which case the period is split. For very
    hot keys, block size grows with the square root of the row count, which keeps both passes small.
    """
    period = period_start("ts", period_seconds)
    period_micros = period_seconds * MICROS_PER_SECOND
    block_fraction = f"greatest({BLOCK_ROWS}, sqrt(count)) / count"
    hot_periods = (
        traffic.groupBy("record_key", period.alias("period"))
        .count()
        .where(col("count") > BLOCK_ROWS)
        .selectExpr(
            "record_key",
            "period",
            f"ceil({period_micros} * {block_fraction}) AS length",
        )
    )
    micros_into_block = (
        f"(unix_micros(ts) - unix_micros(period)) % coalesce(length, {period_micros})"
    )
    with_lengths = lookup_join(
        rows.withColumn("period", period), hot_periods, ("record_key", "period")
    )
    return with_lengths.selectExpr(
        *rows.columns, f"unix_micros(ts) - {micros_into_block} AS block"
    )


def with_lag_and_lead(bucketed: DataFrame, value_col: str, keep: Column) -> DataFrame:
    """Add ``previous_<value_col>`` and ``next_<value_col>``, and filter by the ``keep`` predicate.

    A key's rows are ordered by ``ts``, then by the value, which must not be null. Filtering
    between the passes means that only matches and block boundary rows are shuffled a second time.
    """
    lag_col = f"previous_{value_col}"
    lead_col = f"next_{value_col}"
    block_spec = Window.partitionBy("record_key", "block").orderBy("ts", value_col)
    is_boundary = col(lag_col).isNull() | col(lead_col).isNull()
    neighbours = {
        lag_col: lag(value_col).over(block_spec),
        lead_col: lead(value_col).over(block_spec),
    }
    candidates = (
        bucketed.withColumns(neighbours)
        .where(is_boundary | keep)
        .withColumn("settled_in", when(~is_boundary, col("block")))
    )
    cross_block_spec = Window.partitionBy("record_key", "settled_in").orderBy(
        "ts", value_col
    )
    return (
        candidates.withColumns(
            {
                lag_col: coalesce(lag_col, lag(value_col).over(cross_block_spec)),
                lead_col: coalesce(lead_col, lead(value_col).over(cross_block_spec)),
            }
        )
        .where(keep)
        .drop("settled_in")
    )


def find_constant_runs(
    bucketed: DataFrame, value_cols: Sequence[str], keep: Column
) -> DataFrame:
    """Return each key's maximal runs of equal ``value_cols`` that match the ``keep`` predicate.

    Rows are ordered by ``ts``, then by the values. Each run has ``run_start``, ``run_end``, its
    values and ``reading_count``.
    """
    current = struct(*value_cols)
    block_spec = Window.partitionBy("record_key", "block").orderBy("ts", *value_cols)
    previous = lag(current).over(block_spec)
    is_boundary = previous.isNull() | lead("ts").over(block_spec).isNull()
    partial_runs = (
        bucketed.withColumns(
            {"changed": ~current.eqNullSafe(previous), "at_border": is_boundary}
        )
        .withColumn("piece", count_if("changed").over(block_spec))
        .groupBy("record_key", "block", "piece", *value_cols)
        .agg(
            expr("min(ts) AS run_start"),
            expr("max(ts) AS run_end"),
            expr("count(*) AS reading_count"),
            expr("bool_or(at_border) AS at_border"),
        )
        .where(col("at_border") | keep)
    )
    cross_block_spec = Window.partitionBy("record_key").orderBy("block", "piece")
    continues_run = (col("piece") == 1) & current.eqNullSafe(
        lag(current).over(cross_block_spec)
    )
    return (
        partial_runs.withColumn("changed", ~continues_run)
        .withColumn("run", count_if("changed").over(cross_block_spec))
        .groupBy("record_key", "run", *value_cols)
        .agg(
            expr("min(run_start) AS run_start"),
            expr("max(run_end) AS run_end"),
            expr("sum(reading_count) AS reading_count"),
        )
        .where(keep)
        .select("record_key", "run_start", "run_end", *value_cols, "reading_count")
    )


def compute_value_durations(
    bucketed: DataFrame, value_col: str, max_seconds: int
) -> DataFrame:
    """Return the total duration in microseconds (``held_micros``) per key and value.

    A row's duration is the time until the key's next row, capped at ``max_seconds``; the last
    row's duration is zero. A key must have only one row per ``ts``.
    """

    def capped_duration(next_ts_col: str) -> Column:
        gap_micros = f"coalesce(unix_micros({next_ts_col}) - unix_micros(ts), 0)"
        return expr(f"least({gap_micros}, {max_seconds * MICROS_PER_SECOND})")

    block_spec = Window.partitionBy("record_key", "block").orderBy("ts")
    neighbours = {
        "previous_ts": lag("ts").over(block_spec),
        "next_ts": lead("ts").over(block_spec),
    }
    # Boundary rows keep their timestamp and stay separate; the rest aggregate to one row per value.
    boundary_ts = expr(
        "IF(previous_ts IS NULL OR next_ts IS NULL, ts, NULL) AS border_ts"
    )
    partial_durations = (
        bucketed.withColumns(neighbours)
        .groupBy(
            "record_key", value_col, boundary_ts, expr("next_ts IS NULL AS ends_block")
        )
        .agg(F.sum(capped_duration("next_ts")).alias("held_micros"))
        .withColumnRenamed("border_ts", "ts")
    )
    cross_block_spec = Window.partitionBy("record_key").orderBy(asc_nulls_first("ts"))
    duration = when(col("ends_block"), capped_duration("next_ts")).otherwise(
        col("held_micros")
    )
    return (
        partial_durations.withColumn("next_ts", lead("ts").over(cross_block_spec))
        .groupBy("record_key", value_col)
        .agg(F.sum(duration).alias("held_micros"))
    )
