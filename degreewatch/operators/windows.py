"""Assign readings to tumbling event-time windows and compute their totals and averages."""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, unix_seconds

from degreewatch.functions.averages import average, is_alert
from degreewatch.functions.times import add_seconds, period_start
from degreewatch.rules import Rules

WINDOW_KEY_COLUMNS = ("record_key", "window_start")
PARTITION_WINDOW_KEY_COLUMNS = ("partition_id", *WINDOW_KEY_COLUMNS)
TOTAL_COLUMNS = ("temperature_sum", "reading_count")

_MAX_LISTED_WINDOWS = 100_000
_MAX_FILTERED_RANGES = 32


def assign_windows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Add ``window_start``, the start of the window that contains ``ts``."""
    return rows.withColumn("window_start", period_start("ts", rules.window_seconds))


def reading_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum and count readings. The sum is 64-bit."""
    return [
        expr("sum(temperature) AS temperature_sum"),
        expr("count(*) AS reading_count"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]


def window_totals(
    readings: DataFrame, by: Sequence[str] = WINDOW_KEY_COLUMNS
) -> DataFrame:
    """Sum and count windowed readings. Map-side partial aggregation mitigates hot keys."""
    return readings.groupBy(*by).agg(*reading_total_aggs())


def compute_partial_totals(readings: DataFrame) -> DataFrame:
    """Pre-aggregate windowed readings within each Arrow batch, without a shuffle or any state.

    A streaming query allows one aggregation. This reduces a hot key to a few rows before it
    reaches any operators upstream of that aggregation.
    """
    group_keys = list(WINDOW_KEY_COLUMNS)
    output_columns = [*WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(group_keys, use_threads=False)
            totals = groups.aggregate(
                [("temperature", "sum"), ("temperature", "count")]
            )
            yield from totals.rename_columns(output_columns).to_batches()

    projected = readings.select(*WINDOW_KEY_COLUMNS, "temperature")
    return projected.mapInArrow(
        aggregate_batches, window_totals(projected).schema.toNullable()
    )


def at_times_of(windows: DataFrame, rules: Rules) -> str:
    """Build a SQL predicate on ``window_start`` that matches these windows and few others.

    Parquet predicate pushdown can then skip unrelated stored windows. The predicate is a bounded
    number of ranges, split at the widest gaps. It is always true if there are too many distinct
    start times to collect.
    """
    distinct_starts = windows.select(unix_seconds("window_start")).dropna().distinct()
    starts = sorted(start for (start,) in distinct_starts.take(_MAX_LISTED_WINDOWS + 1))
    if not 0 < len(starts) <= _MAX_LISTED_WINDOWS:
        return str(bool(starts))
    gaps = [gap for gap in pairwise(starts) if gap[1] - gap[0] > rules.window_seconds]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_FILTERED_RANGES - 1
    ]
    range_bounds = sorted([starts[0], *chain(*widest_gaps), starts[-1]])
    return " OR ".join(
        f"window_start BETWEEN timestamp_seconds({lower}) AND timestamp_seconds({upper})"
        for lower, upper in batched(range_bounds, 2)
    )


def add_stored_totals(new_totals: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Add the matching stored totals, if any, to each window in ``new_totals``."""
    previous = stored_totals.selectExpr(
        *WINDOW_KEY_COLUMNS, *(f"{name} AS earlier_{name}" for name in TOTAL_COLUMNS)
    )
    sums = (f"{name} + coalesce(earlier_{name}, 0) AS {name}" for name in TOTAL_COLUMNS)
    return new_totals.join(previous, list(WINDOW_KEY_COLUMNS), "left").selectExpr(
        *WINDOW_KEY_COLUMNS, *sums
    )


def finalize_windows(totals: DataFrame, rules: Rules) -> DataFrame:
    """Add ``window_end``, ``avg_temperature`` (0.0 for a count of zero) and ``is_alert``."""
    return totals.withColumns(
        {
            "window_end": add_seconds("window_start", rules.window_seconds),
            "avg_temperature": coalesce(average(rules), lit(0.0)),
        }
    ).withColumn("is_alert", is_alert(rules))


def get_latest_saved_totals(saved_totals: DataFrame) -> DataFrame:
    """Return each window's latest totals by ``save_id``, treating a null total as a tombstone."""
    latest_aggs = (
        expr(f"CAST(max_by({name}, save_id) AS BIGINT) AS {name}")
        for name in TOTAL_COLUMNS
    )
    return (
        saved_totals.groupBy(*WINDOW_KEY_COLUMNS)
        .agg(*latest_aggs)
        .dropna(subset=list(TOTAL_COLUMNS))
    )


def with_streak_ids(windows: DataFrame, by: str, rules: Rules) -> DataFrame:
    """Add ``streak``, an ID shared by consecutive windows within a group (gaps and islands).

    ``windows`` has one row per group and window, so a group grows with time but not with traffic.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy("window_start"))
    window_index = expr(f"unix_seconds(window_start) DIV {rules.window_seconds}")
    return windows.withColumn("streak", window_index - row_number)
