"""Detect late-arriving readings.

Each topic partition has its own stream time: the maximum event time among the readings delivered
so far. A window closes when stream time reaches the window's end plus the grace period, and
readings that arrive for it afterwards are late.

Detection does not sort or shuffle the readings. A window's closing offset is the minimum offset
among the readings recent enough to close it. Closing offsets come from a small aggregate with one
row per partition and window, and a reading is late if its own offset is greater.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, when

from degreewatch.functions.times import add_seconds
from degreewatch.operators.balance import lookup_join
from degreewatch.operators.windows import assign_windows
from degreewatch.rules import Rules

MIN_OFFSET_SENTINEL = -(2**63)

PARTITION_WINDOW_START_COLUMNS = ("partition_id", "window_start")


def compute_closing_offsets(
    readings: DataFrame, window_seconds: int, grace_periods: Mapping[str, int]
) -> DataFrame:
    """Return the closing offset per partition and window, or null if the window never closed.

    ``grace_periods`` maps each output column name to a grace period in seconds, so that several
    periods can be compared in one pass. ``count`` is the number of readings in the window.
    """
    remainders = sorted(
        {0} | {grace % window_seconds for grace in grace_periods.values()}
    )
    first_offsets = readings.groupBy(*PARTITION_WINDOW_START_COLUMNS).agg(
        count("*").alias("count"), *map(_first_offset_from, remainders)
    )
    return first_offsets.select(
        *PARTITION_WINDOW_START_COLUMNS,
        "count",
        *(
            _closing_offset(window_seconds, grace).alias(name)
            for name, grace in grace_periods.items()
        ),
    )


def with_closing_offsets(
    readings: DataFrame, window_seconds: int, grace_periods: Mapping[str, int]
) -> DataFrame:
    """Join each windowed reading to its window's offsets from :func:`compute_closing_offsets`."""
    closing_offsets = compute_closing_offsets(
        readings, window_seconds, grace_periods
    ).drop("count")
    return lookup_join(readings, closing_offsets, PARTITION_WINDOW_START_COLUMNS)


def arrived_after(closing_offset_col: str) -> Column:
    """Return a predicate that is true if a reading arrived after its window closed."""
    return expr(f"coalesce(record_offset > {closing_offset_col}, false)")


def mark_late(readings: DataFrame, rules: Rules) -> DataFrame:
    """Add ``closing_offset`` and ``is_late`` to windowed readings."""
    grace_periods = {"closing_offset": rules.grace_seconds}
    with_offsets = with_closing_offsets(readings, rules.window_seconds, grace_periods)
    return with_offsets.withColumn("is_late", arrived_after("closing_offset"))


def drop_late(
    readings: DataFrame, rules: Rules, clocks: DataFrame | None = None
) -> DataFrame:
    """Filter out windowed readings that arrived late.

    ``clocks`` (``partition_id``, ``ts``) holds the stream time that each partition had reached
    before these readings, for example in earlier micro-batches.
    """
    rows = readings.withColumn("is_reading", lit(True))
    if clocks is not None:
        sentinel_offset = lit(MIN_OFFSET_SENTINEL).alias("record_offset")
        seed_rows = assign_windows(
            clocks.select("partition_id", "ts", sentinel_offset), rules
        )
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)
    return (
        mark_late(rows, rules)
        .where("is_reading AND NOT is_late")
        .select(*readings.columns)
    )


def _first_offset_from(second: int) -> Column:
    """Return the minimum offset among readings at least ``second`` seconds into the window."""
    in_range = col("ts") >= add_seconds("window_start", second) if second else lit(True)
    return F.min(when(in_range, col("record_offset"))).alias(f"first_from_{second}")


def _closing_offset(window_seconds: int, grace_seconds: int) -> Column:
    """Return the minimum offset with an event time at or after window end plus the grace period.

    That cutoff falls within a later window, so the minimum covers the rest of that window and
    all subsequent windows.
    """
    whole_windows, remainder = divmod(grace_seconds, window_seconds)
    window_index = expr(f"unix_seconds(window_start) DIV {window_seconds}")
    latest_first_spec = Window.partitionBy("partition_id").orderBy(window_index.desc())

    def min_offset_from(second: int, windows_ahead: int) -> Column:
        frame = latest_first_spec.rangeBetween(
            Window.unboundedPreceding, -windows_ahead
        )
        return F.min(f"first_from_{second}").over(frame)

    return least(
        min_offset_from(remainder, whole_windows + 1),
        min_offset_from(0, whole_windows + 2),
    )
