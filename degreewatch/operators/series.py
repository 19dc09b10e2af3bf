"""Operators on time series with at most a few rows per key and window.

These series are already aggregated, so they grow with the time span, not with a key's traffic.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last, lit, row_number


def as_of_join(windows: DataFrame, changes: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_col`` to each window from its key's latest change at or before ``window_start``.

    ``changes`` has one row per ``record_key`` and ``window_start``, with a non-null value. The
    inputs are unioned and forward-filled, so a window never matches more than one change.
    """
    timeline = changes.withColumn("is_window", lit(False)).unionByName(
        windows.withColumn("is_window", lit(True)), allowMissingColumns=True
    )
    timeline_spec = Window.partitionBy("record_key").orderBy(
        "window_start", "is_window"
    )
    latest_value = last(value_col, ignorenulls=True).over(timeline_spec)
    return (
        timeline.withColumn(value_col, latest_value)
        .where("is_window")
        .drop("is_window")
    )


def smooth_exponentially(
    windows: DataFrame, value_col: str, weight: float
) -> DataFrame:
    """Add ``smoothed``, the exponentially weighted moving average of ``value_col`` per key.

    The recurrence ``weight * value + (1 - weight) * previous`` becomes a running sum once each term
    is divided by its cumulative decay. That divisor would underflow on a long series, so the sum
    restarts in a new segment before the decay drops below 1e-200, carrying over the previous
    segment's result.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, got {weight}")
    decay = 1 - weight
    segment_size = math.floor(-200 / math.log10(decay))

    series_spec = Window.partitionBy("record_key").orderBy("window_start")
    segment_spec = Window.partitionBy("record_key", "stretch").orderBy("window_start")
    term = expr(f"IF(position = 0, 1D, {weight}D) * {value_col} / pow({decay}D, step)")
    carryover = last(
        expr(f"IF(step = {segment_size - 1}, own_part, NULL)"), ignorenulls=True
    )
    return (
        windows.withColumn("position", row_number().over(series_spec) - 1)
        .selectExpr(
            "*",
            f"position DIV {segment_size} AS stretch",
            f"position % {segment_size} AS step",
        )
        .withColumn(
            "own_part", F.sum(term).over(segment_spec) * F.pow(lit(decay), "step")
        )
        .withColumn(
            "inherited",
            carryover.over(series_spec.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .selectExpr(
            *windows.columns,
            f"own_part + coalesce(inherited, 0) * pow({decay}D, step + 1) AS smoothed",
        )
    )
