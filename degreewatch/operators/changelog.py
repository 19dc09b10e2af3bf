"""Changelog of window averages, with one revision per accepted reading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from degreewatch.functions.averages import average, is_alert
from degreewatch.operators.lateness import drop_late
from degreewatch.operators.offset_order import SkewProfile, running_totals
from degreewatch.operators.windows import finalize_windows
from degreewatch.rules import Rules


def compute_revisions(
    readings: DataFrame,
    rules: Rules,
    skew_profile: SkewProfile,
    open_windows: DataFrame | None = None,
) -> DataFrame:
    """Drop late readings and return the rest with their window's finalized running totals.

    Offsets order readings only within a partition, so windows are tracked per partition.
    ``open_windows`` resumes from a previous run: it holds the totals and maximum ``ts`` of each
    window that was still open.
    """
    on_time = drop_late(readings, rules, clocks=open_windows)
    return finalize_windows(running_totals(on_time, skew_profile, open_windows), rules)


def find_alert_transitions(revisions: DataFrame, rules: Rules) -> DataFrame:
    """Return revisions that cross the threshold, with an ``action`` of ``raise`` or ``retract``."""
    previous_avg = average(
        rules, "(temperature_sum - temperature)", "(reading_count - 1)"
    )
    return (
        revisions.withColumn("previous_avg", previous_avg)
        .where(col("is_alert") != is_alert(rules, "previous_avg"))
        .withColumn("action", expr("IF(is_alert, 'raise', 'retract')"))
    )
