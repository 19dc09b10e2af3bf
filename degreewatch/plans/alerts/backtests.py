"""Backtest alternative thresholds and grace periods against the stored records.

Each candidate is a set of columns in a single aggregation, so more candidates cause no row fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lag, when

from degreewatch.functions.averages import average, is_alert
from degreewatch.operators.lateness import arrived_after, with_closing_offsets
from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    finalize_windows,
    reading_total_aggs,
)
from degreewatch.plans.inputs import load_windowed_readings, load_finalized_windows
from degreewatch.rules import DEFAULT_RULES, Rules


def compare_thresholds(
    windows: DataFrame, thresholds: Sequence[int] = range(18, 31)
) -> DataFrame:
    """Count the finalized windows, keys and episodes that alert at each threshold.

    A key is counted at its first window above the threshold. An episode is counted at each window
    that exceeds the threshold when the immediately preceding window does not.
    """
    key_window = Window.partitionBy("record_key").orderBy("window_start")
    preceding_rows = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_adjacent = lag("window_end").over(key_window) == col("window_start")
    candidates = windows.where(col("avg_temperature") > min(thresholds)).select(
        "avg_temperature",
        F.max("avg_temperature").over(preceding_rows).alias("earlier_peak"),
        when(is_adjacent, lag("avg_temperature").over(key_window)).alias(
            "adjoining_avg"
        ),
    )

    def build_metrics(threshold: int) -> Column:
        def exceeds_sql(avg_column: str) -> str:
            return f"coalesce({avg_column} > {threshold}, false)"

        alert_sql = exceeds_sql("avg_temperature")
        return expr(
            f"""struct({threshold} AS threshold,
                       count_if({alert_sql}) AS alert_windows,
                       count_if({alert_sql} AND NOT {exceeds_sql("earlier_peak")}) AS alerting_keys,
                       count_if({alert_sql} AND NOT {exceeds_sql("adjoining_avg")}) AS episodes)"""
        )

    return _aggregate_and_unpivot(
        candidates, [build_metrics(threshold) for threshold in thresholds]
    )


def compare_graces(
    readings: DataFrame,
    rules: Rules,
    grace_periods: Sequence[int] = (0, 30, 60, 120, 300, 900),
) -> DataFrame:
    """Count the dropped readings, false alerts and missed alerts for each grace period.

    False and missed alerts are measured against the window's average over all of its readings.
    """
    grace_by_column = {f"closing_{grace}": grace for grace in grace_periods}
    readings_with_offsets = with_closing_offsets(
        readings, rules.window_seconds, grace_by_column
    )
    on_time_aggs = []
    for closing_column, grace in grace_by_column.items():
        on_time_temperature = when(~arrived_after(closing_column), col("temperature"))
        on_time_aggs.append(F.sum(on_time_temperature).alias(f"sum_{grace}"))
        on_time_aggs.append(count(on_time_temperature).alias(f"count_{grace}"))
    windows = finalize_windows(
        readings_with_offsets.groupBy(*WINDOW_KEY_COLUMNS).agg(
            *reading_total_aggs(), *on_time_aggs
        ),
        rules,
    )

    def build_metrics(grace: int) -> Column:
        return expr(f"""struct({grace} AS grace_seconds,
                       coalesce(sum(reading_count - count_{grace}), 0) AS late_count,
                       count_if(alerts_{grace}) AS alert_windows,
                       count_if(alerts_{grace} AND NOT is_alert) AS false_alerts,
                       count_if(is_alert AND NOT alerts_{grace}) AS missed_alerts)""")

    flagged_windows = windows.withColumns(
        {
            f"avg_{grace}": average(rules, f"sum_{grace}", f"count_{grace}")
            for grace in grace_periods
        }
    ).withColumns(
        {f"alerts_{grace}": is_alert(rules, f"avg_{grace}") for grace in grace_periods}
    )
    return _aggregate_and_unpivot(
        flagged_windows, [build_metrics(grace) for grace in grace_periods]
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest each threshold from 18 to 30 degrees."""
    return compare_thresholds(load_finalized_windows(spark, data_dir, rules))


def grace_sweep(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest grace periods of up to 15 minutes for dropped readings and incorrect alerts."""
    return compare_graces(load_windowed_readings(spark, data_dir, rules), rules)


def _aggregate_and_unpivot(
    windows: DataFrame, metric_structs: Sequence[Column]
) -> DataFrame:
    """Return one row per struct of aggregates, even if the input is empty."""
    return windows.agg(array(*metric_structs).alias("outcomes")).select(
        inline("outcomes")
    )
