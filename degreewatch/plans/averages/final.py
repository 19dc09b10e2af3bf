"""The final average of each window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from degreewatch.functions.averages import average, is_alert, mean
from degreewatch.functions.times import MINUTE, period_start
from degreewatch.operators.decoding import decode
from degreewatch.operators.series import smooth_exponentially
from degreewatch.operators.tally import WindowTotalsSummary
from degreewatch.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    assign_windows,
    get_latest_saved_totals,
    finalize_windows,
    reading_total_aggs,
    merge_total_aggs,
    window_totals,
)
from degreewatch.plans.inputs import load_windowed_readings, load_finalized_windows
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.sources.tables import read_table


def roll_up(
    readings: DataFrame, rules: Rules, sizes_in_minutes: Sequence[int] = (1, 5, 15, 60)
) -> DataFrame:
    """Aggregate temperature and humidity per key at multiple window sizes.

    Readings are pre-aggregated by minute once. Each window size is rolled up from those totals,
    which avoids taking an average of averages.
    """
    minute_start = period_start("ts", MINUTE).alias("window_start")
    minute_totals = readings.groupBy("record_key", minute_start).agg(
        *reading_total_aggs(),
        F.sum("humidity").alias("humidity_sum"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )
    window_minutes = explode(array(*map(lit, sizes_in_minutes)))
    return (
        minute_totals.withColumn("window_minutes", window_minutes)
        .withColumn(
            "window_start", period_start("window_start", f"window_minutes * {MINUTE}")
        )
        .groupBy("window_minutes", *WINDOW_KEY_COLUMNS)
        .agg(
            *merge_total_aggs(),
            F.sum("humidity_sum").alias("humidity_sum"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
        )
        .withColumn("avg_temperature", average(rules))
        .select(
            "window_minutes",
            *WINDOW_KEY_COLUMNS,
            "reading_count",
            "avg_temperature",
            average(rules, "humidity_sum").alias("avg_humidity"),
            "min_temperature",
            "max_temperature",
            is_alert(rules).alias("is_alert"),
        )
    )


def window_averages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the totals, average and exact mean per key and window, including late readings."""
    return load_finalized_windows(spark, data_dir, rules).select(
        *WINDOW_KEY_COLUMNS,
        "window_end",
        *TOTAL_COLUMNS,
        "avg_temperature",
        mean().alias("mean_temperature"),
    )


def window_average_with_grace(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return totals and averages per key and window, excluding readings past the grace period."""
    summary = WindowTotalsSummary(read_table(spark, data_dir, "sensor_records"), rules)
    return finalize_windows(
        summary.window_totals(without=summary.late_readings()), rules
    ).select(
        *WINDOW_KEY_COLUMNS, "window_end", *TOTAL_COLUMNS, "avg_temperature", "is_alert"
    )


def single_feed_averages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return window averages across the whole topic, including readings with a null key."""
    readings = decode(read_table(spark, data_dir, "sensor_records")).where("is_valid")
    totals = window_totals(assign_windows(readings, rules), by=["window_start"])
    return finalize_windows(totals, rules).select(
        "window_start", "window_end", "reading_count", "avg_temperature", "is_alert"
    )


def finalize_saved_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each window's average and alert flag from its latest saved totals."""
    totals = get_latest_saved_totals(read_table(spark, data_dir, "saved_totals"))
    return finalize_windows(totals, rules).select(
        *WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS, "avg_temperature", "is_alert"
    )


def window_size_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up temperature and humidity per key over 1, 5, 15 and 60 minutes for dashboards."""
    return roll_up(load_windowed_readings(spark, data_dir, rules), rules)


def smoothed_averages(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    weight: float = 0.25,
) -> DataFrame:
    """Exponentially smooth each key's averages to show the trend behind flapping alerts."""
    windows = load_finalized_windows(spark, data_dir, rules).select(
        *WINDOW_KEY_COLUMNS, "avg_temperature"
    )
    return smooth_exponentially(windows, "avg_temperature", weight)
