"""Find windows whose alert status is an artifact of how the average is computed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from degreewatch.functions.averages import average, is_alert, mean
from degreewatch.operators.windows import (
    PARTITION_WINDOW_KEY_COLUMNS,
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    reading_total_aggs,
    merge_total_aggs,
    window_totals,
)
from degreewatch.plans.inputs import load_windowed_readings, load_finalized_windows
from degreewatch.rules import DEFAULT_RULES, Rules


def alerts_hidden_by_truncation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return windows that alert on the exact mean but not on the truncated average."""
    return (
        load_finalized_windows(spark, data_dir, replace(rules, exact_mean=False))
        .withColumn("mean_temperature", mean())
        .where(is_alert(rules, "mean_temperature") & ~col("is_alert"))
        .select(*WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS, "mean_temperature")
    )


def alerts_hidden_by_missing_temperature(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return windows that did not alert because missing temperatures were counted as zero."""
    return (
        load_windowed_readings(spark, data_dir, rules)
        .groupBy(*WINDOW_KEY_COLUMNS)
        .agg(*reading_total_aggs(), count_if("is_blank").alias("blank_count"))
        .select(
            *WINDOW_KEY_COLUMNS,
            "reading_count",
            "blank_count",
            average(rules).alias("avg_temperature"),
            average(rules, count="(reading_count - blank_count)").alias("measured_avg"),
        )
        .where(is_alert(rules, "measured_avg") & ~is_alert(rules))
    )


def sum_overflow_windows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return windows whose sum would overflow a 32-bit total, with the wrapped sum and average."""
    wrapped_sum = expr(
        f"CAST(pmod(temperature_sum + {2**31}, {2**32}) - {2**31} AS INT)"
    )
    return (
        load_finalized_windows(spark, data_dir, rules)
        .withColumn("wrapped_sum", wrapped_sum)
        .where("wrapped_sum <> temperature_sum")
        .withColumn("wrapped_avg", average(rules, "wrapped_sum"))
        .select(
            *WINDOW_KEY_COLUMNS,
            "reading_count",
            "temperature_sum",
            "avg_temperature",
            "wrapped_sum",
            "wrapped_avg",
            (col("is_alert") != is_alert(rules, "wrapped_avg")).alias("alert_differs"),
        )
    )


def split_windows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return windows that span multiple partitions, whose live averages may disagree."""
    partition_totals = window_totals(
        load_windowed_readings(spark, data_dir, rules), by=PARTITION_WINDOW_KEY_COLUMNS
    )
    has_alert_conflict = is_alert(rules, "highest_avg") & ~is_alert(rules, "lowest_avg")
    return (
        partition_totals.withColumn("part_avg", average(rules))
        .groupBy(*WINDOW_KEY_COLUMNS)
        .agg(
            *merge_total_aggs(),
            count("*").alias("partition_count"),
            F.min("part_avg").alias("lowest_avg"),
            F.max("part_avg").alias("highest_avg"),
        )
        .where("partition_count > 1")
        .select(
            *WINDOW_KEY_COLUMNS,
            "partition_count",
            "lowest_avg",
            "highest_avg",
            average(rules).alias("avg_temperature"),
            has_alert_conflict.alias("alert_disputed"),
        )
    )
