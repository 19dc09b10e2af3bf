"""Changelogs of window averages and alerts, updated as readings arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, max_by, when

from degreewatch.functions.averages import is_alert
from degreewatch.functions.messages import format_alert_message, format_average
from degreewatch.functions.times import add_seconds, period_start
from degreewatch.operators.balance import lookup_join
from degreewatch.operators.lateness import (
    PARTITION_WINDOW_START_COLUMNS,
    arrived_after,
    compute_closing_offsets,
)
from degreewatch.operators.offset_order import measure_skew, running_totals
from degreewatch.operators.windows import (
    PARTITION_WINDOW_KEY_COLUMNS,
    TOTAL_COLUMNS,
    finalize_windows,
    window_totals,
)
from degreewatch.plans.feed.lateness import build_reading_timings
from degreewatch.plans.inputs import decode_windowed_readings
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize
from degreewatch.sources.tables import read_table


def average_changelog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every revision of each window's average, with its log line."""
    return _load_revisions(spark, data_dir, rules).select(
        *PARTITION_WINDOW_KEY_COLUMNS,
        "reading_count",
        "record_offset",
        "temperature_sum",
        "avg_temperature",
        format_average().alias("line"),
    )


def alert_changelog(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every alerting revision with its message. Alerts are never merged or retracted."""
    alerts = _load_revisions(spark, data_dir, rules).where("is_alert")
    return alerts.select(
        *PARTITION_WINDOW_KEY_COLUMNS,
        "window_end",
        "reading_count",
        "record_offset",
        "avg_temperature",
        format_alert_message(rules).alias("message"),
    )


def transient_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return windows that alerted while open but ended at or below the threshold."""
    return (
        _load_revisions(spark, data_dir, rules)
        .groupBy(*PARTITION_WINDOW_KEY_COLUMNS)
        .agg(
            expr("min(record_offset) FILTER (WHERE is_alert) AS first_alert_offset"),
            count_if("is_alert").alias("alert_revisions"),
            F.max("avg_temperature").alias("peak_avg"),
            max_by("avg_temperature", "reading_count").alias("final_avg"),
        )
        .where(is_alert(rules, "peak_avg") & ~is_alert(rules, "final_avg"))
    )


def merge_between_flushes(
    records: DataFrame, rules: Rules, flush_seconds: int
) -> DataFrame:
    """Return one update per changed window per flush, as a live monitor would publish them.

    A partition flushes whenever its stream time crosses a multiple of ``flush_seconds``, and again
    at end of input, so the output depends only on the records. ``merged_revisions`` counts the
    readings merged into an update, ``is_open`` indicates whether more updates may follow, and
    ``message`` holds the alert message for updates above the threshold.
    """
    if flush_seconds <= 0:
        raise ValueError(f"flush_seconds must be positive, got {flush_seconds}")
    on_time_readings = (
        build_reading_timings(records, rules, "record_key", "temperature")
        .where("NOT is_late")
        .withColumn("due", add_seconds("greatest(stream_time, ts)", flush_seconds))
        .withColumn("flushed_at", period_start("due", flush_seconds))
    )
    cumulative_window = Window.partitionBy(*PARTITION_WINDOW_KEY_COLUMNS).orderBy(
        "flushed_at"
    )
    running_sums = {name: F.sum(name).over(cumulative_window) for name in TOTAL_COLUMNS}
    flush_deltas = window_totals(
        on_time_readings, [*PARTITION_WINDOW_KEY_COLUMNS, "flushed_at"]
    )
    updates = flush_deltas.withColumns(
        {"merged_revisions": col("reading_count"), **running_sums}
    )
    return finalize_windows(updates, rules).select(
        "flushed_at",
        *PARTITION_WINDOW_KEY_COLUMNS,
        "window_end",
        "merged_revisions",
        *TOTAL_COLUMNS,
        "avg_temperature",
        (col("flushed_at") < add_seconds("window_end", rules.grace_seconds)).alias(
            "is_open"
        ),
        "is_alert",
        format_average().alias("line"),
        when(col("is_alert"), format_alert_message(rules)).alias("message"),
    )


def merged_live_updates(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    flush_seconds: int = 30,
) -> DataFrame:
    """Reproduce the live monitor's output: one update per changed window per flush."""
    records = read_table(spark, data_dir, "sensor_records")
    return merge_between_flushes(records, rules, flush_seconds)


def _load_revisions(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    records = read_table(spark, data_dir, "sensor_records")
    readings = decode_windowed_readings(records, rules)
    grace_by_column = {"closing_offset": rules.grace_seconds}
    closing_offsets = materialize(
        compute_closing_offsets(readings, rules.window_seconds, grace_by_column)
    )
    readings_with_offsets = lookup_join(
        readings, closing_offsets, PARTITION_WINDOW_START_COLUMNS
    )
    on_time_readings = readings_with_offsets.where(~arrived_after("closing_offset"))
    return finalize_windows(
        running_totals(on_time_readings, measure_skew(records, rules, closing_offsets)),
        rules,
    )
