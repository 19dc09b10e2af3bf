"""High-temperature alerts, episodes and site incidents. The transforms take finalized windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    row_number,
    struct,
)

from degreewatch.functions.messages import format_alert_message, format_alert_trace
from degreewatch.functions.times import HOUR, MINUTE, add_seconds, period_start
from degreewatch.operators.series import as_of_join
from degreewatch.operators.windows import WINDOW_KEY_COLUMNS, with_streak_ids
from degreewatch.plans.inputs import load_sensor_sites, load_finalized_windows
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize
from degreewatch.sources.tables import read_table


def filter_above_key_threshold(
    windows: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Return windows that exceed their key's threshold as of the window start.

    Changes with the same timestamp are resolved by highest ``change_id``. Falls back to
    ``rules.threshold`` if no change applies or its threshold is null.
    """
    window_seconds = rules.window_seconds
    effective_start = add_seconds(
        "made_in", f"IF(made_in < valid_from, {window_seconds}, 0)"
    )
    effective_changes = (
        changes.withColumn("made_in", period_start("valid_from", window_seconds))
        .groupBy("record_key", effective_start.alias("window_start"))
        .agg(F.max(struct("valid_from", "change_id", "threshold")).alias("change"))
    )
    threshold_sql = f"coalesce(change.threshold, {rules.threshold}) AS threshold"
    return (
        as_of_join(
            windows.select(*WINDOW_KEY_COLUMNS, "avg_temperature"),
            effective_changes,
            "change",
        )
        .selectExpr(
            *WINDOW_KEY_COLUMNS, "avg_temperature", threshold_sql, "change.change_id"
        )
        .where("avg_temperature > threshold")
    )


def merge_into_episodes(windows: DataFrame, rules: Rules) -> DataFrame:
    """Merge consecutive alert windows per key. A non-alerting or empty window ends an episode."""
    return (
        with_streak_ids(windows.where("is_alert"), "record_key", rules)
        .groupBy("record_key", "streak")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            _scale_to_minutes(count("*"), rules).alias("hot_minutes"),
            F.max("avg_temperature").alias("peak_avg"),
        )
        .drop("streak")
    )


def find_site_incidents(
    windows: DataFrame, sites: DataFrame, rules: Rules, min_keys: int = 2
) -> DataFrame:
    """Find contiguous periods in which at least ``min_keys`` sensors at a site alerted at once."""
    alert_windows = materialize(
        windows.where("is_alert")
        .join(sites, "record_key")
        .select("site_id", *WINDOW_KEY_COLUMNS, "window_end", "avg_temperature")
    )
    site_windows = alert_windows.groupBy("site_id", "window_start").agg(
        count("*").alias("hot_keys")
    )
    incidents = with_streak_ids(
        site_windows.where(col("hot_keys") >= min_keys), "site_id", rules
    )
    return (
        alert_windows.join(incidents, ["site_id", "window_start"])
        .groupBy("site_id", "streak")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.max("window_end").alias("incident_end"),
            F.max("hot_keys").alias("peak_keys"),
            count_distinct("record_key").alias("involved_keys"),
            F.max("avg_temperature").alias("peak_avg"),
        )
        .drop("streak")
    )


def rank_hottest(windows: DataFrame, rules: Rules, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` keys per hour, ranked by degree-minutes above the threshold.

    Spark applies the top-N limit within each task before the final ranking of an hour.
    """
    hot_minutes = _scale_to_minutes(count("*"), rules)
    degree_minutes = _scale_to_minutes(
        F.sum(col("avg_temperature") - rules.threshold), rules
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("degree_minutes"), "record_key"
    )
    return (
        windows.where("is_alert")
        .groupBy(period_start("window_start", HOUR).alias("hour_start"), "record_key")
        .agg(hot_minutes.alias("hot_minutes"), degree_minutes.alias("degree_minutes"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("hour_start", "place", "record_key", "hot_minutes", "degree_minutes")
    )


def high_temperature_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return windows whose final average exceeds the threshold, with alert trace and message."""
    alert_windows = load_finalized_windows(spark, data_dir, rules).where("is_alert")
    return alert_windows.select(
        *WINDOW_KEY_COLUMNS,
        "window_end",
        "avg_temperature",
        format_alert_trace().alias("trace"),
        format_alert_message(rules).alias("message"),
    )


def per_sensor_threshold_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts based on the operator-defined sensor thresholds in ``threshold_changes``."""
    changes = read_table(spark, data_dir, "threshold_changes")
    return filter_above_key_threshold(
        load_finalized_windows(spark, data_dir, rules), changes, rules
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each sensor's consecutive alert windows into one row per overheating episode."""
    return merge_into_episodes(load_finalized_windows(spark, data_dir, rules), rules)


def site_heat_incidents(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return periods when multiple sensors at a site alerted, ruling out a single faulty probe."""
    windows = load_finalized_windows(spark, data_dir, rules)
    return find_site_incidents(windows, load_sensor_sites(spark, data_dir), rules)


def hottest_sensors(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten sensors per hour by degree-minutes above the threshold."""
    return rank_hottest(load_finalized_windows(spark, data_dir, rules), rules)


def _scale_to_minutes(window_total: Column, rules: Rules) -> Column:
    """Convert a total from window units to minutes, rounding down."""
    return floor(window_total * rules.window_seconds / MINUTE)
