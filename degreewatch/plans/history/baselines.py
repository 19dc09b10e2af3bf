"""Per-sensor baselines, anomaly detection and drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by

from degreewatch.functions.times import utc_date, utc_hour
from degreewatch.operators.balance import lookup_join
from degreewatch.operators.clipping import clip_outliers
from degreewatch.operators.quantiles import (
    with_cumulative_counts,
    build_histogram,
    median,
    compute_medians,
)
from degreewatch.plans.inputs import (
    get_distinct_temperatures,
    load_history_temperatures,
    load_sensor_sites,
)
from degreewatch.session import materialize
from degreewatch.sources.tables import read_table


def find_hourly_anomalies(
    history: DataFrame, max_deviation: float = 5, min_readings: int = 5
) -> DataFrame:
    """Find historical readings far from their sensor's median for that hour of day.

    Outliers are identified from a histogram, so only those few temperatures are joined back.
    """
    group_columns = ["record_key", "hour_of_day"]
    hour_of_day = utc_hour("ts")
    readings = get_distinct_temperatures(history).withColumn("hour_of_day", hour_of_day)
    outliers = (
        with_cumulative_counts(
            build_histogram(readings, group_columns, "temperature"),
            group_columns,
            "temperature",
        )
        .where(col("group_total") >= min_readings)
        .withColumn(
            "usual_temperature",
            median("temperature").over(Window.partitionBy(*group_columns)),
        )
        .withColumn("deviation", expr("temperature - usual_temperature"))
        .where(F.abs("deviation") > max_deviation)
    )
    history_with_hour = history.withColumn("hour_of_day", hour_of_day)
    return (
        lookup_join(history_with_hour, outliers, [*group_columns, "temperature"])
        .where("deviation IS NOT NULL")
        .select(
            "reading_id",
            "record_key",
            "ts",
            "temperature",
            "usual_temperature",
            "deviation",
        )
        .distinct()
    )


def measure_drift(
    readings: DataFrame, sites: DataFrame, min_readings: int = 6, min_sensors: int = 3
) -> DataFrame:
    """Measure each sensor's drift relative to the other sensors at its site.

    A sensor's daily bias is its median minus the median of the site's sensor medians. Drift is the
    change in bias from the sensor's first day to its last.
    """
    site_day_columns = ["site_id", "reading_date"]
    readings_with_date = readings.withColumn("reading_date", utc_date("ts"))
    sensor_medians = materialize(
        compute_medians(
            readings_with_date, ["record_key", "reading_date"], "temperature"
        )
        .where(col("value_count") >= min_readings)
        .join(sites, "record_key")
        .selectExpr("record_key", *site_day_columns, "median AS level")
    )
    site_medians = compute_medians(sensor_medians, site_day_columns, "level").where(
        col("value_count") >= min_sensors
    )
    return (
        sensor_medians.join(site_medians, site_day_columns)
        .withColumn("bias", expr("level - median"))
        .groupBy("record_key", "site_id")
        .agg(
            count("*").alias("day_count"),
            min_by("bias", "reading_date").alias("first_bias"),
            max_by("bias", "reading_date").alias("last_bias"),
        )
        .where("day_count >= 2")
        .withColumn("drift", expr("last_bias - first_bias"))
    )


def hour_of_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are anomalous for their sensor and hour, e.g. from a thawing freezer."""
    return find_hourly_anomalies(read_table(spark, data_dir, "reading_history"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's drift relative to its site, to identify probes for recalibration."""
    return measure_drift(
        load_history_temperatures(spark, data_dir), load_sensor_sites(spark, data_dir)
    )


def clipped_baselines(spark: SparkSession, data_dir: str, sigmas: int = 3) -> DataFrame:
    """Compute each sensor's baseline and spread after sigma clipping until no outliers remain."""
    readings = load_history_temperatures(spark, data_dir)
    return clip_outliers(readings, sigmas).selectExpr(
        "record_key",
        "kept_count",
        "removed_count",
        "clips AS rounds",
        "mean AS baseline",
        "deviation AS spread",
    )
