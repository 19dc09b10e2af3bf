"""Forecast each sensor's hourly temperatures for the day after a cutoff.

Each forecast is the sensor's seasonal (hour-of-day) temperature plus a drift term estimated from
recent residuals, which tracks probe drift. All components are medians, so the forecast is robust
to error codes and short spikes.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, median

from degreewatch.functions.times import DAY, HOUR, utc_hour
from degreewatch.operators.balance import estimate_task_count
from degreewatch.operators.quantiles import build_histogram, compute_histogram_medians
from degreewatch.plans.inputs import (
    SALTED_KEY_COLUMNS,
    load_history_temperatures,
    with_salt,
)
from degreewatch.session import new_work_dir
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2025, 6, 29, tzinfo=UTC)
MIN_READINGS = 24
RECENT_HOURS = 72

KEY_HOUR = ("record_key", "hour_start")
FORECAST_SCHEMA = "record_key STRING, hour_start TIMESTAMP, forecast DOUBLE, actual DOUBLE, baseline DOUBLE"
FORECAST_ERROR_SCHEMA = "scored_hours BIGINT, model_error DOUBLE, baseline_error DOUBLE"


def forecast_day(
    readings: DataFrame, cutoff: datetime, tasks: int | None = None
) -> DataFrame:
    """Return an hourly ``forecast`` for the day from ``cutoff``, for each key with enough history.

    ``baseline`` is the key's overall median and ``actual`` is the observed median for that hour, if
    any. The forecast and baseline use only readings before the cutoff. ``tasks`` sets the number of
    partitions; by default it is estimated by counting the readings.
    """
    start = int(cutoff.timestamp())
    if cutoff.tzinfo is None or cutoff.timestamp() % HOUR:
        raise ValueError(
            f"cutoff must be a whole UTC hour with a time zone, got {cutoff}"
        )
    salted = with_salt(readings).where(f"ts < timestamp_seconds({start + DAY})")
    # Partition by key: hourly histograms are small even for hot keys, and later steps are per key.
    histogram = (
        build_histogram(salted, SALTED_KEY_COLUMNS, "temperature")
        .repartition(tasks or estimate_task_count(readings), "record_key")
        .groupBy(*KEY_HOUR, "temperature")
        .agg(F.sum("occurrences").alias("occurrences"))
    )

    count_before_cutoff = expr(
        f"sum(IF(hour_start < timestamp_seconds({start}), occurrences, 0))"
    )
    history = histogram.groupBy("record_key", "temperature").agg(
        count_before_cutoff.alias("occurrences")
    )
    grid = (
        compute_histogram_medians(
            history.where("occurrences > 0"), ["record_key"], "temperature"
        )
        .where(col("value_count") >= MIN_READINGS)
        .selectExpr(
            "*", f"explode(sequence({start}L, {start + DAY - HOUR}L, {HOUR}L)) AS epoch"
        )
        .selectExpr(
            "record_key", "timestamp_seconds(epoch) AS hour_start", "median AS baseline"
        )
        .withColumn("hour_of_day", utc_hour("hour_start"))
    )
    hourly_profile = _build_hourly_profile(histogram, start)
    return grid.join(hourly_profile, ["record_key", "hour_of_day"], "left").selectExpr(
        "record_key",
        "hour_start",
        "coalesce(expected, baseline) AS forecast",
        "actual",
        "baseline",
    )


def compute_holdout_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and baseline over hours with an actual."""
    return forecasts.selectExpr(
        "count(actual) AS scored_hours",
        "avg(abs(forecast - actual)) AS model_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast the day after the cutoff from ``reading_history`` to anticipate high temperatures.

    Forecasts are written to the ``forecasts`` table, and model and baseline errors to ``errors``.
    """
    output_dir = output or new_work_dir(spark, "forecast")
    forecasts = VersionedTable(spark, f"{output_dir}/forecasts", FORECAST_SCHEMA)
    errors = VersionedTable(spark, f"{output_dir}/errors", FORECAST_ERROR_SCHEMA)
    tasks = estimate_task_count(read_table(spark, data_dir, "reading_history"))
    forecasts.replace(
        forecast_day(load_history_temperatures(spark, data_dir), cutoff, tasks)
    )
    errors.replace(compute_holdout_errors(forecasts.read()))
    logger.info(
        "mean absolute errors on the held-out day: %s", errors.read().first().asDict()
    )
    return forecasts.read().drop("baseline")


def _build_hourly_profile(histogram: DataFrame, start: int) -> DataFrame:
    """Return ``expected`` and ``actual`` temperatures after ``start``, per key and hour of day."""
    hourly_medians = (
        compute_histogram_medians(histogram, KEY_HOUR, "temperature")
        .withColumn("hour_of_day", utc_hour("hour_start"))
        .selectExpr(
            "*", f"IF(hour_start < timestamp_seconds({start}), median, NULL) AS past"
        )
    )
    key_window = Window.partitionBy("record_key")
    recency_rank = count("past").over(key_window.orderBy(desc("hour_start")))
    seasonal_median = median("past").over(
        Window.partitionBy("record_key", "hour_of_day")
    )
    drift = median(expr(f"IF(age <= {RECENT_HOURS}, past - usual, NULL)")).over(
        key_window
    )
    return (
        hourly_medians.withColumns({"age": recency_rank, "usual": seasonal_median})
        .withColumn("drift", drift)
        .groupBy("record_key", "hour_of_day")
        .agg(
            expr("max(usual + drift) AS expected"),
            expr("max(IF(past IS NULL, median, NULL)) AS actual"),
        )
    )
