"""Climate statistics per sensor and per room type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, lead, ln, when

from degreewatch.functions.averages import mean
from degreewatch.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    period_start,
    utc_date,
    utc_hour,
)
from degreewatch.operators.balance import estimate_task_count
from degreewatch.operators.quantiles import (
    with_cumulative_counts,
    build_histogram,
    median,
    quantile,
)
from degreewatch.operators.time_order import compute_value_durations, with_time_blocks
from degreewatch.plans.inputs import (
    SALTED_KEY_COLUMNS,
    deduplicate_readings,
    load_history_temperatures,
)
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.sources.tables import read_table

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Sentinel values that a probe reports after a reset (85) and when disconnected (-127).
ERROR_CODES = (85, -127)

ZERO_CELSIUS_IN_KELVIN = 273.15
# The conventional activation energy of 83.144 kJ/mol divided by the gas constant.
ACTIVATION_KELVIN = 10_000


def summarize_days(history: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate temperature and humidity per sensor and UTC day, ignoring null values."""
    group_cols = ("record_key", "reading_date")
    deduplicated = deduplicate_readings(
        history.where("record_key IS NOT NULL"), estimate_task_count(history)
    )
    readings = deduplicated.withColumns(
        {"reading_date": utc_date("ts"), "hour_of_day": utc_hour("ts")}
    )
    histogram = build_histogram(
        readings,
        group_cols,
        "temperature",
        count("*").alias("readings"),
        F.sum("humidity").alias("humidity_sum"),
        count("humidity").alias("humidity_count"),
        expr(
            "bit_or(IF(temperature IS NULL, 0, shiftleft(1, hour_of_day))) AS hour_mask"
        ),
    )
    return (
        with_cumulative_counts(histogram, group_cols, "temperature")
        .groupBy(*group_cols)
        .agg(
            F.sum("readings").alias("reading_count"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            mean("sum(temperature * occurrences)", "sum(occurrences)").alias(
                "mean_temperature"
            ),
            median("temperature").alias("median_temperature"),
            mean("sum(humidity_sum)", "sum(humidity_count)").alias("mean_humidity"),
            expr(
                f"sum(IF(temperature > {rules.threshold}, occurrences, 0)) AS hot_readings"
            ),
            expr("CAST(bit_count(bit_or(hour_mask)) AS BIGINT) AS covered_hours"),
        )
    )


def measure_exposure(
    history: DataFrame, rules: Rules, max_hold_seconds: int = 2 * HOUR
) -> DataFrame:
    """Compute each sensor's hours and degree-hours above the threshold.

    Readings arrive at irregular intervals, so each is weighted by the time until the next. If
    several share a timestamp, the maximum temperature is used.
    """
    valid_readings = history.dropna(subset=["record_key", "temperature"])
    readings = valid_readings.groupBy("record_key", "ts").agg(
        F.max("temperature").alias("temperature")
    )
    durations = compute_value_durations(
        with_time_blocks(readings, valid_readings, DAY), "temperature", max_hold_seconds
    )
    excess = f"greatest(CAST(temperature AS DOUBLE) - ({rules.threshold}), 0)"
    micros_per_hour = HOUR * MICROS_PER_SECOND
    return durations.groupBy("record_key").agg(
        expr(f"sum(held_micros) / {micros_per_hour} AS covered_hours"),
        expr(f"sum(IF({excess} > 0, held_micros, 0)) / {micros_per_hour} AS hot_hours"),
        expr(f"sum({excess} * held_micros) / {micros_per_hour} AS degree_hours"),
    )


def compute_mean_kinetic_temperatures(
    history: DataFrame, error_codes: Sequence[int] = ERROR_CODES
) -> DataFrame:
    """Compute each sensor's mean kinetic temperature (MKT).

    MKT is the constant temperature that would degrade stored goods as much as the recorded history
    did. Degradation accelerates exponentially with heat, so warm periods weigh more than in the
    arithmetic mean. All hours with a temperature are weighted equally. Only ``error_codes`` are
    excluded, and they are counted separately. A sensor that reported nothing else has null means.
    """
    is_error = col("temperature").isin(list(error_codes))
    valid_temperature = when(~is_error, col("temperature"))
    kelvin = valid_temperature + ZERO_CELSIUS_IN_KELVIN
    decay_rate = when(kelvin <= 0, 0.0).otherwise(exp(-ACTIVATION_KELVIN / kelvin))
    kinetic_temperature = (
        -ACTIVATION_KELVIN / ln(avg("decay_rate")) - ZERO_CELSIUS_IN_KELVIN
    )
    keyed_readings = history.where("record_key IS NOT NULL")
    num_partitions = estimate_task_count(history)
    return (
        deduplicate_readings(
            keyed_readings.select("reading_id", "record_key", "ts", "temperature"),
            num_partitions,
        )
        .groupBy(*SALTED_KEY_COLUMNS)
        .agg(
            count(valid_temperature).alias("readings"),
            F.sum(valid_temperature).alias("temperature_sum"),
            F.sum(decay_rate).alias("decay_sum"),
            count_if(is_error).alias("errors"),
        )
        .repartition(num_partitions, "record_key")
        .groupBy("record_key", "hour_start")
        .agg(
            mean("sum(temperature_sum)", "sum(readings)").alias("hour_mean"),
            mean("sum(decay_sum)", "sum(readings)").alias("decay_rate"),
            F.sum("errors").alias("errors"),
        )
        .groupBy("record_key")
        .agg(
            count("hour_mean").alias("covered_hours"),
            F.sum("errors").alias("error_code_count"),
            avg("hour_mean").alias("mean_temperature"),
            kinetic_temperature.alias("kinetic_temperature"),
        )
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean ``temperature`` per key for each UTC hour (``hour_start``) with readings."""
    hour_start = period_start("ts", HOUR).alias("hour_start")
    return readings.groupBy("record_key", hour_start).agg(
        avg("temperature").alias("temperature")
    )


def interpolate_gaps(hourly_means: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_hours``. Longer gaps are left unfilled."""
    window_spec = Window.partitionBy("record_key").orderBy("hour_start")
    hours_to_next = f"(unix_seconds(next_start) - unix_seconds(hour_start)) DIV {HOUR}"
    return (
        hourly_means.withColumns(
            {
                "next_start": lead("hour_start").over(window_spec),
                "rise": lead("temperature").over(window_spec) - col("temperature"),
            }
        )
        .selectExpr(
            "*",
            f"IF({hours_to_next} <= {max_gap_hours + 1}, {hours_to_next}, 1) AS steps",
        )
        .selectExpr("*", "explode(sequence(0, steps - 1)) AS step")
        .select(
            "record_key",
            add_seconds("hour_start", f"step * {HOUR}").alias("hour_start"),
            expr("temperature + coalesce(rise, 0) * step / steps AS temperature"),
            expr("step > 0 AS is_filled"),
        )
    )


def compute_placement_percentiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute temperature percentiles per room type and UTC day.

    A histogram of integer degrees is smaller than a quantile sketch, and gives exact percentiles.
    It is pre-aggregated per key, so a hot key contributes only a few rows to the ``sensors`` join.
    """
    group_cols = ("placement", "reading_date")
    dated_readings = readings.withColumn("reading_date", utc_date("ts"))
    histogram = (
        build_histogram(dated_readings, ("record_key", "reading_date"), "temperature")
        .join(sensors, "record_key", "left")
        .groupBy(*group_cols, "temperature")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return (
        with_cumulative_counts(histogram, group_cols, "temperature")
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences").alias("reading_count"),
            *(
                quantile("temperature", probability).alias(name)
                for name, probability in PERCENTILES.items()
            ),
        )
    )


def daily_climate_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily temperature and humidity statistics per sensor for long-term reports."""
    return summarize_days(read_table(spark, data_dir, "reading_history"), rules)


def heat_exposure(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each sensor's hours and degree-hours above the threshold."""
    return measure_exposure(read_table(spark, data_dir, "reading_history"), rules)


def mean_kinetic_temperature(
    spark: SparkSession, data_dir: str, error_codes: Sequence[int] = ERROR_CODES
) -> DataFrame:
    """Return each sensor's mean kinetic temperature, the standard cold-chain metric."""
    return compute_mean_kinetic_temperatures(
        read_table(spark, data_dir, "reading_history"), error_codes
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's history to hourly means and interpolate short gaps."""
    return interpolate_gaps(
        compute_hourly_means(load_history_temperatures(spark, data_dir))
    )


def temperature_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature percentiles per room type, as a basis for setting thresholds."""
    sensors = read_table(spark, data_dir, "sensors")
    return compute_placement_percentiles(
        load_history_temperatures(spark, data_dir), sensors
    )
