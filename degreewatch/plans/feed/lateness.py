"""Reports on late readings, event-time lag and sensor clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from degreewatch.functions.times import MICROS_PER_SECOND, add_seconds, micros_between
from degreewatch.operators.decoding import POSITION_COLUMNS
from degreewatch.operators.offset_order import (
    measure_skew,
    estimate_block_task_count,
    with_neighbour_time,
    with_stream_time,
)
from degreewatch.operators.quantiles import (
    with_cumulative_counts,
    build_histogram,
    median,
)
from degreewatch.operators.windows import assign_windows
from degreewatch.plans.inputs import decode_windowed_readings
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.sources.tables import read_table

_LAG_MICROS = "greatest(unix_micros(stream_time) - unix_micros(ts), 0)"


def build_reading_timings(
    records: DataFrame, rules: Rules, *columns: str, once: bool = False
) -> DataFrame:
    """Return each reading's position, timestamp, ``columns``, window, stream time and ``is_late``.

    If ``once`` is true, redelivered records are deduplicated.
    """
    readings = decode_windowed_readings(records, rules).select(
        *POSITION_COLUMNS, "ts", *columns
    )
    skew = measure_skew(records, rules)
    timed_readings = with_stream_time(
        readings, skew, estimate_block_task_count(records), once=once
    )
    window_close_time = add_seconds("window_end", rules.grace_seconds)
    return (
        assign_windows(timed_readings, rules)
        .withColumn("window_end", add_seconds("window_start", rules.window_seconds))
        .withColumn(
            "is_late", coalesce(window_close_time <= col("stream_time"), lit(False))
        )
    )


def find_clock_jumps(
    records: DataFrame, rules: Rules, jump_seconds: int = 60
) -> DataFrame:
    """Find large forward jumps in a partition's stream time and count the resulting late readings.

    A jump is the first reading to reach its timestamp, so the readings it makes late are those
    whose stream time equals that timestamp. Redelivered records are deduplicated.
    """
    is_jump = col("ahead") > jump_seconds * MICROS_PER_SECOND
    jump_or_late_readings = (
        build_reading_timings(records, rules, "record_key")
        .withColumn("ahead", micros_between("stream_time", "ts"))
        .where(is_jump | col("is_late"))
        .selectExpr(
            *POSITION_COLUMNS,
            "record_key",
            "is_late",
            "ahead",
            "greatest(ts, stream_time) AS ts",
        )
        .distinct()
    )
    return (
        jump_or_late_readings.groupBy("partition_id", "ts")
        .agg(
            F.max(when(is_jump, struct("record_offset", "record_key", "ahead"))).alias(
                "jump"
            ),
            count_if("is_late").alias("late_count"),
            expr("count(DISTINCT IF(is_late, record_key, NULL)) AS affected_keys"),
        )
        .where("jump IS NOT NULL")
        .selectExpr(
            "partition_id",
            "jump.record_offset",
            "jump.record_key",
            "ts",
            "jump.ahead DIV 1000 AS jump_ms",
            "late_count",
            "affected_keys",
        )
    )


def estimate_lag_percentiles(
    records: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate percentiles of reading lag behind the partition's stream time, in milliseconds.

    Returns one row per partition, plus a grand total row with a null partition. The percentiles
    come from mergeable sketches, with a relative rank error of at most ``rank_error``.
    """
    percentiles = percentile_approx("lag_ms", [0.5, 0.95, 0.99], int(1 / rank_error))
    return (
        build_reading_timings(records, DEFAULT_RULES)
        .selectExpr("partition_id", f"{_LAG_MICROS} DIV 1000 AS lag_ms")
        .rollup("partition_id")
        .agg(
            count("*").alias("reading_count"),
            F.max("lag_ms").alias("max_lag_ms"),
            percentiles.alias("estimates"),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            "estimates[0] AS p50_ms",
            "estimates[1] AS p95_ms",
            "estimates[2] AS p99_ms",
        )
    )


def diagnose_lags(
    records: DataFrame,
    rules: Rules,
    drift_seconds: int = 30,
    incident_seconds: int = 120,
) -> DataFrame:
    """Classify each sensor's lag relative to records at nearby offsets and count its late readings.

    A median lag beyond ``drift_seconds`` indicates a ``slow clock`` or a ``fast clock``. An
    occasional lag beyond ``incident_seconds`` indicates a ``backlog`` or a forward ``clock leap``.
    A ``punctual`` sensor can still have readings dropped because of another sensor's clock skew.
    Lags are in whole seconds and negative if ahead. Redelivered records are deduplicated.
    """
    deduplicated = build_reading_timings(records, rules, "record_key", once=True).drop(
        "stream_time"
    )
    lag = expr(f"(unix_micros(nearby_time) - unix_micros(ts)) DIV {MICROS_PER_SECOND}")
    with_nearby_time = with_neighbour_time(
        deduplicated, tasks=estimate_block_task_count(records)
    )
    readings = with_nearby_time.withColumn("lag_seconds", lag)
    late_count = count_if("is_late").alias("late")
    histogram = build_histogram(readings, ["record_key"], "lag_seconds", late_count)
    diagnosis = (
        when(col("usual_lag_seconds") > drift_seconds, "slow clock")
        .when(col("usual_lag_seconds") < -drift_seconds, "fast clock")
        .when(col("least_lag_seconds") < -incident_seconds, "clock leap")
        .when(col("worst_lag_seconds") > incident_seconds, "backlog")
        .otherwise("punctual")
    )
    return (
        with_cumulative_counts(histogram, ["record_key"], "lag_seconds")
        .groupBy("record_key")
        .agg(
            F.sum("occurrences").alias("reading_count"),
            F.sum("late").alias("late_count"),
            median("lag_seconds").alias("usual_lag_seconds"),
            F.min("lag_seconds").alias("least_lag_seconds"),
            F.max("lag_seconds").alias("worst_lag_seconds"),
        )
        .withColumn("diagnosis", diagnosis)
    )


def late_readings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return readings that missed the grace period, with their window and partition stream time."""
    records = read_table(spark, data_dir, "sensor_records")
    dropped_readings = build_reading_timings(
        records, rules, "record_key", "temperature"
    ).where("is_late")
    return dropped_readings.select(
        *POSITION_COLUMNS,
        "record_key",
        "ts",
        "temperature",
        "window_start",
        "window_end",
        "stream_time",
    )


def clock_jumps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return records whose timestamp jumped ahead and closed their partition's windows early."""
    return find_clock_jumps(read_table(spark, data_dir, "sensor_records"), rules)


def lateness_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far out of order readings arrive, to help tune the grace period."""
    return estimate_lag_percentiles(read_table(spark, data_dir, "sensor_records"))


def sensor_clock_lag(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each sensor's late reading count and whether its own clock is the cause."""
    return diagnose_lags(read_table(spark, data_dir, "sensor_records"), rules)
