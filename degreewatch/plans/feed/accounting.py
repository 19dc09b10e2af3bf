"""Reconciliation and data quality metrics for the feed's records and producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    shiftright,
    struct,
    trim,
    xxhash64,
)

from degreewatch.functions.times import DAY, HOUR, MINUTE, period_start
from degreewatch.operators.balance import repartition_small_scan
from degreewatch.operators.decoding import POSITION_COLUMNS, decode
from degreewatch.operators.tally import WindowTotalsSummary
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.sources.tables import read_table

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def reconcile_partition_counts(records: DataFrame, rules: Rules) -> DataFrame:
    """Count each partition's rows by first matching category: rejected, keyless, late, counted."""
    summary = WindowTotalsSummary(records, rules)
    late_counts = (
        summary.late_readings()
        .groupBy("partition_id")
        .agg(count("*").alias("late_rows"))
    )
    return (
        _compute_delivery_stats(records)
        .join(summary.row_counts(), "partition_id", "left")
        .join(late_counts, "partition_id", "left")
        .fillna({"late_rows": 0})
        .selectExpr(
            "partition_id",
            "row_count",
            "rejected_rows",
            "keyless_rows",
            "late_rows",
            "keyed_rows - late_rows AS counted_rows",
            "row_count - offset_count AS repeated_rows",
            "first_offset",
            "last_offset",
        )
    )


def compute_firmware_reject_rates(records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the reject rate and most common reject reason per device model and firmware.

    Records are pre-aggregated by key before the registry join, so hot keys do not skew it.
    """
    return (
        decode(repartition_small_scan(records, *POSITION_COLUMNS))
        .groupBy("record_key", "reason")
        .agg(count("*").alias("records"))
        .join(sensors, "record_key", "left")
        .groupBy("model", "firmware", "reason")
        .agg(F.sum("records").alias("records"))
        .withColumn("rejected", expr("IF(reason IS NULL, 0, records)"))
        .groupBy("model", "firmware")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("rejected").alias("rejected_count"),
            expr("sum(rejected) / sum(records) AS reject_share"),
            expr("min_by(reason, struct(-rejected, reason)) AS top_reason"),
        )
    )


def find_resent_messages(records: DataFrame) -> DataFrame:
    """Find duplicates by key, timestamp and payload, ignoring redeliveries of the same offset."""
    return (
        repartition_small_scan(records, "record_key", "ts")
        .where("record_key IS NOT NULL")
        .distinct()
        .groupBy("ts", "record_key", "payload")
        .agg(
            F.min(struct(*POSITION_COLUMNS)).alias("first"), count("*").alias("copies")
        )
        .where("copies > 1")
        .selectExpr(
            "first.partition_id AS first_partition_id",
            "first.record_offset AS first_offset",
            "record_key",
            "ts",
            "copies",
        )
    )


def reconcile_with_registry(records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Reconcile the feed's keys with the device registry.

    Each key is ``reporting``, ``silent`` or ``unregistered``. If an unregistered key matches a
    registered key after trimming and lowercasing, the match is returned as ``likely_key``.
    """
    normalized_key = lower(trim("record_key"))
    registered_keys = sensors.selectExpr("record_key", "true AS registered")
    key_lookup = registered_keys.groupBy(normalized_key.alias("spelling")).agg(
        F.min("record_key").alias("similar_key")
    )
    return (
        records.where("record_key IS NOT NULL")
        .groupBy("record_key")
        .agg(count("*").alias("records"), F.max("ts").alias("last_ts"))
        .join(registered_keys, "record_key", "full")
        .withColumn("spelling", normalized_key)
        .join(key_lookup, "spelling", "left")
        .selectExpr(
            "record_key",
            """CASE WHEN registered IS NULL THEN 'unregistered'
                    WHEN records IS NULL THEN 'silent'
                    ELSE 'reporting' END AS status""",
            "coalesce(records, 0) AS record_count",
            "last_ts",
            "IF(registered, NULL, similar_key) AS likely_key",
        )
    )


def estimate_active_keys(records: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct keys per minute, hour and day.

    A single scan builds one HyperLogLog sketch per minute, and the sketches are merged for the
    coarser grains. Fourteen bits give a standard error of 0.8%.
    """
    # Hash the key first: sketches skip empty strings, but the empty string is a valid key.
    key_sketch = hll_sketch_agg(xxhash64("record_key"), sketch_bits)
    grains_sql = ", ".join(f"'{name}', {seconds}" for name, seconds in GRAINS.items())
    return (
        records.where("record_key IS NOT NULL")
        .groupBy(period_start("ts", MINUTE).alias("minute_start"))
        .agg(count("*").alias("records"), key_sketch.alias("keys"))
        .selectExpr("*", f"explode(map({grains_sql})) AS (grain, grain_seconds)")
        .groupBy(
            "grain", period_start("minute_start", "grain_seconds").alias("period_start")
        )
        .agg(
            F.sum("records").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("active_keys"),
        )
    )


def partition_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rejected, keyless, late, counted and repeated rows per partition, with offset range."""
    return reconcile_partition_counts(
        read_table(spark, data_dir, "sensor_records"), rules
    )


def reject_rates_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid payload rate per device model and firmware version."""
    records = read_table(spark, data_dir, "sensor_records")
    return compute_firmware_reject_rates(
        records, read_table(spark, data_dir, "sensors")
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages published more than once. The monitor does not deduplicate these."""
    return find_resent_messages(read_table(spark, data_dir, "sensor_records"))


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sensors that never report, unregistered producers and mistyped keys."""
    records = read_table(spark, data_dir, "sensor_records")
    return reconcile_with_registry(records, read_table(spark, data_dir, "sensors"))


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active sensor count per period to detect fleet-wide outages cheaply."""
    return estimate_active_keys(read_table(spark, data_dir, "sensor_records"))


def _compute_delivery_stats(records: DataFrame) -> DataFrame:
    """Compute the row count, distinct offset count and offset range per partition.

    Offsets are packed into 64-bit bitmaps, so up to 64 of them are shuffled as a single row.
    """
    return (
        records.groupBy("partition_id", shiftright("record_offset", 6))
        .agg(
            count("*").alias("row_count"),
            expr("bit_or(shiftleft(1L, CAST(record_offset & 63 AS INT))) AS seen"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(bit_count("seen")).alias("offset_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )
