"""Input loading and preprocessing shared by most reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from degreewatch.functions.times import HOUR, MINUTE, period_start
from degreewatch.operators.balance import estimate_task_count, repartition_small_scan
from degreewatch.operators.decoding import decode_readings
from degreewatch.operators.windows import (
    assign_windows,
    finalize_windows,
    window_totals,
)
from degreewatch.rules import Rules
from degreewatch.sources.tables import read_table, stream_table

SALTED_KEY_COLUMNS = ("record_key", "hour_start", "hour_slice")
SALT_BUCKETS_PER_HOUR = 32


def repartition_by_window(records: DataFrame, rules: Rules) -> DataFrame:
    """Repartition a small table by key and window so aggregation needs no second shuffle."""
    return repartition_small_scan(
        records, "record_key", period_start("ts", rules.window_seconds)
    )


def decode_windowed_readings(records: DataFrame, rules: Rules) -> DataFrame:
    """Decode stored records into readings and assign each its ``window_start``."""
    return assign_windows(decode_readings(repartition_by_window(records, rules)), rules)


def load_windowed_readings(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Load ``sensor_records`` as windowed readings."""
    return decode_windowed_readings(
        read_table(spark, data_dir, "sensor_records"), rules
    )


def load_finalized_windows(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Return finalized windows per key over all of ``sensor_records``, including late readings."""
    return finalize_windows(
        window_totals(load_windowed_readings(spark, data_dir, rules)), rules
    )


def stream_for_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sensor_records`` as an unordered stream, repartitioned if the table is small."""
    stream = stream_table(spark, data_dir, "sensor_records")
    table = read_table(spark, data_dir, "sensor_records")
    return repartition_small_scan(
        stream, "record_key", period_start("ts", MINUTE), like=table
    )


def with_salt(readings: DataFrame) -> DataFrame:
    """Add ``hour_start`` and the salt column ``hour_slice``, unless already present.

    Salting splits a hot key's hour across several tasks. Duplicate rows get the same salt.
    """
    if set(SALTED_KEY_COLUMNS) <= set(readings.columns):
        return readings
    salt = pmod(xxhash64("*"), lit(SALT_BUCKETS_PER_HOUR))
    return readings.withColumns(
        {"hour_start": period_start("ts", HOUR), "hour_slice": salt}
    )


def deduplicate_readings(history: DataFrame, num_partitions: int) -> DataFrame:
    """Salt and deduplicate rows. Grouping the result by ``SALTED_KEY_COLUMNS`` needs no shuffle.

    Repartitioning comes first; otherwise each scan task would hold its whole file split in memory.
    """
    return (
        with_salt(history).repartition(num_partitions, *SALTED_KEY_COLUMNS).distinct()
    )


def get_distinct_temperatures(history: DataFrame) -> DataFrame:
    """Return salted, deduplicated readings with a non-null key, timestamp and temperature."""
    valid_readings = history.where(
        "record_key IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL"
    )
    temperatures = valid_readings.select(
        "reading_id", "record_key", "ts", "temperature"
    )
    return deduplicate_readings(temperatures, estimate_task_count(history))


def load_history_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated temperature readings from ``reading_history``."""
    return get_distinct_temperatures(read_table(spark, data_dir, "reading_history"))


def load_sensor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``record_key`` and ``site_id`` for the registered sensors that have a site."""
    sensors = read_table(spark, data_dir, "sensors")
    return sensors.where("site_id IS NOT NULL").select("record_key", "site_id")
