"""Detect faulty probes from stuck values and temperature spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from degreewatch.functions.times import HOUR, MINUTE, add_seconds
from degreewatch.operators.balance import repartition_small_scan
from degreewatch.operators.decoding import decode_readings
from degreewatch.operators.time_order import (
    find_constant_runs,
    with_lag_and_lead,
    with_time_blocks,
)
from degreewatch.sources.tables import read_table


def find_stuck_runs(
    records: DataFrame, min_readings: int = 10, min_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find long runs of constant temperature and humidity per key. Time gaps do not end a run."""
    value_columns = ("temperature", "humidity")
    is_long_run = (col("reading_count") >= min_readings) & (
        col("run_end") >= add_seconds("run_start", min_seconds)
    )
    return find_constant_runs(
        _build_timelines(records, *value_columns), value_columns, keep=is_long_run
    )


def find_spikes(records: DataFrame, max_delta: int = 10) -> DataFrame:
    """Find single readings more than ``max_delta`` degrees above or below both neighbours."""
    neighbours = "previous_temperature, next_temperature"
    is_spike = expr(
        f"""previous_temperature IS NOT NULL AND next_temperature IS NOT NULL
            AND temperature NOT BETWEEN least({neighbours}) - {max_delta}L
                                    AND greatest({neighbours}) + {max_delta}L"""
    )
    timelines = _build_timelines(records, "temperature")
    return with_lag_and_lead(timelines, "temperature", keep=is_spike).drop("block")


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probes that report constant values and therefore cannot raise a genuine alert."""
    return find_stuck_runs(read_table(spark, data_dir, "sensor_records"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated outlier readings, such as error codes, that distort the window average."""
    return find_spikes(read_table(spark, data_dir, "sensor_records"))


def _build_timelines(records: DataFrame, *values: str) -> DataFrame:
    """Deduplicate each key's readings across partitions and assign them to time blocks."""
    readings = decode_readings(repartition_small_scan(records, "record_key", "ts"))
    return with_time_blocks(
        readings.select("record_key", "ts", *values).distinct(), records, HOUR
    )
