"""Record-level output of each monitor stage: decoding, quarantine and window assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, expr, inline

from degreewatch.functions import payloads
from degreewatch.functions.times import add_seconds
from degreewatch.operators.balance import repartition_small_scan
from degreewatch.operators.decoding import (
    POSITION_COLUMNS,
    decode,
    filter_keyed_readings,
    rejects,
)
from degreewatch.operators.windows import assign_windows
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import read_table


def count_reject_reasons(rejected: DataFrame) -> DataFrame:
    """Count rejected records by first invalid field and error type."""
    field_name = expr(payloads.unquote_json_sql("field")).alias("field_name")
    return (
        rejected.select(
            "record_key", "ts", inline(array(payloads.find_first_error("payload")))
        )
        .groupBy("problem", field_name)
        .agg(
            count("*").alias("record_count"),
            count_distinct("record_key").alias("key_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and humidity of every valid record, including those with no key."""
    valid_records = _load_decoded_records(spark, data_dir).where("is_valid")
    return valid_records.select(
        *POSITION_COLUMNS, "record_key", "ts", "temperature", "humidity"
    )


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with invalid records and their reasons, and return them."""
    output_dir = output or new_work_dir(spark, "rejects")
    quarantine = VersionedTable(
        spark, f"{output_dir}/quarantine", schemas.QUARANTINE_SCHEMA
    )
    quarantine.replace(rejects(_load_decoded_records(spark, data_dir)))
    return quarantine.read()


def rejects_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected payloads by field and reason, to help find the root cause of a bad rollout."""
    return count_reject_reasons(rejects(_load_decoded_records(spark, data_dir)))


def window_assignment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each keyed reading's temperature and window, to trace averages to source records."""
    readings = filter_keyed_readings(_load_decoded_records(spark, data_dir))
    window_end = add_seconds("window_start", rules.window_seconds).alias("window_end")
    return assign_windows(readings, rules).select(
        *POSITION_COLUMNS, "record_key", "ts", "temperature", "window_start", window_end
    )


def _load_decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(
        repartition_small_scan(
            read_table(spark, data_dir, "sensor_records"), *POSITION_COLUMNS
        )
    )
