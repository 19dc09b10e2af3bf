"""Decode raw records into readings and separate out those with invalid payloads.

All transformations are row-wise and work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when

from degreewatch.functions import payloads

POSITION_COLUMNS = ("partition_id", "record_offset")


def decode(records: DataFrame) -> DataFrame:
    """Decode each record's ``payload`` into columns.

    The new columns are ``is_valid``, ``temperature`` and ``humidity`` (null unless valid),
    ``is_blank`` (the temperature was missing or null and defaults to 0) and ``reason`` (null if
    valid).
    """
    return add_detail_columns(validate(records))


def validate(records: DataFrame) -> DataFrame:
    """Validate payloads and add ``temperature``.

    This is the expensive step of :func:`decode`, so its output is the one to cache.
    """
    is_valid = payloads.is_well_formed("payload") & payloads.has_valid_values("payload")
    fallback_temperature = when(
        is_valid, payloads.extract_measurement("payload", "temperature")
    )
    # Predicate pushdown inlines a projection's expressions into filters, which would parse each
    # payload several times. The explode prevents this: Spark cannot push them below a generator.
    return records.withColumn("usual", payloads.usual_temperature("payload")).select(
        *records.columns,
        isnotnull("usual").alias("is_usual"),
        explode(array(coalesce("usual", fallback_temperature))).alias("temperature"),
    )


def add_detail_columns(validated: DataFrame) -> DataFrame:
    """Add the remaining :func:`decode` columns. Spark prunes any that are unused."""
    is_valid = isnotnull("temperature")
    is_fast_path = col("is_usual")
    humidity = when(is_fast_path, payloads.extract_humidity_fast_path("payload")).when(
        is_valid, payloads.extract_measurement("payload", "humidity")
    )
    detail_columns = {
        "is_valid": is_valid,
        "humidity": humidity,
        "is_blank": is_valid
        & ~is_fast_path
        & payloads.is_absent("payload", "temperature"),
        "reason": when(~is_valid, payloads.reject_reason("payload")),
    }
    return validated.withColumns(detail_columns).drop("is_usual")


def filter_keyed_readings(decoded: DataFrame) -> DataFrame:
    """Return valid records with a non-null key. Only these count toward averages."""
    return decoded.where("is_valid AND record_key IS NOT NULL").select(
        *POSITION_COLUMNS, "record_key", "ts", "temperature", "humidity", "is_blank"
    )


def decode_readings(records: DataFrame) -> DataFrame:
    """Decode raw records and keep the valid ones with a non-null key."""
    return filter_keyed_readings(decode(records))


def rejects(decoded: DataFrame) -> DataFrame:
    """Return invalid records with their original payload and the rejection reason."""
    return decoded.where("NOT is_valid").select(
        *POSITION_COLUMNS, "record_key", "ts", "payload", "reason"
    )
