"""Consolidate readings from all sources into one typed table for long-term storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from degreewatch.functions.times import utc_date
from degreewatch.operators.balance import lookup_join
from degreewatch.operators.copies import deduplicate_rows
from degreewatch.operators.decoding import decode
from degreewatch.session import defaults, materialize, new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.fan_out import run_together
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.broker import DEFAULT_TOPIC, as_text_records
from degreewatch.sources.tables import read_table

READINGS = (
    "source STRING, partition_id BIGINT, source_id BIGINT, record_key STRING, site_id BIGINT,"
    " ts TIMESTAMP, reading_date DATE, temperature INT, humidity INT"
)

# Without this, Spark keeps shuffle files upstream of a checkpoint until garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A scan that shuffles to many partitions buffers its file split at many times the on-disk size.
# A value set explicitly on the session takes precedence.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


class Consolidation:
    """Writes the ``readings`` and ``quarantine`` tables. Each run overwrites them.

    A reading's ``source`` is ``feed``, ``broker`` or ``logger``. Its partition and its offset or id
    (``source_id``) identify the original record. Records are deduplicated within each source;
    nothing else is merged or dropped, including late readings and error codes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.readings = VersionedTable(spark, f"{folder}/readings", READINGS)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"source STRING, {schemas.QUARANTINE_SCHEMA}"
        )

    def run(
        self, feed: DataFrame, broker: DataFrame, history: DataFrame, sensors: DataFrame
    ) -> None:
        """Load feed and broker text records and data logger history, enriched with site ids."""
        with defaults(feed.sparkSession, _SMALL_SPLITS_CONF):
            self._load(feed, broker, history, sensors)

    def _load(
        self, feed: DataFrame, broker: DataFrame, history: DataFrame, sensors: DataFrame
    ) -> None:
        records = _with_source("feed", feed).unionByName(_with_source("broker", broker))
        deduplicated = deduplicate_rows(
            records, "record_offset", ("source", "partition_id")
        )
        # Keep the payload only for invalid records, which go to the quarantine table.
        payload = expr("IF(is_valid, NULL, payload)")
        with defaults(feed.sparkSession, _SHUFFLE_CLEANUP_CONF):
            decoded = materialize(
                decode(deduplicated).drop("is_blank").withColumn("payload", payload)
            )
        valid_readings = decoded.where("is_valid").withColumnRenamed(
            "record_offset", "source_id"
        )
        logger_readings = deduplicate_rows(history, "reading_id").withColumnRenamed(
            "reading_id", "source_id"
        )
        readings = valid_readings.unionByName(
            _with_source("logger", logger_readings), allowMissingColumns=True
        )
        enriched = lookup_join(
            readings, sensors.select("record_key", "site_id"), ["record_key"]
        )
        # Sort by timestamp so that date-range queries can skip most of each file.
        sorted_readings = enriched.withColumn(
            "reading_date", utc_date("ts")
        ).sortWithinPartitions("ts")
        run_together(
            feed.sparkSession,
            lambda: self.readings.replace(sorted_readings),
            lambda: self.quarantine.replace(decoded.where("NOT is_valid")),
        )


def consolidate_readings(
    spark: SparkSession,
    data_dir: str,
    topic: str = DEFAULT_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Load the stored feed, broker records and data logger history into one table."""
    job = Consolidation(spark, output or new_work_dir(spark, "consolidate"))
    job.run(
        read_table(spark, data_dir, "sensor_records"),
        as_text_records(read_table(spark, data_dir, "wire_records"), topic),
        read_table(spark, data_dir, "reading_history"),
        read_table(spark, data_dir, "sensors"),
    )
    return job.readings.read()


def _with_source(source: str, df: DataFrame) -> DataFrame:
    return df.withColumn("source", lit(source))
