"""Streaming sensor health metrics. All results are independent of record arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.functions import payloads
from degreewatch.functions.times import MICROS_PER_SECOND, MINUTE, period_start
from degreewatch.operators.decoding import POSITION_COLUMNS, decode, decode_readings
from degreewatch.operators.windows import assign_windows
from degreewatch.plans.inputs import stream_for_decoding
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.tables import stream_table
from degreewatch.streaming.job import StreamJob, upsert_into

LATEST_READING_SCHEMA = "record_key STRING, ts TIMESTAMP, temperature INT, humidity INT"
ACTIVITY_SCHEMA = (
    "record_key STRING, period TIMESTAMP, first_ts TIMESTAMP, last_ts TIMESTAMP"
)
REJECT_RATE_SCHEMA = (
    "window_start TIMESTAMP, record_count BIGINT, empty_count BIGINT, not_object_count BIGINT,"
    " unknown_field_count BIGINT, bad_value_count BIGINT, reject_share DOUBLE"
)
REASON_COUNTS = {
    "empty_count": payloads.EMPTY_PAYLOAD,
    "not_object_count": payloads.NOT_AN_OBJECT,
    "unknown_field_count": payloads.UNKNOWN_FIELD,
    "bad_value_count": payloads.BAD_VALUE,
}


class LatestReadings(StreamJob):
    """Maintains ``latest``: one row per key, holding its latest reading by event time."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        # Most keys change in every batch, so store full snapshots rather than deltas.
        self.latest = VersionedTable(
            spark,
            f"{folder}/latest",
            LATEST_READING_SCHEMA,
            ["record_key"],
            max_changes=0,
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        latest_agg = F.max(
            struct("ts", *POSITION_COLUMNS, "temperature", "humidity")
        ).alias("newest")
        readings = decode_readings(records).groupBy("record_key").agg(latest_agg)
        return upsert_into(self.latest, readings.select("record_key", "newest.*"))

    def result(self) -> DataFrame:
        return self.latest.read()


class SensorSilences(StreamJob):
    """Detects gaps in which a key sent no records for more than ``quiet_seconds``.

    ``activity`` holds each key's first and last timestamp per period of that length, and a
    micro-batch upserts only the affected periods. A qualifying gap cannot fit inside one period, so
    it always lies between consecutive rows. A late record shortens, splits or removes the gap it
    falls in. An ongoing gap is measured against the latest timestamp across all keys and has a null
    ``silent_until``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        quiet_seconds: int = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.quiet_seconds = quiet_seconds
        self.activity = VersionedTable(
            spark, f"{folder}/activity", ACTIVITY_SCHEMA, ("record_key", "period")
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        periods = (
            records.where("record_key IS NOT NULL")
            .groupBy(
                "record_key", period_start("ts", self.quiet_seconds).alias("period")
            )
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        )
        return upsert_into(self.activity, periods)

    def result(self) -> DataFrame:
        periods = self.activity.read()
        max_ts_micros = periods.agg(F.max(unix_micros("last_ts"))).first()[0]
        next_ts = lead("first_ts").over(
            Window.partitionBy("record_key").orderBy("period")
        )
        gaps = periods.select(
            "record_key",
            col("last_ts").alias("silent_from"),
            next_ts.alias("silent_until"),
        )
        gap_end_micros = coalesce(unix_micros("silent_until"), lit(max_ts_micros))
        gap_duration_micros = gap_end_micros - unix_micros("silent_from")
        return gaps.where(gap_duration_micros > self.quiet_seconds * MICROS_PER_SECOND)


class RejectRates(StreamJob):
    """Maintains ``rates``: the invalid payload rate and counts by reason per event-time window."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.rates = VersionedTable(
            spark, f"{folder}/rates", REJECT_RATE_SCHEMA, ["window_start"]
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        reason_col = col("reason")
        rates = (
            assign_windows(decode(records), self.rules)
            .groupBy("window_start")
            .agg(
                count("*").alias("record_count"),
                *(
                    count_if(reason_col == reason).alias(name)
                    for name, reason in REASON_COUNTS.items()
                ),
                expr("count(reason) / count(*) AS reject_share"),
            )
        )
        return upsert_into(self.rates, rates)

    def result(self) -> DataFrame:
        return self.rates.read()


def latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``sensor_records`` into a table of each sensor's latest temperature and humidity."""
    job = LatestReadings(spark, new_work_dir(spark, "latest"))
    return job.drain(stream_for_decoding(spark, data_dir))


def sensor_silences_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``sensor_records`` and return reporting gaps, during which sensors could not alert."""
    job = SensorSilences(spark, new_work_dir(spark, "silences"))
    return job.drain(stream_table(spark, data_dir, "sensor_records"))


def reject_rate_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stream ``sensor_records`` into per-window reject rates to detect bad rollouts early."""
    job = RejectRates(spark, new_work_dir(spark, "reject-rates"), rules)
    return job.drain(stream_table(spark, data_dir, "sensor_records"))
