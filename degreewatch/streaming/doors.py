"""Correlate high-temperature alerts with recent door-open events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.functions.times import MINUTE, add_seconds, period_start
from degreewatch.operators.decoding import POSITION_COLUMNS, decode
from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    assign_windows,
    finalize_windows,
)
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.fan_out import cached
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.broker import DEFAULT_TOPIC, as_text_records
from degreewatch.sources.tables import stream_table
from degreewatch.streaming.job import StreamJob, commit_state

DEFAULT_DOOR_TOPIC = "door-contacts"
DEFAULT_LOOK_BACK_SECONDS = 5 * MINUTE
DOOR_OPEN_PAYLOAD = '{"open":true}'

DOOR_ALERT_SCHEMA = (
    "record_key STRING, window_start TIMESTAMP, avg_temperature DOUBLE, opening_count BIGINT,"
    " last_opened_at TIMESTAMP"
)


class DoorAlerts(StreamJob):
    """Maintains ``alerts`` and ``quarantine`` from wire records on the sensor and door topics.

    Each alert is a window above the threshold, enriched with its key's distinct door-open events
    during the window or up to ``look_back_seconds`` before it. Each event is exploded to every
    window it could affect and aggregated with the readings, so arrival order does not matter and
    late records are always accepted. The quarantine has one row per invalid record, with its
    delivery count in ``deliveries``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        topic: str = DEFAULT_TOPIC,
        door_topic: str = DEFAULT_DOOR_TOPIC,
        look_back_seconds: int = DEFAULT_LOOK_BACK_SECONDS,
    ) -> None:
        if look_back_seconds < 0:
            raise ValueError(
                f"look_back_seconds must not be negative, got {look_back_seconds}"
            )
        super().__init__(spark, folder, rules)
        self.topic = topic
        self.door_topic = door_topic
        self.look_back_seconds = look_back_seconds
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", DOOR_ALERT_SCHEMA, WINDOW_KEY_COLUMNS
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            f"{schemas.QUARANTINE_SCHEMA}, deliveries BIGINT",
            POSITION_COLUMNS,
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        aggregated = (
            self._temperatures(records)
            .unionByName(self._openings(records), allowMissingColumns=True)
            .groupBy(*WINDOW_KEY_COLUMNS, "reject")
            .agg(
                count("*").alias("deliveries"),
                F.sum("temperature").alias("temperature_sum"),
                count("temperature").alias("reading_count"),
                count("opened_at").alias("opening_count"),
                F.max("opened_at").alias("last_opened_at"),
            )
        )
        return aggregated.writeStream.outputMode("update").foreachBatch(
            self._write_batch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _temperatures(self, wire: DataFrame) -> DataFrame:
        decoded = assign_windows(decode(as_text_records(wire, self.topic)), self.rules)
        reject_struct = when(
            ~col("is_valid"), struct(*POSITION_COLUMNS, "ts", "payload", "reason")
        )
        keyed_or_invalid = decoded.where("record_key IS NOT NULL OR NOT is_valid")
        return keyed_or_invalid.select(
            *WINDOW_KEY_COLUMNS, "temperature", reject_struct.alias("reject")
        )

    def _openings(self, wire: DataFrame) -> DataFrame:
        window_seconds = self.rules.window_seconds
        first_start, last_start = (
            unix_seconds(period_start(ts, window_seconds))
            for ts in ("opened_at", "felt_until")
        )
        return (
            as_text_records(wire, self.door_topic)
            .where(isnotnull("record_key") & (col("payload") == DOOR_OPEN_PAYLOAD))
            .selectExpr("record_key", "ts AS opened_at")
            .dropDuplicates()
            .withColumn("felt_until", add_seconds("opened_at", self.look_back_seconds))
            .withColumn(
                "second",
                explode(sequence(first_start, last_start, lit(window_seconds))),
            )
            .selectExpr(
                "record_key", "timestamp_seconds(second) AS window_start", "opened_at"
            )
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates:
            rejected = updates.where("reject IS NOT NULL").select("*", "reject.*")
            self.quarantine.upsert(rejected, batch_id)
            windows = finalize_windows(updates.where("reading_count > 0"), self.rules)
            if not self.alerts.upsert(windows, batch_id, delete_where="NOT is_alert"):
                commit_state(updates)


def door_open_alerts_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Stream ``wire_records`` into alerts enriched with recent door-open events."""
    job = DoorAlerts(spark, new_work_dir(spark, "doors"), rules)
    return job.drain(stream_table(spark, data_dir, "wire_records"))
