"""Streaming jobs that deduplicate records across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from degreewatch.operators.decoding import POSITION_COLUMNS, decode_readings
from degreewatch.operators.lateness import drop_late
from degreewatch.operators.windows import (
    WINDOW_KEY_COLUMNS,
    add_stored_totals,
    assign_windows,
    at_times_of,
    finalize_windows,
    window_totals,
)
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.fan_out import cached, run_together
from degreewatch.sinks.tables import BatchLog, DeduplicatedLog, VersionedTable
from degreewatch.sources.broker import DEFAULT_TOPIC, as_text_records
from degreewatch.sources.replay import Replay
from degreewatch.sources.tables import RECORD_SCHEMA, read_table, stream_table
from degreewatch.streaming.job import StreamJob, commit_state

# ``ts`` comes first because the counted readings are stored in timestamp order.
MEASUREMENT_COLUMNS = ("ts", "record_key", "temperature", "humidity")
COUNTED_READING_SCHEMA = "record_key STRING, ts TIMESTAMP, temperature INT, humidity INT, window_start TIMESTAMP"


class TopicArchive(StreamJob):
    """Writes each record exactly once to ``archive``, for use by batch jobs and replays.

    Records may arrive in any order. They are deduplicated by partition and offset in Spark's state
    store, so a micro-batch looks up only its own rows and never scans the archive.
    """

    stores_verdicts = False

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.archive = BatchLog(spark, f"{folder}/archive", RECORD_SCHEMA)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.dropDuplicates(list(POSITION_COLUMNS)).writeStream.foreachBatch(
            self._write_batch
        )

    def result(self) -> DataFrame:
        return self.archive.read().drop("batch_id")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.archive.append(batch_df, batch_id):
            commit_state(batch_df)


class OrderedTopicArchive(TopicArchive):
    """Archives an offset-ordered source, such as a broker, without per-record state.

    Each micro-batch is deduplicated against the archived batches whose offset ranges overlap its
    own. Usually there are none.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.archive = DeduplicatedLog(
            spark,
            f"{folder}/archive",
            RECORD_SCHEMA,
            identity=POSITION_COLUMNS,
            series="partition_id",
            position="record_offset",
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self.archive.append)


class DeduplicatedAverages(StreamJob):
    """Maintains ``averages`` of on-time readings, deduplicating identical measurements.

    A duplicate may arrive on another partition whose stream time lags far behind, so no watermark
    can safely expire the deduplication state. It is persisted on disk in ``counted`` instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self.counted = DeduplicatedLog(
            spark,
            f"{folder}/counted",
            COUNTED_READING_SCHEMA,
            # ``window_start`` is derived from ``ts``, but including it in the key lets one shuffle
            # deduplicate both within a batch and across batches.
            identity=(*MEASUREMENT_COLUMNS, "window_start"),
            series="unix_seconds(window_start)",
            position="unix_micros(ts)",
            scan_filter=self._at_times_of_batch,
        )
        self.averages = VersionedTable(
            spark, f"{folder}/averages", schemas.AVERAGE_SCHEMA, WINDOW_KEY_COLUMNS
        )
        self.clocks = VersionedTable(
            spark, f"{folder}/clocks", "partition_id BIGINT, ts TIMESTAMP"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        readings = assign_windows(decode_readings(records), self.rules)
        return readings.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self.averages.read().select(
            *WINDOW_KEY_COLUMNS, "reading_count", "avg_temperature", "is_alert"
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stream_times = self.clocks.read(before=batch_id)
        with cached(batch_df) as readings:
            # This materializes the cache. Otherwise each concurrent write would decode the batch.
            on_time_readings = drop_late(readings, self.rules, stream_times)
            event_times = readings.select(*stream_times.columns).unionByName(
                stream_times
            )
            new_stream_times = event_times.groupBy("partition_id").agg(
                F.max("ts").alias("ts")
            )
            run_together(
                self.spark,
                lambda: self.counted.append(on_time_readings, batch_id),
                lambda: self.clocks.replace(new_stream_times, batch_id),
            )
        new_readings = self.counted.read_batches(batch_id)
        stored_totals = self.averages.read(
            before=batch_id, keys_where=self._at_times_of_batch(batch_id)
        )
        totals = add_stored_totals(window_totals(new_readings), stored_totals)
        self.averages.upsert(finalize_windows(totals, self.rules), batch_id)

    def _at_times_of_batch(self, batch_id: int) -> str:
        """Build a SQL predicate covering a batch's windows, as listed in the log's index."""
        window_starts = self.counted.ranges(batch_id).select(
            timestamp_seconds("series")
        )
        return at_times_of(window_starts.toDF("window_start").coalesce(1), self.rules)


def archive_topic_records(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream one topic of ``wire_records`` into an archive of text records and return it."""
    job = TopicArchive(spark, new_work_dir(spark, "archive"))
    return job.drain(
        as_text_records(stream_table(spark, data_dir, "wire_records"), topic)
    )


def deduplicated_average_stream(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay ``sensor_records`` and return window averages of the deduplicated readings."""
    job = DeduplicatedAverages(spark, new_work_dir(spark, "deduplicated"), rules)
    return job.consume(
        Replay.in_offset_order(read_table(spark, data_dir, "sensor_records"))
    )
