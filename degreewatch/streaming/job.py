"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from degreewatch.files import Folder
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import WRITE_DEFAULTS, defaults, get_local_defaults
from degreewatch.sinks.provenance import check_rules, pin_rules, read_pinned_rules
from degreewatch.sinks.tables import VersionedTable
from degreewatch.sources.replay import Replay

# RocksDB keeps state on disk rather than on the heap. Micro-batches are cached too briefly to be
# worth compressing. Values set on the session take precedence.
STREAM_DEFAULTS = {
    **WRITE_DEFAULTS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs. A restarted job resumes from the checkpoint in its folder."""

    # Whether the job's tables hold current averages or alerts, so a restart must keep their rules.
    stores_verdicts = True

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rules = rules

    @abstractmethod
    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, records: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        folder = Folder(self.spark, self.folder)
        check_rules(folder, self.rules, self.stores_verdicts)
        if read_pinned_rules(folder) and not folder.holds("checkpoint"):
            # Batch IDs would restart from zero, and the sinks would skip IDs already written.
            raise ValueError(
                f"{self.folder} has lost its checkpoint; start again in a new folder"
            )

        writer = self.writer(records).queryName(self.folder.rpartition("/")[2])
        if trigger:
            writer = writer.trigger(**trigger)
        with defaults(
            records.sparkSession, STREAM_DEFAULTS | get_local_defaults(self.spark)
        ):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        pin_rules(folder, self.rules, self.stores_verdicts)
        return query

    def drain(self, records: DataFrame) -> DataFrame:
        """Process all currently available records, stop, and return the result."""
        self.start(records, availableNow=True).awaitTermination()
        return self.result()

    def consume(self, replay: Replay) -> DataFrame:
        """Process all slices of a replay, stop, and return the result."""
        with replay:
            replay.play(self.start(replay.stream))
        return self.result()


def upsert_into(table: VersionedTable, aggregated: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregate rows into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            commit_state(batch_df)

    return aggregated.writeStream.outputMode("update").foreachBatch(upsert_batch)


def commit_state(batch_df: DataFrame) -> None:
    """Consume a retried micro-batch with a no-op write.

    Spark commits state only once the batch is consumed, even if its output is already written.
    """
    batch_df.write.format("noop").mode("append").save()
