"""Maintain a table of window totals through scheduled incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from degreewatch.files import Folder
from degreewatch.operators.balance import lookup_join
from degreewatch.operators.decoding import POSITION_COLUMNS, decode
from degreewatch.operators.windows import (
    TOTAL_COLUMNS,
    WINDOW_KEY_COLUMNS,
    add_stored_totals,
    assign_windows,
    at_times_of,
    finalize_windows,
    window_totals,
)
from degreewatch.plans.inputs import repartition_by_window
from degreewatch.rules import DEFAULT_RULES, Rules
from degreewatch.session import materialize, new_work_dir
from degreewatch.sinks import schemas
from degreewatch.sinks.provenance import pin_rules
from degreewatch.sinks.tables import BatchLog, VersionedTable
from degreewatch.sources.replay import Replay
from degreewatch.sources.tables import RECORD_SCHEMA, list_files, read_files, read_table

# A load's offset range per partition. The first offset is null if there are no new records.
LOAD_RANGES = "partition_id BIGINT, first_offset BIGINT, last_offset BIGINT"
LOADED_FILES = "path STRING, length BIGINT, modified TIMESTAMP"

_MAX_PUSHDOWN_BOUNDS = 64


class IncrementalTotals:
    """Maintains the ``totals`` (including all late readings) and ``quarantine`` tables.

    Each load writes its offset ranges first and is committed once the totals reach the same
    version. An interrupted load is retried with the stored ranges, so every record belongs to
    exactly one load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        pin_rules(Folder(spark, folder), rules)
        self.rules = rules
        self.totals = VersionedTable(
            spark, f"{folder}/totals", schemas.AVERAGE_SCHEMA, WINDOW_KEY_COLUMNS
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", schemas.QUARANTINE_SCHEMA
        )
        self.ranges = VersionedTable(spark, f"{folder}/ranges", LOAD_RANGES)
        self.files = VersionedTable(spark, f"{folder}/files", LOADED_FILES, ["path"])
        self._spark = spark

    def load_files(self, path: str) -> None:
        """Load the records under ``path`` without opening files that are already loaded."""
        all_files = list_files(self._spark, path)
        new_files = materialize(
            all_files.join(self.files.read(), self.files.columns, "anti")
        )
        is_new_file = col("_metadata.file_path").isin(
            new_files.toArrow()["path"].to_pylist()
        )
        self.load(read_files(self._spark, path, RECORD_SCHEMA).where(is_new_file))
        self.files.upsert(new_files)

    def load(self, records: DataFrame) -> None:
        """Merge the records after each partition's last committed offset, exactly once."""
        if self.ranges.next_version() > self.totals.next_version():
            self._finish_load(records)
        self.ranges.replace(self._new_ranges(records))
        self._finish_load(records)

    def _new_ranges(self, records: DataFrame) -> DataFrame:
        loaded_offsets = self.ranges.read().selectExpr(
            "partition_id", "last_offset AS loaded"
        )
        available_offsets = (
            self._unloaded(records)
            .groupBy("partition_id")
            .agg(
                F.min("record_offset").alias("lowest"),
                F.max("record_offset").alias("highest"),
            )
        )
        return available_offsets.join(
            loaded_offsets, "partition_id", "full"
        ).selectExpr(
            "partition_id",
            """CASE WHEN loaded IS NULL THEN lowest
                    WHEN highest > loaded THEN loaded + 1 END AS first_offset""",
            "greatest(highest, loaded) AS last_offset",
        )

    def _finish_load(self, records: DataFrame) -> None:
        load_id = self.totals.next_version()
        summary = materialize(self._summarize(self._in_stored_ranges(records)))
        rejected = summary.where("reject IS NOT NULL").select("record_key", "reject.*")
        self.quarantine.append(rejected, load_id)

        totals = summary.where("reject IS NULL AND record_key IS NOT NULL")
        stored = self.totals.read(keys_where=at_times_of(totals, self.rules))
        self.totals.upsert(
            finalize_windows(add_stored_totals(totals, stored), self.rules), load_id
        )

    def _unloaded(self, records: DataFrame) -> DataFrame:
        """Filter out committed records using literal offset bounds that push down to the scan.

        If there are many partitions, those with similar offsets share their lowest bound, so some
        committed records may pass the filter.
        """
        committed = self.ranges.read(before=self.totals.next_version()).dropna(
            subset="partition_id"
        )
        bounds = (
            committed.select("partition_id", "last_offset")
            .toArrow()
            .sort_by("last_offset")
        )
        for group in bounds.combine_chunks().to_batches(
            1 + len(bounds) // _MAX_PUSHDOWN_BOUNDS
        ):
            is_other_partition = ~col("partition_id").isin(
                group["partition_id"].to_pylist()
            )
            is_after_bound = col("record_offset") > group["last_offset"][0].as_py()
            records = records.where(is_other_partition | is_after_bound)
        return records

    def _in_stored_ranges(self, records: DataFrame) -> DataFrame:
        return (
            lookup_join(self._unloaded(records), self.ranges.read(), ["partition_id"])
            .where("record_offset BETWEEN first_offset AND last_offset")
            .select(*records.columns)
        )

    def _summarize(self, records: DataFrame) -> DataFrame:
        """Deduplicate, total the valid records and emit a ``reject`` per invalid one in one pass."""
        decoded = assign_windows(
            decode(repartition_by_window(records, self.rules)), self.rules
        )
        reject = when(
            ~col("is_valid"), struct(*POSITION_COLUMNS, "ts", "payload", "reason")
        )
        df = decoded.select(
            *POSITION_COLUMNS,
            *WINDOW_KEY_COLUMNS,
            "temperature",
            reject.alias("reject"),
        )
        return window_totals(df.distinct(), by=[*WINDOW_KEY_COLUMNS, "reject"])


def window_totals_incremental_load(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    loads: int = 3,
) -> DataFrame:
    """Process ``sensor_records`` in incremental loads and return the stored totals."""
    job = IncrementalTotals(spark, output or new_work_dir(spark, "incremental"), rules)
    with Replay.in_offset_order(
        read_table(spark, data_dir, "sensor_records"), loads
    ) as replay:
        for _ in replay.deliveries():
            job.load_files(replay.delivered)
    return job.totals.read().select(
        *WINDOW_KEY_COLUMNS, *TOTAL_COLUMNS, "avg_temperature"
    )
