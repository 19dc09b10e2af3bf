"""Track which records a job's totals include, so that later runs ingest only new records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from degreewatch.operators.balance import lookup_join
from degreewatch.session import materialize
from degreewatch.sinks.tables import VersionedTable

_OFFSET_LOG_SCHEMA = (
    "partition_id BIGINT, last_offset BIGINT, checksum BIGINT, version BIGINT"
)
_CHECKSUM_MODULUS = 2**31 - 1


@dataclass(frozen=True)
class OffsetComparison:
    """The result of comparing input records with the committed offsets and checksums.

    ``new`` holds the records after their partition's last committed offset. A partition's earlier
    records either match the committed ones, are absent (``omits``) or differ (``contradicts``).
    """

    new: DataFrame
    omits: bool
    contradicts: bool
    taken: DataFrame
    parts: DataFrame


class OffsetTracker:
    """Tracks the last offset and checksum, per partition, of the records included in ``totals``.

    Each log entry is written ahead of the totals version it describes and is committed only once
    that version exists, so a failure between the two writes commits nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, totals: VersionedTable
    ) -> None:
        self._extents = VersionedTable(spark, f"{folder}/intake", _OFFSET_LOG_SCHEMA)
        self._totals = totals

    def is_settled(self) -> bool:
        """Return whether the offset log is non-empty and its latest entry is committed."""
        latest_version = self._extents.read().agg(F.max("version")).first()[0]
        return (
            latest_version is not None and latest_version < self._totals.next_version()
        )

    def compare(self, records: DataFrame) -> OffsetComparison:
        """Compare records with the committed offsets and checksums, without decoding payloads."""
        commits = self._extents.read().where(
            col("version") < self._totals.next_version()
        )
        last_commit = commits.where(
            col("version") == commits.agg(F.max("version")).first()[0]
        )
        bounds = last_commit.selectExpr("partition_id", "last_offset AS bound")
        flagged = lookup_join(records, bounds, ["partition_id"]).withColumn(
            "is_new", expr("bound IS NULL OR record_offset > bound")
        )
        row_hash = F.hash("record_offset", "record_key", "ts", "payload")
        hashed = flagged.withColumns(
            {"last_offset": col("record_offset"), "checksum": row_hash}
        )
        partition_stats = materialize(
            _aggregate_offsets_and_checksums(hashed, "is_new")
        )
        replayed = partition_stats.where("NOT is_new").selectExpr(
            "partition_id", "checksum AS again"
        )
        has_missing, has_mismatch = (
            last_commit.join(replayed, "partition_id", "left")
            .selectExpr(
                "count_if(again IS NULL) > 0", "count_if(again <> checksum) > 0"
            )
            .first()
        )
        new_records = flagged.where("is_new").select(*records.columns)
        return OffsetComparison(
            new_records, has_missing, has_mismatch, last_commit, partition_stats
        )

    def accept(self, comparison: OffsetComparison, full_refresh: bool = False) -> None:
        """Log the offsets and checksums for the next version of the totals.

        That version adds the new records or, on a full refresh, contains only the compared records.
        """
        base_stats = (
            comparison.parts.where("NOT is_new") if full_refresh else comparison.taken
        )
        stats = base_stats.unionByName(
            comparison.parts.where("is_new"), allowMissingColumns=True
        )
        pending = _aggregate_offsets_and_checksums(stats).selectExpr(
            "*", f"{self._totals.next_version()}L AS version"
        )
        self._extents.replace(pending.unionByName(comparison.taken))


def _aggregate_offsets_and_checksums(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy("partition_id", *group_cols).agg(
        expr("max(last_offset) AS last_offset"),
        expr(f"pmod(sum(checksum), {_CHECKSUM_MODULUS}) AS checksum"),
    )
