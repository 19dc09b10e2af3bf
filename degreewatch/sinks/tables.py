"""Parquet sinks stored as numbered, write-once subdirectories.

Each write goes to a hidden staging directory that is renamed on completion. Readers therefore
never see partial writes, and retrying an already committed batch after a failure is a no-op. Like
Spark's own checkpoints, this requires a file system with atomic renames and a single writer at a
time.
"""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from degreewatch.files import Folder
from degreewatch.operators.balance import lookup_join
from degreewatch.session import WRITE_DEFAULTS, defaults
from degreewatch.sinks.fan_out import cached


class _NumberedOutput:
    """Base class for outputs stored as write-once subdirectories with a common schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._written_here: set[str] = set()
        self.columns = StructType.fromDDL(schema).names

    def _publish(self, df: DataFrame, name: str) -> None:
        staging_name = f"_writing-{uuid.uuid4().hex}"
        with defaults(df.sparkSession, WRITE_DEFAULTS):
            df.write.parquet(f"{self._folder.path}/{staging_name}")
        self._folder.rename(staging_name, name)
        self._written_here.add(name)

    def _read(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = (f"{self._folder.path}/{name}" for name in names)
        return self._spark.read.schema(schema).parquet(*paths)


class BatchLog(_NumberedOutput):
    """An append-only table, readable as standard Parquet partitioned by ``batch_id``."""

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return ``False`` without writing if it is already committed."""
        is_new = not self._folder.holds(f"batch_id={batch_id}")
        if is_new:
            self._publish(df.select(*self.columns), f"batch_id={batch_id}")
        return is_new

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._folder.numbers("batch_id=")

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return self._read(
            [""] if self.batch_ids() else [], f"{self._schema}, batch_id BIGINT"
        )

    def read_batches(self, *batch_ids: int) -> DataFrame:
        """Read the rows of the given batches."""
        return self._read(
            [f"batch_id={batch_id}" for batch_id in batch_ids], self._schema
        )


class VersionedTable(_NumberedOutput):
    """A merge-on-read table that supports full overwrites and, if it has a key, upserts.

    A version is either a snapshot (``N-full``) or a delta (``N-changes``). Reads apply subsequent
    deltas to the latest snapshot, so an upsert only has to write its own rows. After
    ``max_changes`` deltas, the next upsert compacts the table into a new snapshot.

    Versions written by this instance are deleted once two newer snapshots exist. Versions from
    earlier runs are retained.
    """

    _NAME = re.compile(r"(\d{10})-(full|changes)")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_changes: int = 100,
    ) -> None:
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._max_changes = max_changes

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has never been written."""
        names = self._current_names()
        return _parse_version_number(names[-1]) + 1 if names else 0

    def read(self, before: int | None = None, keys_where: str = "true") -> DataFrame:
        """Read the current table state, or its state prior to version ``before``.

        ``keys_where`` is a predicate on the key columns, pushed down to the scan of every version.
        """
        names = self._current_names(before)
        snapshot = self._read(names[:1], self._schema).where(keys_where)
        if len(names) <= 1:
            return snapshot
        changes = self._net_changes(names[1:]).where(keys_where)
        changed_keys = changes.selectExpr(
            *(f"{name} AS changed_{name}" for name in self._key)
        )
        join_condition = expr(
            " AND ".join(f"{name} <=> changed_{name}" for name in self._key)
        )
        upserted = changes.where("NOT is_deleted").select(*self.columns)
        return snapshot.join(changed_keys, join_condition, "left_anti").unionByName(
            upserted
        )

    def read_version(self, version: int) -> DataFrame:
        """Read one version: the upserted rows of a delta, or all rows of a snapshot."""
        names = [
            name
            for name in self._current_names(version + 1)
            if _parse_version_number(name) == version
        ]
        df = self._read(names, f"{self._schema}, is_deleted BOOLEAN")
        return df.where("is_deleted IS NOT TRUE").select(*self.columns)

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the table. Return ``False`` without writing if the version exists."""
        target_version = self._claim(version)
        if target_version is not None:
            self._publish_full(df, target_version)
        return target_version is not None

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_where: str = "false"
    ) -> bool:
        """Upsert one row per key, or delete the key if its row matches ``delete_where``.

        Return ``False`` without writing if the version exists.
        """
        target_version = self._claim(version)
        if target_version is None:
            return False
        changes = df.selectExpr(
            *self.columns, f"({delete_where}) IS TRUE AS is_deleted"
        )
        num_versions = len(self._current_names())
        if num_versions == 0:
            self._publish_full(changes.where("NOT is_deleted"), target_version)
        else:
            self._publish(changes, f"{target_version:010d}-changes")
            if num_versions > self._max_changes:
                self._publish_full(self.read(), target_version)
        return True

    def _claim(self, version: int | None) -> int | None:
        next_version = self.next_version()
        if version is None:
            return next_version
        return version if version >= next_version else None

    def _current_names(self, before: int | None = None) -> list[str]:
        """Return the directory names of the latest snapshot and subsequent deltas."""
        names = filter(self._NAME.fullmatch, self._folder.names())
        names = [
            name
            for name in names
            if before is None or _parse_version_number(name) < before
        ]
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith("-full")
        ]
        return names[snapshot_indices[-1] :] if snapshot_indices else []

    def _net_changes(self, names: Sequence[str]) -> DataFrame:
        """Return the latest change for each key."""
        changes = self._read(names, f"{self._schema}, is_deleted BOOLEAN")
        if len(names) == 1:
            return changes
        version_expr = (
            "CAST(left(substring_index(_metadata.file_path, '/', -2), 10) AS BIGINT)"
        )
        value_cols = [name for name in changes.columns if name not in self._key]
        return (
            changes.withColumn("version", expr(version_expr))
            .groupBy(*self._key)
            .agg(*(expr(f"max_by({name}, version) AS {name}") for name in value_cols))
        )

    def _publish_full(self, df: DataFrame, version: int) -> None:
        self._publish(df.select(*self.columns), f"{version:010d}-full")
        self._drop_superseded()

    def _drop_superseded(self) -> None:
        snapshot_names = sorted(
            name for name in self._written_here if name.endswith("-full")
        )
        if len(snapshot_names) >= 2:
            for name in [
                name for name in self._written_here if name < snapshot_names[-2]
            ]:
                self._folder.remove(name)
                self._written_here.remove(name)


class DeduplicatedLog(BatchLog):
    """A log that deduplicates rows across batches, however often or late they are redelivered.

    Each row has a ``position`` in a ``series``, such as an offset in a partition; both are integer
    SQL expressions. An index tracks the position range of each batch, so a new batch is compared
    only with overlapping earlier batches rather than the whole log.

    ``scan_filter`` returns a predicate on the ``identity`` columns that all rows of a batch
    satisfy. When it is set, batches are sorted by the first identity column, so Parquet can skip
    most of an earlier batch that overlaps only slightly.
    """

    _INDEX = "series BIGINT, fed_by BIGINT, lowest BIGINT, highest BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: Sequence[str],
        series: str,
        position: str,
        scan_filter: Callable[[int], str] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._identity = list(identity)
        self._series = expr(f"CAST({series} AS BIGINT) AS series")
        self._position = expr(f"CAST({position} AS BIGINT)")
        self._scan_filter = scan_filter
        self._index = VersionedTable(
            spark, f"{path}_index", self._INDEX, ("series", "fed_by")
        )

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append the rows not yet in the log, unless the batch is already committed."""
        value_cols = (name for name in self.columns if name not in self._identity)
        with cached(
            df.select(*self._identity, *value_cols).distinct()
        ) as distinct_rows:
            ranges = distinct_rows.groupBy(self._series).agg(
                F.min(self._position).alias("lowest"),
                F.max(self._position).alias("highest"),
            )
            self._index.upsert(
                ranges.selectExpr("*", f"{batch_id}L AS fed_by"), batch_id
            )
            new_rows = distinct_rows.join(
                self._possible_repeats(batch_id), self._identity, "left_anti"
            )
            if self._scan_filter:
                new_rows = new_rows.sortWithinPartitions(self._identity[0])
            return super().append(new_rows, batch_id)

    def ranges(self, batch_id: int) -> DataFrame:
        """Return the ``lowest`` and ``highest`` position per ``series`` in a batch's input."""
        return (
            self._index.read_version(batch_id)
            .where(f"fed_by = {batch_id}")
            .drop("fed_by")
        )

    def _possible_repeats(self, batch_id: int) -> DataFrame:
        """Return candidate duplicates: rows of earlier batches within this batch's ranges."""
        ranges = self.ranges(batch_id).selectExpr(
            "series", "lowest AS start", "highest AS end"
        )
        range_pairs = self._index.read(before=batch_id).join(ranges, "series")
        overlapping_batches = range_pairs.where(
            "lowest <= end AND highest >= start"
        ).agg(collect_set("fed_by"))
        batch_ids = overlapping_batches.first()[0]
        existing_rows = self.read_batches(*batch_ids)
        if not batch_ids:
            return existing_rows
        if self._scan_filter:
            existing_rows = existing_rows.where(self._scan_filter(batch_id))
        in_range = self._position.between(col("start"), col("end"))
        return lookup_join(
            existing_rows.select("*", self._series), ranges, ["series"]
        ).where(in_range)


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])
