"""Replay stored records to a streaming job in their original arrival order.

A table's rows and files are unordered, but late-data handling depends on order. A replay splits the
records into consecutive slices and moves one slice at a time into the job's source directory. No
rows are modified, added or dropped.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    split,
)
from pyspark.sql.streaming import StreamingQuery

from degreewatch.files import Folder
from degreewatch.operators.balance import lookup_join
from degreewatch.session import WRITE_DEFAULTS, defaults, materialize, new_work_dir
from degreewatch.sources.tables import stream_files

SLICE_RECORDS_PER_CORE = 2_000_000

# Slice boundaries are chosen from this many quantiles, which supports up to as many slices.
_NUM_QUANTILES = 1000
_MIN_FILE_RECORDS = 20_000


class Replay:
    """A staged copy of records, moved into the ``delivered`` directory one slice at a time.

    Each ``series`` is split by ``position`` into ordered slices of roughly equal size; both are
    integer SQL expressions. There are at least ``min_slices``, and more if needed for each slice to
    fit on the cluster. ``stream`` reads from the directory. Use a replay as a context manager, which
    deletes the copy on exit.
    """

    def __init__(
        self, records: DataFrame, series: str, position: str, min_slices: int
    ) -> None:
        spark = records.sparkSession
        self._folder = Folder(spark, new_work_dir(spark, "replay"))
        staging_dir = Folder(spark, f"{self._folder.path}/waiting")
        positioned_records = records.selectExpr(
            "*", f"{series} AS series", f"{position} AS position"
        )
        sliced_records = _assign_slices(positioned_records, records.columns, min_slices)
        with defaults(spark, WRITE_DEFAULTS):
            sliced_records.write.partitionBy("slice").parquet(staging_dir.path)
        self._waiting = staging_dir.numbers("slice=")
        self._folder.make("delivered")
        self.delivered = f"{self._folder.path}/delivered"
        self.stream = stream_files(spark, self.delivered, records.schema)

    @classmethod
    def in_offset_order(cls, records: DataFrame, min_slices: int = 2) -> Self:
        """Create a replay whose slices are ordered by offset within each partition."""
        return cls(records, "partition_id", "record_offset", min_slices)

    @classmethod
    def in_time_order(cls, records: DataFrame, min_slices: int = 2) -> Self:
        """Create a replay whose slices are globally ordered by timestamp."""
        return cls(records, "0", "unix_micros(ts)", min_slices)

    def deliveries(self) -> Iterator[int]:
        """Deliver one slice per iteration and yield its ID."""
        while self._waiting:
            slice_id = self._waiting.pop(0)
            self._folder.rename(f"waiting/slice={slice_id}", f"delivered/{slice_id}")
            yield slice_id

    def play(self, query: StreamingQuery, slices: int | None = None) -> None:
        """Deliver pending slices (at most ``slices``, if set) to a running query, then stop it."""
        try:
            for _ in islice(self.deliveries(), slices):
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove("waiting")
        self._folder.remove("delivered")


def _assign_slices(
    positioned_records: DataFrame, columns: Sequence[str], min_slices: int
) -> DataFrame:
    """Return ``columns`` plus ``slice``, partitioned so each task writes one file of one slice."""
    probabilities_csv = ",".join(
        str(i / _NUM_QUANTILES) for i in range(1, _NUM_QUANTILES + 1)
    )
    probabilities = split(lit(probabilities_csv), ",").cast("array<double>")
    quantiles = percentile_approx("position", probabilities, _NUM_QUANTILES).alias(
        "quantiles"
    )
    series_stats = materialize(
        positioned_records.groupBy("series").agg(count("*").alias("n"), quantiles)
    )
    total_rows = series_stats.agg(F.sum("n")).first()[0] or 0
    cores = positioned_records.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        min_slices, math.ceil(total_rows / (SLICE_RECORDS_PER_CORE * cores))
    )
    files_per_slice = min(cores, 1 + total_rows // (num_slices * _MIN_FILE_RECORDS))

    is_boundary = f"(n + 1) * {num_slices} DIV {_NUM_QUANTILES} > n * {num_slices} DIV {_NUM_QUANTILES}"
    boundaries = series_stats.selectExpr(
        "series", f"filter(quantiles, (_, n) -> {is_boundary}) AS cuts"
    )
    slice_index = (
        "int(array_position(sort_array(array_append(cuts, position)), position)) - 1"
    )
    # Keep adjacent offsets in one file so each task sees few windows and aggregates efficiently.
    file_index = pmod(
        F.hash("partition_id", shiftright("record_offset", 10)), lit(files_per_slice)
    )
    return (
        lookup_join(positioned_records, boundaries, ["series"])
        .selectExpr(
            *columns, f"least(coalesce({slice_index}, 0), {num_slices - 1}) AS slice"
        )
        .repartitionById(
            num_slices * files_per_slice, col("slice") * files_per_slice + file_index
        )
    )
