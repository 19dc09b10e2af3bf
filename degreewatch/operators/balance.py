"""Partitioning and join helpers that balance work across the cluster."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame

from degreewatch.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_REPARTITION_TASKS = 16
ROWS_PER_TASK = 400_000


def repartition_small_scan(
    scan: DataFrame, *columns: Column | str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that has so few file splits that most cores would be idle.

    At this size, decoding costs more than the shuffle. Larger tables are returned unchanged. A
    stream has no splits to count, so pass a comparable batch DataFrame as ``like``.
    """
    num_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism, MAX_REPARTITION_TASKS
    )
    num_splits = (scan if like is None else like).rdd.getNumPartitions()
    return (
        scan.repartition(num_tasks, *columns) if 2 * num_splits <= num_tasks else scan
    )


def estimate_task_count(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Estimate the number of tasks for ``rows``, at least one per core. Triggers a count.

    By default Spark sizes partitions by compressed bytes, which can give one task millions of
    narrow rows that need many times that much memory in sorts and hash tables.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(rows.count() / rows_per_task))


def lookup_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a flat lookup table expected to be small, such as one row per topic partition.

    The lookup is eagerly materialized and its size estimated. Up to ``MAX_BROADCAST_BYTES`` it is
    broadcast, which avoids shuffling ``rows`` and is unaffected by key skew. A larger lookup uses a
    sort-merge join, relying on adaptive query execution to split skewed partitions.
    """
    lookup = materialize(lookup)
    strategy = (
        "broadcast"
        if _estimate_size_in_bytes(lookup) <= MAX_BROADCAST_BYTES
        else "merge"
    )
    return rows.join(lookup.hint(strategy), list(on), "left")


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate size as 8 bytes per field and array element, plus string and binary lengths."""
    string_sizes = [
        f"octet_length({name})"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        f"8 * array_size({name})"
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    ]
    size_exprs = [
        str(8 * len(rows.columns)),
        *(f"coalesce({size}, 0)" for size in string_sizes + array_sizes),
    ]
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
