"""Compute running aggregates in offset order without sorting a whole partition in one task.

Offsets are bucketed into blocks. A small aggregate computes each block's prefix value from the
preceding blocks, which is prepended to the block as a seed row. Blocks are then sorted
independently, so a skewed partition or hot key is distributed across many tasks.

A block covers a bounded offset range, so it can only grow large through repeated redelivery. In
that case, duplicates of each record are collapsed into one row before the sort.
"""

from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    expr,
    last,
    lead,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from degreewatch.functions.times import period_start
from degreewatch.operators.balance import estimate_task_count
from degreewatch.operators.windows import (
    PARTITION_WINDOW_KEY_COLUMNS,
    TOTAL_COLUMNS,
    merge_total_aggs,
)
from degreewatch.rules import Rules

BLOCK_BITS = 17
MAX_SORTED_ROWS = 2 << BLOCK_BITS
COPIES_PER_CHUNK = 65_536
NEIGHBOURHOOD_BITS = 17
RECORDS_PER_TASK = 1 << BLOCK_BITS

# The timestamp comes first because it is cheaper to compare than the key when sorting.
_WINDOW_COLUMNS = ("window_start", "record_key", "partition_id")


class SkewProfile(Enum):
    """The kind of data skew to mitigate. Affects performance only, never the result."""

    NONE = auto()
    BUSY_WINDOW = auto()
    FLOOD_OF_COPIES = auto()


def measure_skew(
    records: DataFrame, rules: Rules, window_counts: DataFrame | None = None
) -> SkewProfile:
    """Classify skew by checking for windows, then blocks, that are too large to sort.

    Payloads are never read. Passing ``window_counts`` (a ``count`` per partition and window)
    usually avoids scanning the records at all.
    """

    def count_by(group_col: Column) -> DataFrame:
        return records.groupBy("partition_id", group_col).count()

    def exceeds_sort_limit(counts: DataFrame) -> bool:
        return not counts.where(col("count") > MAX_SORTED_ROWS).isEmpty()

    if not exceeds_sort_limit(
        window_counts or count_by(period_start("ts", rules.window_seconds))
    ):
        return SkewProfile.NONE
    return (
        SkewProfile.FLOOD_OF_COPIES
        if exceeds_sort_limit(count_by(_block_id()))
        else SkewProfile.BUSY_WINDOW
    )


def estimate_block_task_count(records: DataFrame) -> int | None:
    """Estimate one task per full block of records, but at least the shuffle partition count.

    Returns ``None`` for at most one block per core, leaving Spark free to coalesce partitions.
    """
    spark = records.sparkSession
    estimated_tasks = estimate_task_count(records, RECORDS_PER_TASK)
    if estimated_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(estimated_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def with_stream_time(
    readings: DataFrame,
    crowding: SkewProfile,
    tasks: int | None = None,
    *,
    once: bool = False,
) -> DataFrame:
    """Add ``stream_time``: the maximum ``ts`` at lower offsets in the partition, null if none.

    ``crowding`` selects the skew mitigation and ``tasks`` sets the number of shuffle partitions.
    If ``once`` is true, readings are deduplicated.
    """
    has_duplicate_skew = crowding is SkewProfile.FLOOD_OF_COPIES
    block_keys = ("partition_id", "block")
    rows = _collapse_duplicates(readings) if has_duplicate_skew else readings
    rows = _repartition_by(rows.withColumn("block", _block_id()), block_keys, tasks)

    # Referencing every column prevents column pruning, so both branches reuse the same shuffle
    # exchange instead of recomputing the readings.
    pruning_guard = expr(f"count({', '.join(rows.columns)}) >= 0")
    prior_blocks_spec = _preceding_rows_frame(
        Window.partitionBy("partition_id").orderBy("block")
    )
    seed_rows = (
        rows.groupBy(*block_keys)
        .agg(when(pruning_guard, F.max("ts")).alias("ts"))
        .withColumn("ts", F.max("ts").over(prior_blocks_spec))
        .transform(_repartition_by, block_keys, tasks)
    )

    position = expr(f"coalesce(pmod(record_offset, {1 << BLOCK_BITS}), -1)")
    prior_offsets_spec = (
        Window.partitionBy(*block_keys)
        .orderBy(position)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    result = (
        rows.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("stream_time", F.max("ts").over(prior_offsets_spec))
        .where("record_offset IS NOT NULL")
    )
    if has_duplicate_skew and not once:
        result = expand_duplicates(result)
    elif once and not has_duplicate_skew:
        # Deduplicate before dropping the block column to avoid another shuffle.
        result = result.distinct()
    return result.select(*readings.columns, "stream_time")


def with_neighbour_time(
    readings: DataFrame, num_neighbours: int = 7, tasks: int | None = None
) -> DataFrame:
    """Add ``nearby_time`` to deduplicated readings: ``ts`` clamped to neighbouring event times.

    Each run of consecutive readings with the same key contributes only its last ``ts``, so one
    key's backlog cannot dominate. The bounds are the medians of the ``num_neighbours`` preceding
    and following runs. A side with fewer runs in its offset block is unbounded.
    ``tasks`` sets the number of shuffle partitions.
    """
    block_keys = ("partition_id", "neighbourhood")
    offset_asc_spec = Window.partitionBy(*block_keys).orderBy("record_offset")
    run_ends_spec = Window.partitionBy(*block_keys, "ends_run").orderBy("record_offset")
    offset_desc_spec = Window.partitionBy(*block_keys).orderBy(desc("record_offset"))

    def median_ts(start: int, end: int) -> Column:
        timestamps = collect_list("ts").over(run_ends_spec.rowsBetween(start, end))
        return when(
            size(timestamps) == num_neighbours,
            sort_array(timestamps)[num_neighbours // 2],
        )

    bounds = struct(
        median_ts(-num_neighbours, -1).alias("earliest"),
        median_ts(1, num_neighbours).alias("latest"),
    )
    next_key = lead("record_key").over(offset_asc_spec)
    clamped_ts = "least(greatest(ts, bounds.earliest), bounds.latest) AS nearby_time"
    return (
        readings.withColumn(
            "neighbourhood", shiftright("record_offset", NEIGHBOURHOOD_BITS)
        )
        .transform(_repartition_by, block_keys, tasks)
        .withColumn("ends_run", ~next_key.eqNullSafe(col("record_key")))
        .withColumn("bounds", when(col("ends_run"), bounds))
        .withColumn("bounds", last("bounds", ignorenulls=True).over(offset_desc_spec))
        .selectExpr(*readings.columns, clamped_ts)
    )


def running_totals(
    readings: DataFrame, crowding: SkewProfile, opening: DataFrame | None = None
) -> DataFrame:
    """Return each reading with running totals per partition, key and window, in offset order.

    ``opening`` holds the initial window totals, accumulated before these readings.
    """
    has_duplicate_skew = crowding is SkewProfile.FLOOD_OF_COPIES
    rows = readings.select(
        *PARTITION_WINDOW_KEY_COLUMNS, "record_offset", "temperature"
    )
    output_columns = [*rows.columns, *TOTAL_COLUMNS]
    group_keys = _WINDOW_COLUMNS
    seed_rows = (
        None if opening is None else opening.select(*_WINDOW_COLUMNS, *TOTAL_COLUMNS)
    )

    if crowding is SkewProfile.NONE:
        rows = _with_row_totals(rows, "1L")
    else:
        group_keys = (*_WINDOW_COLUMNS, "block")
        rows = (_collapse_duplicates(rows) if has_duplicate_skew else rows).withColumn(
            "block", _block_id()
        )
        rows = _with_row_totals(
            rows.repartition(*group_keys), "copies" if has_duplicate_skew else "1L"
        )
        seed_rows = _compute_block_prefix_totals(rows, seed_rows).repartition(
            *group_keys
        )
    if seed_rows is not None:
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)

    cumulative_spec = (
        Window.partitionBy(*group_keys)
        .orderBy(asc_nulls_first("record_offset"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = rows.withColumns(
        {name: F.sum(name).over(cumulative_spec) for name in TOTAL_COLUMNS}
    )
    totals = totals.where("record_offset IS NOT NULL")
    if has_duplicate_skew:
        totals = expand_duplicates(totals).withColumns(
            {
                "temperature_sum": expr("temperature_sum - later_copies * temperature"),
                "reading_count": expr("reading_count - later_copies"),
            }
        )
    return totals.select(*output_columns)


def _with_row_totals(rows: DataFrame, count_expr: str) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"temperature * {count_expr} AS temperature_sum",
        f"{count_expr} AS reading_count",
    )


def _compute_block_prefix_totals(
    rows: DataFrame, opening: DataFrame | None
) -> DataFrame:
    """Return the window totals accumulated before each block, omitting blocks with none."""
    start_offset = F.min("record_offset").alias("start")
    block_totals = rows.groupBy(*_WINDOW_COLUMNS, "block").agg(
        *merge_total_aggs(), start_offset
    )
    if opening is not None:
        block_totals = block_totals.unionByName(opening, allowMissingColumns=True)
    prior_blocks_spec = _preceding_rows_frame(
        Window.partitionBy(*_WINDOW_COLUMNS).orderBy(asc_nulls_first("start"))
    )
    prefix_sums = (
        F.sum(name).over(prior_blocks_spec).alias(name) for name in TOTAL_COLUMNS
    )
    return block_totals.select(*_WINDOW_COLUMNS, "block", *prefix_sums).where(
        "reading_count IS NOT NULL"
    )


def _block_id() -> Column:
    return shiftright("record_offset", BLOCK_BITS)


def _repartition_by(
    rows: DataFrame, by: tuple[str, ...], tasks: int | None
) -> DataFrame:
    return rows.repartition(tasks, *by) if tasks else rows.repartition(*by)


def _preceding_rows_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_duplicates(collapsed: DataFrame) -> DataFrame:
    """Explode each collapsed row into ``copies`` rows, indexed by ``later_copies``.

    Chunks of duplicates are repartitioned with an explicit partition count. Spark would otherwise
    size partitions by bytes, which does not reflect the row count after the explode.
    """
    num_partitions = int(
        collapsed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunk_starts = (
        f"explode(sequence(0L, copies - 1, {COPIES_PER_CHUNK}L)) AS chunk_start"
    )
    copy_indices = (
        f"sequence(chunk_start, least(chunk_start + {COPIES_PER_CHUNK}, copies) - 1)"
    )
    return (
        collapsed.selectExpr("*", chunk_starts)
        .repartition(num_partitions)
        .selectExpr("*", f"explode({copy_indices}) AS later_copies")
    )
