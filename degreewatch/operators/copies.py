"""Deduplicate mostly unique rows while keeping per-task memory low.

A plain ``distinct`` holds a whole file split in each scan task's hash table, although this partial
aggregation removes almost nothing. Here rows are repartitioned first, based on the row count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright

from degreewatch.operators.offset_order import RECORDS_PER_TASK

_BLOCK_BITS = 10
_NUM_BUCKETS = 1024


def deduplicate_rows(
    rows: DataFrame, position_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows, comparing all columns. Eagerly counts rows per bucket.

    ``position_column`` is a row's position within ``group_columns``, such as an offset in a topic
    partition. Both affect only partitioning: adjacent rows stay together as they compress well.
    """
    with_block = rows.withColumn(
        "block", F.hash(*group_columns, shiftright(position_column, _BLOCK_BITS))
    )
    bucket = pmod("block", lit(_NUM_BUCKETS))
    bucket_sizes = dict(with_block.groupBy(bucket).count().collect())
    skew_threshold = max(
        RECORDS_PER_TASK, 2 * sum(bucket_sizes.values()) / _NUM_BUCKETS
    )
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )

    required_tasks = ceil(
        sum(size for size in bucket_sizes.values() if size <= skew_threshold)
        / RECORDS_PER_TASK
    )
    num_tasks = max(required_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    deduped = with_block.where(~is_skewed).repartition(num_tasks, "block").distinct()
    # Heavily duplicated rows would overload one task, so deduplicate skewed buckets map-side first.
    return deduped.union(with_block.where(is_skewed).distinct()).drop("block")
