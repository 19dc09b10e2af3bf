"""Run NumPy code on a DataFrame in Arrow blocks of bounded size.

A *kernel* takes a block of rows and returns a mapping of output column names to arrays.

On first use, Spark's Arrow batches are limited to 8 MB unless the session already sets a limit,
because the JVM and Python each hold several off-heap copies of a batch. Plans are evaluated lazily,
after these functions return, so the setting cannot be restored.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from degreewatch.llm.ragged import split_into_blocks, run_start_mask

Columns = Mapping[str, ArrayLike | pa.Array]
Kernel = Callable[[pa.RecordBatch], Columns]

BLOCK_SIZE = 1 << 20
_ROW_OVERHEAD = 16
_ARROW_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Apply a kernel to blocks of about ``block_size`` bytes or list elements."""
    arrow_schema = _prepare_arrow(df, schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(_row_sizes(batch), block_size):
                yield pa.RecordBatch.from_pydict(kernel(batch[block]), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: list[Column],
    kernel: Kernel,
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the columns computed by a row-wise kernel, replacing any with the same names.

    Only ``inputs`` are serialized to Python; the other columns stay in the JVM.
    """
    arrow_schema = _prepare_arrow(df, schema)

    @arrow_udf(StructType.fromDDL(schema))
    def apply_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, structs):
            for block in split_into_blocks(_row_sizes(batch), block_size):
                yield pa.RecordBatch.from_pydict(
                    kernel(batch[block]), arrow_schema
                ).to_struct_array()

    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*arrow_schema.names).columns
    ]
    # Expand the struct with a generator so that a downstream filter does not re-evaluate the UDF.
    return df.select(*passthrough_cols, inline(array(apply_kernel(struct(*inputs)))))


def map_groups(
    df: DataFrame,
    group_col: str,
    kernel: Kernel,
    schema: str,
    rows_per_block: int = 1,
    n_groups: int | None = None,
) -> DataFrame:
    """Apply a kernel to blocks of complete groups, keyed by the numeric column ``group_col``.

    Small groups share a block, with each group's rows contiguous. The caller must ensure that every
    group fits in one task. If ``n_groups`` is set, each group id below it gets its own partition.
    """
    arrow_schema = _prepare_arrow(df, schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches, group_col, rows_per_block):
            yield pa.RecordBatch.from_pydict(kernel(block), arrow_schema)

    repartitioned = (
        df.repartitionById(n_groups, col(group_col))
        if n_groups
        else df.repartition(group_col)
    )
    return repartitioned.sortWithinPartitions(group_col).mapInArrow(
        apply_kernel, schema
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_col: str, rows_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        group_starts = np.flatnonzero(run_start_mask(buffer[group_col].to_numpy()))
        boundaries = group_starts[
            run_start_mask(group_starts // rows_per_block)
        ].tolist()
        yield from (buffer[start:end] for start, end in pairwise(boundaries))
        buffer = buffer[boundaries[-1] :]
    if buffer is not None:
        yield buffer


def _row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_OVERHEAD)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += column.value_lengths().fill_null(0).to_numpy()
    return sizes


def _prepare_arrow(df: DataFrame, schema: str) -> pa.Schema:
    """Set the session's Arrow batch size limit if unset, and convert the DDL schema to Arrow."""
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_LIMIT_CONF[0], conf.get(*_ARROW_BATCH_LIMIT_CONF))
    return to_arrow_schema(StructType.fromDDL(schema))
