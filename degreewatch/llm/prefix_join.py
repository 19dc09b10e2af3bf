"""A sort-merge range join of keys with their prefixes.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
nested or disjoint. A sweep over keys and prefixes, sorted together, therefore needs only a stack of
open intervals, whose depth is bounded by the key length. Neither side is broadcast.
"""

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from degreewatch.llm.tables import sample_by_hash
from degreewatch.session import materialize

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 1 << 14
_MAX_BOUND_BYTES = 512
# Sorts after every valid UTF-8 byte.
_UPPER_BOUND_SENTINEL = b"\xff"


def prefix_join(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``records`` to every distinct ``prefix`` that its ``key`` starts with.

    Keys are split into equal-sized ranges, even within a single host, and each prefix is replicated
    to every range its interval overlaps. Equal keys share a range, so limit duplicate keys to avoid
    skew.
    """
    events = materialize(
        records.withColumn("opens", lit(False)).unionByName(
            prefixes.selectExpr("prefix AS key", "true AS opens").distinct(),
            allowMissingColumns=True,
        )
    )
    bounds = _sample_range_bounds(events)

    @arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    low = col("key").cast("binary")
    high = when(col("opens"), concat(low, lit(_UPPER_BOUND_SENTINEL))).otherwise(low)
    return (
        events.withColumn(
            "range", explode(sequence(get_range_id(low), get_range_id(high)))
        )
        .repartition("range")
        .sortWithinPartitions("key", desc("opens"))
        .drop("range")
        .mapInArrow(
            _sweep_prefix_matches,
            events.drop("opens").withColumn("prefix", col("key")).schema,
        )
    )


def _sample_range_bounds(events: DataFrame) -> list[bytes]:
    n_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_samples = (
        min(_RANGES_PER_PARTITION * n_partitions, _MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    sampled = sample_by_hash(
        events.select("key", xxhash64("key").alias("lot")), n_samples
    )
    keys = sampled.select(substring(col("key").cast("binary"), 1, _MAX_BOUND_BYTES))
    return sorted(keys.toArrow()[0].to_pylist())[::_SAMPLES_PER_RANGE]


def _sweep_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack: list[str] = []
    for batch in batches:
        rows, prefixes = [], []
        events = zip(batch["key"].to_pylist(), batch["opens"].to_pylist())
        for row, (key, is_prefix) in enumerate(events):
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
            if not is_prefix:
                rows += [row] * len(prefix_stack)
                prefixes += prefix_stack
            elif prefix_stack[-1:] != [key]:
                prefix_stack.append(key)
        matched = batch.drop_columns("opens").take(pa.array(rows, pa.int64()))
        yield matched.append_column("prefix", pa.array(prefixes, batch["key"].type))
