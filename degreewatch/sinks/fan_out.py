"""Write several outputs from one input."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *write_fns: Callable[[], Any]) -> list[Any]:
    """Run independent writes concurrently and return their results, or raise the first error.

    The Spark jobs inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]
