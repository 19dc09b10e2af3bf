"""Read corpus tables from a data directory and manage scratch tables for intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, md5, struct, unhex, xxhash64

from degreewatch.files import Folder
from degreewatch.operators.balance import repartition_small_scan
from degreewatch.session import defaults, new_work_dir
from degreewatch.sources.tables import table_path

Store = Callable[[DataFrame], DataFrame]

# Once a result is written to a table, its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark``.

    Small tables are repartitioned across the available cores.
    """
    table = spark.read.parquet(table_path(data_dir, name))
    return repartition_small_scan(table, table.columns[0])


def document_key(id_column: str = "doc_id") -> Column:
    """Build a 16-byte surrogate key from a document's id and text; ids may be null or duplicated."""
    composite_key = concat_ws(":", col(id_column).cast("string"), xxhash64("text"))
    return unhex(md5(composite_key))


def filter_by_keys(
    documents: DataFrame, keys: DataFrame, *, once: bool = False
) -> DataFrame:
    """Return the documents whose ``document_key`` is in the ``key`` column of ``keys``.

    All columns are preserved. If ``once`` is set, rows are deduplicated by id and text.
    """
    keyed = documents.select(document_key().alias("key"), struct("*").alias("row"))
    matched = keyed.join(keys, "key", "semi")
    return (matched.dropDuplicates(["key"]) if once else matched).select("row.*")


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows with the lowest 64-bit hash in ``lot``.

    A prefilter keeps a small multiple of ``max_rows``; otherwise every task would return a
    full-size sample of its own.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    candidates = df.where(col("lot") <= int(fraction * 2**64) - 2**63 - 1)
    return candidates.orderBy("lot").limit(max_rows)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a table in shared storage and reads it back.

    The tables survive executor loss. They are stored in a new directory that is deleted on exit,
    so any result needed afterwards must be materialized inside the ``with`` block.
    """
    work_dir = new_work_dir(spark, purpose)
    table_ids = count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{work_dir}/{next(table_ids)}"
        with defaults(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        parent, _, name = work_dir.rpartition("/")
        Folder(spark, parent).remove(name)
