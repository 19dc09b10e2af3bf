"""Read input tables with explicit schemas. Each is stored as ``<data_dir>/NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from degreewatch.files import Folder

RECORD_SCHEMA = "record_key STRING, payload STRING, ts TIMESTAMP, partition_id BIGINT, record_offset BIGINT"
WIRE_SCHEMA = (
    "topic STRING, partition_id BIGINT, record_offset BIGINT, key_bytes BINARY,"
    " payload_bytes BINARY, ts TIMESTAMP"
)
SCHEMAS = {
    "sensor_records": RECORD_SCHEMA,
    "wire_records": WIRE_SCHEMA,
    "payload_fixes": "fix_id BIGINT, partition_id BIGINT, record_offset BIGINT, payload STRING",
    "saved_totals": (
        "save_id BIGINT, record_key STRING, window_start TIMESTAMP, temperature_sum INT,"
        " reading_count INT"
    ),
    "reading_history": (
        "reading_id BIGINT, record_key STRING, ts TIMESTAMP, temperature INT, humidity INT"
    ),
    "sensors": "record_key STRING, site_id BIGINT, placement STRING, model STRING, firmware STRING",
    "threshold_changes": "change_id BIGINT, record_key STRING, valid_from TIMESTAMP, threshold INT",
}

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or recursively read all files under a directory."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of each file :func:`read_files` reads."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.selectExpr(
        "_metadata.file_path AS path", "length", "modificationTime AS modified"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return read_files(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str | StructType, **options: int | str
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    if Folder(spark, path).exists():
        return reader.parquet(path)
    parent, separator, name = path.rstrip("/").rpartition("/")
    if not Folder(spark, f"{parent}{separator}.").holds(name):
        raise FileNotFoundError(f"there is no file or folder {path}")
    # The file source accepts only directories and globs, so match a single file with a glob.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_in_bounded_batches(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files in size-limited micro-batches, processing the oldest files first.

    The default batch size scales with the number of cores in the cluster.
    """
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return stream_files(spark, path, schema, maxBytesPerTrigger=batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as an unordered stream, with micro-batches sized for the cluster."""
    return stream_in_bounded_batches(spark, table_path(data_dir, name), SCHEMAS[name])
