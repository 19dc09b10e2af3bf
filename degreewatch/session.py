"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from degreewatch.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default timestamp type (INT96) has no statistics, so time filters could not skip data.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_DEFAULTS = {
    **WRITE_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.log.level": "WARN",
    "spark.ui.enabled": "false",
    # Let Spark clean up the small checkpoints written by each batch of a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding ``SESSION_DEFAULTS``."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    for name, value in get_local_defaults(spark).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for local mode only: one shuffle partition per core instead of 200."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(cores)} if _is_local(spark) else {}


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="degreewatch-")
    if checkpoint_dir is None or not Folder(spark, shared_dir).encloses(checkpoint_dir):
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
