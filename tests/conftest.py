import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # An unusual UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # These settings only reduce the fixed overhead of running many small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
JAVA_OPTIONS = "-Xmx6g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("_JAVA_OPTIONS", JAVA_OPTIONS)
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory at the smallest scale factor where every query has rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, duplicates, nulls and extreme values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
