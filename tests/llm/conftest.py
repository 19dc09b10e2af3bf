import pytest


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions, since more would add no coverage on these tiny corpora."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "3")
    yield
    spark.conf.set(config_key, original_value)
