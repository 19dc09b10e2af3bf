"""Helpers for inspecting shuffle partitioning in a physical plan without executing it."""

import re


def make_large_history(spark, num_rows):
    """Generate `num_rows` synthetic readings spread across 1,000 sensors."""
    return spark.range(num_rows).selectExpr(
        "id AS reading_id",
        "string(id % 1000) AS record_key",
        "timestamp_millis(id) AS ts",
        "int(id % 30) AS temperature",
        "50 AS humidity",
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df):
    """Return each hash shuffle's partition count in execution order; 0 if Spark may coalesce it."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", get_physical_plan(df)
    )
    return [
        int(count) * (origin == "REPARTITION_BY_NUM")
        for count, origin in reversed(shuffles)
    ]


def has_pre_shuffle_sort_or_agg(df):
    """Return whether the plan sorts or aggregates before the first shuffle."""
    return bool(
        re.search("Aggregate|Sort", get_physical_plan(df).rpartition("Exchange")[2])
    )
