"""Copies are dropped exactly, in tasks that stay small however many rows there are."""

from functools import partial

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from degreewatch.jobs import consolidate
from degreewatch.operators.balance import lookup_join
from degreewatch.operators.copies import deduplicate_rows
from degreewatch.operators.offset_order import RECORDS_PER_TASK
from degreewatch.session import defaults, materialize
from degreewatch.sources.tables import SCHEMAS
from tests.builders import at, make_df, make_record, collect_sorted_rows
from tests.shuffles import (
    get_shuffle_partition_counts,
    make_large_history,
    has_pre_shuffle_sort_or_agg,
)


def consolidated(spark, folder, feed=(), broker=(), history=()):
    job = consolidate.Consolidation(spark, str(folder))
    logged = make_df(spark, history, SCHEMAS["reading_history"])
    job.run(
        make_df(spark, feed),
        make_df(spark, broker),
        logged,
        make_df(spark, [], SCHEMAS["sensors"]),
    )
    return job


def test_consolidation_holds_no_rows_in_its_scans(spark, tmp_path, monkeypatch):
    plans = []

    def noting_plan(step, rows, *more):
        plans.append(
            (has_pre_shuffle_sort_or_agg(rows), get_shuffle_partition_counts(rows))
        )
        return step(rows, *more)

    for step in (materialize, lookup_join):
        monkeypatch.setattr(consolidate, step.__name__, partial(noting_plan, step))
    consolidated(
        spark, tmp_path, [make_record(0, 0, 1)], history=[(0, "a", at(0), 1, 1)]
    )
    assert plans == [(False, [spark.sparkContext.defaultParallelism])] * 2


@pytest.mark.parametrize(("own", "expected"), [(None, "16m"), ("1m", "1m")])
def test_consolidation_scans_in_small_splits_by_default(spark, tmp_path, own, expected):
    setting = "spark.sql.files.maxPartitionBytes"
    in_force = []
    job = consolidate.Consolidation(spark, str(tmp_path))
    job.readings.replace = lambda _: in_force.append(spark.conf.get(setting))
    tables = ("sensor_records", "sensor_records", "reading_history", "sensors")
    with defaults(spark, {setting: own} if own else {}):
        job.run(*(make_df(spark, [], SCHEMAS[name]) for name in tables))
        assert (in_force, spark.conf.get(setting, None)) == ([expected], own)


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_more_rows_get_more_tasks_and_not_larger_ones(spark, tasks_per_core):
    tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    distinct = deduplicate_rows(
        make_large_history(spark, tasks * RECORDS_PER_TASK), "reading_id"
    )
    assert get_shuffle_partition_counts(distinct) == [tasks]


def test_a_flood_of_copies_is_not_dealt_to_one_task(spark):
    flood = spark.range(2 * RECORDS_PER_TASK).select(lit(7).cast("long").alias("id"))
    distinct = deduplicate_rows(spark.range(5000).union(flood), "id")
    task_of = dict(distinct.select("id", spark_partition_id()).collect())
    assert task_of[7] >= max(get_shuffle_partition_counts(distinct)) > task_of[4999]
    assert collect_sorted_rows(distinct) == [(number,) for number in range(5000)]


def test_consolidation_merges_only_rows_that_are_equal_throughout(spark, tmp_path):
    # These payloads, the broken ones too, are made up for the test.
    payloads = [
        '{"temperature":1}',
        '{"temperature": 1}',
        '{"temperature":2}',
        "?",
        "",
        None,
    ]
    feed = [
        *(make_record(0, 0, payload) for payload in payloads),
        make_record(None, 0, 3, None, None),
    ]
    history = [
        (0, "a", at(0), 4, 1),
        (0, "a", at(0), 5, 1),
        (None, None, None, None, None),
    ]
    job = consolidated(spark, tmp_path, feed * 2, history=history * 2)
    assert collect_sorted_rows(
        job.readings.read(), "source", "source_id", "temperature"
    ) == [
        ("feed", None, 3),
        ("feed", 0, 1),
        ("feed", 0, 1),
        ("feed", 0, 2),
        ("logger", None, None),
        ("logger", 0, 4),
        ("logger", 0, 5),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "payload") == [
        (None,),
        ("",),
        ("?",),
    ]


def test_consolidation_of_empty_sources_is_empty(spark, tmp_path):
    job = consolidated(spark, tmp_path)
    assert (
        collect_sorted_rows(job.readings.read())
        == collect_sorted_rows(job.quarantine.read())
        == []
    )
