"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from degreewatch.catalog import QUERIES, sql_statement
from tests.comparison import assert_same_rows, run_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_statement(query)]

# Lower the thresholds so small inputs exercise the code paths meant for very large ones.
TINY_LIMITS = {
    "degreewatch.operators.balance.MAX_BROADCAST_BYTES": 0,
    "degreewatch.operators.offset_order.BLOCK_BITS": 3,
    "degreewatch.operators.offset_order.MAX_SORTED_ROWS": 16,
    "degreewatch.operators.offset_order.COPIES_PER_CHUNK": 7,
    "degreewatch.operators.time_order.BLOCK_ROWS": 2,
    "degreewatch.operators.correlation.BAND_SIZE": 3,
    "degreewatch.operators.correlation.MAX_BANDS_IN_ONE_PASS": 2,
}


def run_selected(spark, data_dir, request):
    """Run the selected tests' queries concurrently, since planning dominates their runtime."""

    def run_query(name):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir, request):
    return run_selected(spark, sample_dir, request)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, request):
    with pytest.MonkeyPatch.context() as patch:
        for target, value in TINY_LIMITS.items():
            patch.setattr(target, value)
        return run_selected(spark, awkward_dir, request)


def assert_matches_sql(results, name, data_dir):
    expected = run_reference_sql(QUERIES[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_matches_sql(sample_results, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_low_thresholds(
    awkward_results, awkward_dir, name
):
    assert_matches_sql(awkward_results, name, awkward_dir)
