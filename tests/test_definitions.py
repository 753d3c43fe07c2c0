"""Test that every job with a SQL definition matches that definition's result in DuckDB."""

from concurrent.futures import Future

import pytest

from gridtide.definitions import has_definition
from gridtide.jobs import get_all_jobs
from gridtide.session import MAX_GROUP_ROWS
from tests.support import (
    assert_same_rows,
    assert_scalable,
    run_sql_definition,
    to_pandas,
    run_selected_concurrently,
)

JOBS = get_all_jobs()

pytestmark = pytest.mark.parametrize("name", sorted(filter(has_definition, JOBS)))


def run_selected_jobs(request, spark, data_dir) -> dict[str, Future]:
    """Run the jobs under test and return futures of their results, keyed by job name."""

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        assert_scalable(result)
        return to_pandas(result)

    return run_selected_concurrently(request, run_job)


@pytest.fixture(scope="module")
def market_runs(request, spark, small_data):
    return run_selected_jobs(request, spark, small_data)


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_data):
    spark.conf.set(MAX_GROUP_ROWS, 200)
    try:
        return run_selected_jobs(request, spark, odd_data)
    finally:
        spark.conf.unset(MAX_GROUP_ROWS)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_data):
    return run_selected_jobs(request, spark, empty_data)


def test_matches_sql_on_market_data(market_runs, small_data, name):
    assert_same_rows(market_runs[name].result(), run_sql_definition(small_data, name))


def test_matches_sql_on_edge_cases_with_large_groups(odd_runs, odd_data, name):
    actual = odd_runs[name].result()
    assert len(actual) > 0
    assert_same_rows(actual, run_sql_definition(odd_data, name))


def test_matches_sql_on_empty_tables(empty_runs, empty_data, name):
    assert_same_rows(empty_runs[name].result(), run_sql_definition(empty_data, name))
