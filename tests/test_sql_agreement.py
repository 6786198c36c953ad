"""Tests that each query with an equivalent SQL statement returns the same results as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from medialytics.plans import sql
from medialytics.plans.index import get_all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield result futures for the selected tests. Small queries are latency-bound, so several run concurrently."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark.newSession(), datasets[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(results, datasets, name, dataset):
    expected = run_sql(datasets[dataset], sql.build_statement(name))
    actual = results[name, dataset].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert len(actual) or dataset == "empty"


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_accept_empty_tables(results, name, dataset):
    assert len(results[name, dataset].result()) == 0
