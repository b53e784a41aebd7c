"""Tests that each query with reference SQL returns the same result as that SQL does in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.queries import all_queries
from tests.support import assert_matches_sql


def queries_with_reference_sql():
    for name, query in all_queries().items():
        if statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently because a single one leaves most cores idle."""
    data_dirs = {"usual": data_dir, "awkward": awkward_dir}

    def compare(query, statement, data):
        assert_matches_sql(query(spark, data_dirs[data]), statement, data_dirs[data])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["usual", "awkward"])
@pytest.mark.parametrize("query, statement", list(queries_with_reference_sql()))
def test_query_matches_reference_sql(comparisons, query, statement, data):
    comparisons[query, data].result()
