"""Check every query that has a reference SQL statement against DuckDB's result for it."""

import importlib

import pytest

from playmill.queries import named_queries
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_sql,
    session_settings,
    run_concurrently,
)

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}


def results(request, spark, data_dir):
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return results(request, spark, sample)


@pytest.fixture(scope="module")
def on_odd_as_if_large(request, spark, odd):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return results(request, spark, odd)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return results(request, spark, empty)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample, sample, name):
    assert_same_rows(on_sample[name].result(), run_sql(STATEMENTS[name], sample))


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_data_settings(
    on_odd_as_if_large, odd, name
):
    assert_same_rows(on_odd_as_if_large[name].result(), run_sql(STATEMENTS[name], odd))


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(on_empty, empty, name):
    assert_same_rows(on_empty[name].result(), run_sql(STATEMENTS[name], empty))
