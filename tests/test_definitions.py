"""Test that each query with a reference SQL definition returns the same rows as that SQL."""

from importlib.resources import files

import pytest

from spendtrail.queries.catalog import QUERIES
from spendtrail.queries.definitions import load_query_sql
from tests.support import assert_matches_sql, data_dir, run_checks_concurrently

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("spendtrail.queries") / f"sql/{name}.sql").is_file()
]


def _compare_queries_to_sql(spark, tables_dir):
    def check_query(name):
        return assert_matches_sql(
            QUERIES[name](spark, tables_dir), load_query_sql(name), tables_dir
        )

    return run_checks_concurrently(check_query, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_samples(spark):
    return _compare_queries_to_sql(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_odd_tables(spark, odd_dir):
    return _compare_queries_to_sql(spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_and_returns_rows_on_sample_tables(on_samples, name):
    assert on_samples[name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(on_odd_tables, name):
    on_odd_tables[name].result()
