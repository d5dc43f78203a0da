"""Every query with reference SQL returns the same results as that SQL."""

import pytest

import eventgate.queries
from tests.comparing import assert_matches_sql, queries_with_sql


@pytest.mark.parametrize(("query", "sql"), queries_with_sql(eventgate.queries))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), queries_with_sql(eventgate.queries))
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
