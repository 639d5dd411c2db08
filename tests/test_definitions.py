"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

from functools import partial

import pytest

from duebook.queries.catalog import all_queries
from duebook.queries.sql import list_sql_queries, get_query_sql
from duebook.session import run_concurrently
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(
    name, spark, spread_spark, sample_dir, odd_dir, empty_dir
):
    def check_query(session, data_dir):
        assert_matches_sql(
            all_queries()[name](session, data_dir), get_query_sql(name), data_dir
        )

    cases = [(spark, sample_dir), (spread_spark, odd_dir), (spark, empty_dir)]
    run_concurrently(spark, *(partial(check_query, *case) for case in cases))
