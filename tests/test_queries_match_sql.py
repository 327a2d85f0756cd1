"""Tests that each query with reference SQL returns the same rows as that SQL, including edge cases."""

import pytest

from skyledger.queries.listing import discover_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)
