"""Check each built-in query against its reference SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries import discover_queries
from tillhouse.statements import build_query_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if build_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_extract, name):
    assert_matches_sql(spark, QUERIES_WITH_SQL[name], any_extract)
