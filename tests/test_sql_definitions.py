"""Test that every query with a reference SQL definition returns the same rows as that SQL."""

from tests.support.compare import (
    assert_same_rows,
    parametrize_queries,
    run_reference_sql,
)
from tickwire import definitions
from tickwire.registry import QUERIES


@parametrize_queries(*filter(definitions.exists, QUERIES))
def test_query_matches_reference_sql(snapshot, query, result):
    expected = run_reference_sql(snapshot, query)
    assert_same_rows(result, expected)
    assert [list(row) for row in result[:1]] == [list(row) for row in expected[:1]]
