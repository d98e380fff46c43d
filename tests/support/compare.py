"""Order-insensitive row comparison. Doubles match within a tolerance; other types must be equal."""

import math
from collections.abc import Iterable
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame

from tickwire import definitions
from tickwire.schemas import INPUT_SCHEMAS


def parametrize_queries(*query_names: str) -> pytest.MarkDecorator:
    """Parametrize a test over the named queries, passing each query's rows as ``result``."""
    return pytest.mark.parametrize("query", query_names)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_values(df: DataFrame, *column_names: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*column_names).orderBy(*column_names).collect()
    return [row[0] if len(column_names) == 1 else tuple(row) for row in rows]


def run_reference_sql(snapshot: str, query_name: str) -> list[dict]:
    """Run the named SQL statement against the snapshot in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{snapshot}/{table}.parquet'"
            )
        result = connection.execute(definitions.statement(query_name))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    actual, expected = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in expected_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not mismatches, f"(got, wanted) {mismatches} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: dict) -> list[str]:
    values = (value for _, value in sorted(row.items()) if not isinstance(value, float))
    return [
        f"{value + 0:.8f}" if isinstance(value, Decimal) else str(value)
        for value in values
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
