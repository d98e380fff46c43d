"""Test that every query's output schema has the expected column names, types and order."""

from configparser import ConfigParser
from pathlib import Path

from tests.support.compare import parametrize_queries
from tickwire.registry import QUERIES

EXPECTED_COLUMNS = ConfigParser()
EXPECTED_COLUMNS.read(Path(__file__).with_name("query_columns.ini"))


@parametrize_queries(*QUERIES)
def test_query_returns_expected_columns(query, result_columns):
    assert result_columns == EXPECTED_COLUMNS["columns"][query].strip().replace(
        "\n", " "
    ).split(", ")
