"""Load the DuckDB reference SQL that defines each query's expected result.

Each package stores its statements in a ``sql`` directory next to its ``queries`` module, and the
tests compare the two. The SQL favours readability over performance and is never run by a job.

A statement declares its dependencies in a line such as ``-- uses: daily_bars``. An entry of the
form ``kept_candles as candles`` aliases a result so that it shadows a table in all subsequent SQL.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def exists(name: str) -> bool:
    """Return whether a reference statement with this name exists."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Build the reference query over a snapshot's tables, with its dependencies as CTEs."""
    query = f"SELECT * FROM {name}"
    for cte_name, sql in reversed(dict.fromkeys(_resolve_ctes(name))):
        query = f"WITH {cte_name} AS (\n{sql})\nSELECT * FROM ({query})"
    return query


def _resolve_ctes(entry: str) -> list[tuple[str, str]]:
    name, _, alias = entry.partition(" as ")
    sql = _load_sql_files()[name]
    dependencies = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    ctes = [*(cte for dep in dependencies for cte in _resolve_ctes(dep)), (name, sql)]
    return [*ctes, (alias, f"SELECT * FROM {name}")] if alias else ctes


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
