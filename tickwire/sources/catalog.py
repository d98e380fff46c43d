"""Expose warehouse tables to Spark SQL as ``layer.table``, such as ``dm.market_overview``.

Tables are registered as temporary views in an isolated session. Nothing is written to a metastore,
so one warehouse cannot affect how table names resolve in queries against another.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickwire.schemas import INPUT_SCHEMAS
from tickwire.sources.warehouse import DATA_TABLES, LAYER_BY_TABLE, Warehouse

_INHERITED_CONF_KEYS = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")

# Temporary view names cannot be qualified, so layer prefixes are stripped from the SQL. String
# literals and line comments are captured in group 1 so that they are left unchanged.
_LITERAL_OR_LAYER_PATTERN = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--.*)|(?<![\w.])(?:"""
    + "|".join(rf"`?{LAYER_BY_TABLE[name]}`?\.(?=`?{name}\b)" for name in DATA_TABLES)
    + ")",
    re.IGNORECASE,
)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    read_fn: Callable[[Warehouse, str], DataFrame] = Warehouse.read,
) -> DataFrame:
    """Run SQL against the current tables as loaded by ``read_fn``, creating any missing tables."""
    session = warehouse.spark.newSession()
    for conf_key in _INHERITED_CONF_KEYS:
        session.conf.set(conf_key, warehouse.spark.conf.get(conf_key))
    session_warehouse = Warehouse(session, warehouse.root)
    for name in DATA_TABLES:
        table = session_warehouse.table(name)
        table.create()
        read_fn(session_warehouse, name).select(
            *INPUT_SCHEMAS.get(name, table.schema).names
        ).createTempView(name)
    return session.sql(
        _LITERAL_OR_LAYER_PATTERN.sub(lambda match: match[1] or "", statement)
    )
