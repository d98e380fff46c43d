"""Quarantine staged rows that fail a check, and read the remaining valid rows.

Invalid rows stay in the staging table, where a corrected load can still replace them. The quarantine
table lists them and stores a watermark of the last validated load. All jobs read through
``usable_rows`` to filter them out.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.times import EPOCH, from_epoch_micros
from tickwire.operators.frames import create_empty_df
from tickwire.quality.quarantine import split_staged_table
from tickwire.sources.table import ReaderOffset
from tickwire.sources.warehouse import DATA_TABLES, LAYERS, Warehouse

# Name of the reader offset that stores the last validated load time, in epoch microseconds.
_QUARANTINE_FILTER = "screened"


def quarantine_invalid_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Quarantine the rows of a staging table that fail a check and return the valid rows."""
    staging_table = warehouse.table(name)
    last_load_time = staging_table.highest("process_at")
    valid_rows, invalid_rows = split_staged_table(staging_table.read(), name)
    watermark = last_load_time and (last_load_time - EPOCH) // timedelta.resolution
    warehouse.quarantine(name).replace(
        invalid_rows, ReaderOffset(_QUARANTINE_FILTER, watermark)
    )
    return valid_rows


def clear_quarantine_filter(warehouse: Warehouse, name: str) -> None:
    """Clear a staging table's quarantine and watermark so that no rows are filtered out."""
    quarantine = warehouse.quarantine(name)
    if quarantine.version().number:
        quarantine.replace(
            create_empty_df(warehouse.spark, quarantine.schema),
            ReaderOffset(_QUARANTINE_FILTER, None),
        )


def usable_rows(
    warehouse: Warehouse, name: str, rows: DataFrame | None = None
) -> DataFrame:
    """Return a table's rows, or the given incremental batch, excluding quarantined rows.

    Rows loaded after the watermark are not filtered, so they can still fail a check and stop the run.
    """
    rows = warehouse.read(name) if rows is None else rows
    if name not in LAYERS["stg"]:
        return rows
    watermark = warehouse.quarantine(name).version().marks.get(_QUARANTINE_FILTER)
    if watermark is None:
        return rows
    is_new = F.col("process_at") > from_epoch_micros(F.lit(watermark))
    return split_staged_table(rows, name, ~is_new.eqNullSafe(True)).kept


def read_valid_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the non-quarantined rows of every table from raw to marts, keyed by table name."""
    return {name: usable_rows(warehouse, name) for name in DATA_TABLES}
