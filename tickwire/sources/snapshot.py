"""Snapshots: read-only warehouse exports, stored as directories with one ``NAME.parquet`` per table."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tickwire.operators.frames import union_with_label
from tickwire.schemas import INPUT_SCHEMAS
from tickwire.sources.scratch import new_scratch_path
from tickwire.sources.warehouse import Warehouse

# Default run timestamp for jobs on a snapshot. Fixed so that runs are reproducible.
SNAPSHOT_TIME = datetime(2025, 7, 1)

# Assumed timestamp of the previous run when replaying an incremental load on a snapshot.
EARLIER_RUN_TIME = datetime(2025, 6, 10)


def get_table_path(snapshot: str, table_name: str) -> str:
    """Return the path of a table within a snapshot."""
    return f"{snapshot}/{table_name}.parquet"


def read_input(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read landing or exported Parquet files using the table's declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(location)


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    """Read a table from a snapshot."""
    return read_input(spark, table_name, get_table_path(snapshot, table_name))


def read_landing_payloads(
    spark: SparkSession, table_name: str, locations: Sequence[str]
) -> DataFrame:
    """Union payloads from landing directories, adding the directory name as ``landing``.

    Payload IDs are only unique within a directory.
    """
    dfs_by_landing = {
        PurePosixPath(path).stem: read_input(spark, table_name, path)
        for path in locations
    }
    if len(dfs_by_landing) < len(locations):
        raise ValueError("landing folders must differ in their names")
    return union_with_label("landing", dfs_by_landing)


def get_feed_landing_paths(snapshot: str) -> list[str]:
    """Return the snapshot's feed payload paths, covering all feed formats."""
    return [
        get_table_path(snapshot, table_name)
        for table_name in ("feed_payloads", "mixed_feed_payloads")
    ]


def shallow_clone_tables(
    warehouse: Warehouse, snapshot: str, *table_names: str
) -> None:
    """Initialize the given tables from the snapshot without copying data. Skip existing tables."""
    for table_name in table_names:
        warehouse.table(table_name).create(
            starting_from=get_table_path(snapshot, table_name)
        )


def create_scratch_warehouse(
    spark: SparkSession, snapshot: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in the shared directory with the given tables cloned from the snapshot."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    shallow_clone_tables(warehouse, snapshot, *table_names)
    return warehouse
