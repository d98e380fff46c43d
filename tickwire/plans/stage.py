"""Parse raw envelopes into typed staging tables.

Envelopes that cannot be cast to the schema are quarantined. The quarantine is always written first,
because writing the staging table advances its high-water mark past the rejected envelopes.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.ingest.kinds import RecordType
from tickwire.ingest.staging import get_accepted_rows, get_rejected_envelopes, unpack
from tickwire.operators.frames import ensure_min_partitions
from tickwire.sources.scratch import cached
from tickwire.sources.table import Table
from tickwire.sources.warehouse import Warehouse


def stage(warehouse: Warehouse, kind: RecordType, run_time: datetime) -> None:
    """Stage envelopes loaded after the latest staged row, or all of them on the first run."""
    target = warehouse.table(kind.name)
    if not target.version().paths:
        restage(warehouse, kind, run_time)
        return
    # Rebalance because an incremental batch spans only a few files, however large the raw table is.
    envelopes = warehouse.table(kind.raw).newer_than(target).hint("rebalance")
    with cached(unpack(envelopes, target.schema, run_time)) as parsed:
        warehouse.quarantine(kind.raw).delete_insert(
            get_rejected_envelopes(parsed, kind.raw), ["id"]
        )
        if kind.staged_key:
            target.delete_insert(
                _cluster_by_day(get_accepted_rows(parsed), target), kind.staged_key
            )
        else:
            target.append(get_accepted_rows(parsed))


def restage(warehouse: Warehouse, kind: RecordType, run_time: datetime) -> None:
    """Rebuild the staging table and its quarantine from all raw envelopes.

    The full history is too large to cache, so each of the two writes parses it separately.
    """
    target = warehouse.table(kind.name)
    parsed = unpack(
        ensure_min_partitions(warehouse.read(kind.raw)), target.schema, run_time
    )
    warehouse.quarantine(kind.raw).replace(get_rejected_envelopes(parsed, kind.raw))
    target.replace(get_accepted_rows(parsed))


def _cluster_by_day(df: DataFrame, target: Table) -> DataFrame:
    """Sort rows by date and then ID, so that date and ID range filters can skip whole files."""
    return df.orderBy(F.col(target.dated_by[-1]).cast("date"), target.schema.names[0])
