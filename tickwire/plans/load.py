"""Load documents into the raw layer as envelopes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.times import literal
from tickwire.ingest.documents import (
    extract_document_ids,
    get_latest_documents,
    to_envelopes,
)
from tickwire.ingest.kinds import RecordType
from tickwire.operators.frames import ensure_min_partitions, where_present
from tickwire.operators.keys import first_per_key, last_per_key
from tickwire.sources.json_files import read_raw_documents
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.table import ReaderOffset, Table
from tickwire.sources.warehouse import Warehouse


def load_from_store(
    warehouse: Warehouse, kind: RecordType, run_time: datetime
) -> DataFrame:
    """Incrementally load the document store into its raw table and return the new envelopes.

    The raw table records the last loaded store version as an offset, so each run reads only the
    documents appended since that version.
    """
    store = warehouse.table(kind.documents)
    target = warehouse.table(kind.raw)
    offset = ReaderOffset(kind.documents, store.version().number)
    documents = store.appended_since(target.version().marks.get(offset.reader, 0))
    return load_documents(documents, target, run_time, offset)


def load_documents(
    documents: DataFrame,
    target: Table,
    run_time: datetime,
    offset: ReaderOffset | None = None,
) -> DataFrame:
    """Insert an envelope for each document ID not yet in the target and return the inserted rows.

    The input may be the full history, so it is not cached; the key lookup reads only the IDs.
    """
    envelopes = to_envelopes(get_latest_documents(documents), run_time)
    return target.append(target.unseen(envelopes, ["id"]), offset)


def load_export(
    warehouse: Warehouse, kind: RecordType, export_path: str, run_time: datetime
) -> DataFrame:
    """Load a directory of JSON Lines files with any schema and return the inserted envelopes.

    Document text is stored verbatim. IDs that are already loaded are skipped, and duplicate IDs keep
    the last document. Documents without a valid ID are deduplicated by content hash and quarantined.
    """
    raw_documents = ensure_min_partitions(
        read_raw_documents(warehouse.spark, export_path)
    )
    documents = checkpoint_dataframe(extract_document_ids(raw_documents)).withColumn(
        "process_at", literal(run_time)
    )
    rejected = where_present(documents, "reason").withColumn(
        "digest", F.sha2("data", 256)
    )
    quarantine = warehouse.quarantine(kind.documents)
    target = warehouse.table(kind.raw)
    quarantine.append(
        quarantine.unseen(first_per_key(rejected, ["digest"], ["place"]), ["digest"])
    )
    envelopes = last_per_key(where_present(documents, "id"), ["id"], ["place"])
    return target.append(
        target.unseen(envelopes.withColumn("seq_no", F.lit(None)), ["id"])
    )


def upsert_documents(
    documents: DataFrame, target: Table, run_time: datetime
) -> DataFrame:
    """Upsert one envelope per document ID and return the written rows.

    Updated envelopes get the new load time, so the next refresh stages the change.
    """
    return target.delete_insert(
        to_envelopes(get_latest_documents(documents), run_time), ["id"]
    )
