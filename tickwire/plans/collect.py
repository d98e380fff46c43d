"""Ingest payloads from the landing zone into the document stores."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.ingest.documents import to_documents, with_defaults
from tickwire.ingest.kinds import RecordType
from tickwire.ingest.payloads import ingest_summary, records_of, rejected_payloads
from tickwire.operators.keys import KeySet, first_per_key
from tickwire.operators.ranking import with_row_number
from tickwire.session import run_concurrently
from tickwire.sources.scratch import cached, checkpoint_dataframe
from tickwire.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PAYLOAD_KEY = ("landing", "payload_id")

# Sort orders for deduplication: keep either the first record fetched or the first to land.
POLL_ORDER = ("fetched_at", *PAYLOAD_KEY, "position")
LANDING_ORDER = (*PAYLOAD_KEY, "position")


def collect(
    warehouse: Warehouse,
    kind: RecordType,
    payloads: DataFrame,
    order_by: Sequence[str] = POLL_ORDER,
) -> DataFrame:
    """Insert records with new keys into the document store and return the inserted documents.

    Rejected payloads are quarantined and per-payload counts are logged before the store is written.
    Payloads are marked as processed last, so an interrupted run picks them up again on retry. Only
    the ID is read for payloads that have already been processed.
    """
    store = warehouse.table(kind.documents)
    ingest_log, processed = (
        warehouse.table(f"{kind.payloads}_{suffix}") for suffix in ("log", "handled")
    )
    payloads = with_default_landing(payloads, kind)
    if processed.version().paths:
        pending_keys = processed.unseen(payloads.select(*PAYLOAD_KEY), PAYLOAD_KEY)
        payloads = KeySet(checkpoint_dataframe(pending_keys), PAYLOAD_KEY).find_in(
            payloads
        )
    with (
        cached(kind.parse(payloads)) as parsed,
        cached(
            first_per_key(records_of(parsed), kind.record_key, order_by)
        ) as deduplicated,
    ):
        documents = to_documents(
            store.unseen(deduplicated, kind.record_key), kind.record_key
        )
        new_documents = with_row_number(
            documents, "seq_no", start=(store.highest("seq_no") or 0) + 1
        )
        summary = ingest_summary(kind.name, parsed, new_documents)
        run_concurrently(
            warehouse.spark,
            lambda: quarantine_rejected_payloads(warehouse, kind, parsed),
            lambda: ingest_log.append(ingest_log.unseen(summary, PAYLOAD_KEY)),
            lambda: _log_data_loss_warnings(kind, parsed),
        )
    inserted = store.append(new_documents)
    processed.append(payloads.select(*PAYLOAD_KEY).distinct())
    return inserted


def quarantine_rejected_payloads(
    warehouse: Warehouse, kind: RecordType, parsed: DataFrame
) -> DataFrame:
    """Append rejected payloads that are not already quarantined and return the inserted rows."""
    quarantine = warehouse.quarantine(kind.payloads)
    rejected = with_default_landing(rejected_payloads(parsed), kind)
    return quarantine.append(quarantine.unseen(rejected, PAYLOAD_KEY))


def append_documents(
    warehouse: Warehouse, kind: RecordType, documents: DataFrame, batch_time: datetime
) -> DataFrame:
    """Append a batch without deduplication, filling in missing IDs and creation times."""
    store = warehouse.table(kind.documents)
    filled_documents = with_defaults(
        documents, batch_time, batch_number=store.version().number
    )
    return store.append(filled_documents.withColumn("payload_id", F.lit(None)))


def with_default_landing(payloads: DataFrame, kind: RecordType) -> DataFrame:
    """Add a ``landing`` column with the record type's default folder if the column is missing."""
    has_landing_column = "landing" in payloads.columns
    return (
        payloads
        if has_landing_column
        else payloads.withColumn("landing", F.lit(kind.payloads))
    )


def _log_data_loss_warnings(kind: RecordType, parsed: DataFrame) -> None:
    warning_aggs = {
        "payloads are unusable and were set aside": F.count("reason"),
        "payloads are malformed and were read as far as possible": F.count_if(
            "is_malformed"
        ),
        "records were cut by the limit": F.sum("cut"),
    }
    for message, count in zip(
        warning_aggs, parsed.agg(*warning_aggs.values()).first(), strict=True
    ):
        if count:
            logger.warning("%s: %d %s", kind.name, count, message)
