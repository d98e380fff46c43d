"""Ingestion streams up to the staging layer. Keyed writes make batch retries idempotent."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwire.ingest.documents import get_earliest_documents, to_envelopes
from tickwire.ingest.kinds import CANDLES, RecordType
from tickwire.ingest.staging import get_accepted_rows, get_rejected_envelopes, unpack
from tickwire.operators.frames import ensure_min_partitions
from tickwire.operators.keys import KeySet, last_per_key
from tickwire.plans.collect import LANDING_ORDER, collect
from tickwire.session import run_concurrently
from tickwire.sources.scratch import cached
from tickwire.sources.table import ReaderOffset
from tickwire.streaming.runner import StreamRunner


def start_collecting(
    runner: StreamRunner, landing: str, kind: RecordType
) -> StreamingQuery:
    """Store the records from incoming payloads, keeping the first arrival among duplicates."""

    def process_batch(payloads: DataFrame, _: ReaderOffset) -> None:
        collect(runner.warehouse, kind, payloads, LANDING_ORDER)

    return runner.start(
        f"collect_{kind.name}", runner.read(kind.payloads, landing), process_batch
    )


def start_loading(
    runner: StreamRunner, landing: str, kind: RecordType
) -> StreamingQuery:
    """Load incoming documents, deduplicated by id and timestamped by their first batch."""
    target = runner.warehouse.table(kind.raw)
    target.create()

    def process_batch(documents: DataFrame, _: ReaderOffset) -> None:
        with cached(
            to_envelopes(get_earliest_documents(documents), datetime.now(UTC))
        ) as envelopes:
            target.append(target.unseen(envelopes, ["id"]))

    return runner.start(
        f"load_{kind.name}", runner.read(kind.documents, landing), process_batch
    )


def start_staging_candles(
    runner: StreamRunner, landing: str, run_time: datetime | None = None
) -> StreamingQuery:
    """Upsert incoming envelopes into the staged candles, keeping the latest load of each id.

    Envelopes may arrive in any order. Rows are timestamped with ``run_time``, which defaults to
    the batch's processing time.
    """
    target = runner.warehouse.table(CANDLES.name)
    quarantine = runner.warehouse.quarantine(CANDLES.raw)
    key = list(CANDLES.staged_key)

    def upsert_candles(candles: DataFrame) -> None:
        existing = target.read().select(*key, F.col("process_at").alias("stored_at"))
        is_newer = F.col("stored_at").isNull() | (
            F.col("process_at") > F.col("stored_at")
        )
        latest = last_per_key(candles, key, ["process_at"])
        changes = latest.join(
            KeySet(candles, key).find_in(existing), key, "left"
        ).filter(is_newer)
        target.delete_insert(changes, key)

    def process_batch(envelopes: DataFrame, _: ReaderOffset) -> None:
        batch_time = run_time or datetime.now(UTC)
        with cached(
            unpack(ensure_min_partitions(envelopes), target.schema, batch_time)
        ) as unpacked:
            rejected = get_rejected_envelopes(unpacked, CANDLES.raw)
            run_concurrently(
                target.spark,
                lambda: quarantine.delete_insert(rejected, ["id"]),
                lambda: upsert_candles(get_accepted_rows(unpacked)),
            )

    return runner.start(
        "stage_candles", runner.read(CANDLES.raw, landing), process_batch
    )
