"""Run the streaming jobs by replaying a snapshot's tables.

Each table is written to a landing directory in several batches. After each write, the stream
starts, processes the new files and stops, so every batch after the first resumes from the
stream's checkpoint.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwire.ingest.kinds import ARTICLES, CANDLES, RECORD_TYPES, RecordType
from tickwire.operators.frames import union_all
from tickwire.session import map_concurrently
from tickwire.sources.snapshot import (
    SNAPSHOT_TIME,
    read_table,
    create_scratch_warehouse,
)
from tickwire.sources.warehouse import Warehouse
from tickwire.streaming import ingestion, models
from tickwire.streaming.replay import REPLAY_BATCHES, write_landing_batches
from tickwire.streaming.runner import StreamRunner

# The column that defines the arrival order of each table's rows.
ARRIVAL_ORDER_COLUMNS = {
    "candle_payloads": "payload_id",
    "feed_payloads": "payload_id",
    "candle_docs": "seq_no",
    "article_docs": "seq_no",
    "raw_candles": "process_at",
    "raw_articles": "process_at",
    "candles": "process_at",
    "articles": "process_at",
}


def stream_collect_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode streamed responses and return the candles added to the document store."""
    return _replay_ingestion(spark, snapshot, CANDLES)


def stream_collect_articles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse streamed feeds and return the articles added to the document store."""
    return _replay_ingestion(spark, snapshot, ARTICLES)


def stream_load_raw(spark: SparkSession, snapshot: str) -> DataFrame:
    """Stream candle and article documents into the raw layer and return the new envelopes."""
    warehouse = create_scratch_warehouse(spark, snapshot, CANDLES.raw, ARTICLES.raw)

    def load_documents(kind: RecordType) -> DataFrame:
        target = warehouse.table(kind.raw)
        initial_version = target.version().number
        _replay_snapshot(
            warehouse, snapshot, ingestion.start_loading, kind.documents, kind=kind
        )
        return target.appended_since(initial_version).select(
            F.lit(kind.raw).alias("table_name"), "id", "seq_no", "process_at", "data"
        )

    return union_all(map_concurrently(spark, load_documents, RECORD_TYPES))


def stream_stage_candles(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert streamed candle envelopes into the staging table and return the full table."""
    warehouse = create_scratch_warehouse(spark, snapshot, CANDLES.name)
    _replay_snapshot(
        warehouse,
        snapshot,
        ingestion.start_staging_candles,
        CANDLES.raw,
        run_time=run_time,
    )
    return warehouse.read(CANDLES.name)


def stream_enriched_news(spark: SparkSession, snapshot: str) -> DataFrame:
    """Unpack and enrich streamed article envelopes and return the ``enriched_news`` table."""
    return _build_table_from_replay(
        spark, snapshot, "enriched_news", models.start_enriching_news, ARTICLES.raw
    )


def stream_daily_bars(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build and return the ``daily_bars`` table from streamed candles."""
    return _build_table_from_replay(
        spark, snapshot, "daily_bars", models.start_daily_bars, "candles"
    )


def stream_market_overview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build and return the ``market_overview`` mart from streamed candles."""
    return _build_table_from_replay(
        spark, snapshot, "market_overview", models.start_market_overview, "candles"
    )


def stream_news_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build and return the ``news_impact`` mart from streamed candles and articles."""
    return _build_table_from_replay(
        spark, snapshot, "news_impact", models.start_news_impact, "candles", "articles"
    )


def _replay_snapshot(
    warehouse: Warehouse,
    snapshot: str,
    start: Callable[..., StreamingQuery],
    *tables: str,
    **kwargs: object,
) -> None:
    spark = warehouse.spark
    landing_dirs = {table: f"{warehouse.root}/landing/{table}" for table in tables}
    batch_writers = [
        write_landing_batches(
            read_table(spark, snapshot, table),
            ARRIVAL_ORDER_COLUMNS[table],
            landing_dir,
        )
        for table, landing_dir in landing_dirs.items()
    ]
    for _ in range(REPLAY_BATCHES):
        map_concurrently(spark, next, batch_writers)
        start(
            StreamRunner(warehouse), *landing_dirs.values(), **kwargs
        ).awaitTermination()


def _replay_ingestion(
    spark: SparkSession, snapshot: str, kind: RecordType
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, snapshot, kind.documents)
    document_table = warehouse.table(kind.documents)
    initial_version = document_table.version().number
    _replay_snapshot(
        warehouse, snapshot, ingestion.start_collecting, kind.payloads, kind=kind
    )
    return document_table.appended_since(initial_version).drop("seq_no", "doc_id")


def _build_table_from_replay(
    spark: SparkSession,
    snapshot: str,
    target_name: str,
    start: Callable[..., StreamingQuery],
    *tables: str,
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, snapshot)
    _replay_snapshot(warehouse, snapshot, start, *tables)
    return warehouse.read(target_name).drop("processed_dttm")
