"""Ingestion queries over a snapshot. Jobs write to a scratch copy and never modify the snapshot."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwire import schemas
from tickwire.functions.json_values import get_top_level_string
from tickwire.functions.text import is_filled
from tickwire.functions.times import literal
from tickwire.ingest import feeds, lenient_feeds, payloads, staging
from tickwire.ingest.kinds import ARTICLES, CANDLES, RECORD_TYPES, RecordType
from tickwire.operators.frames import ensure_min_partitions, union_all
from tickwire.operators.keys import first_per_key
from tickwire.plans import collect, load
from tickwire.plans.stage import stage
from tickwire.session import map_concurrently
from tickwire.sources import json_files
from tickwire.sources.scratch import checkpoint_dataframe, new_scratch_path
from tickwire.sources.snapshot import (
    SNAPSHOT_TIME,
    get_feed_landing_paths,
    read_landing_payloads,
    read_table,
    create_scratch_warehouse,
)

logger = logging.getLogger(__name__)

SCANNED_COLUMNS = (
    "seq_no",
    "doc_id",
    "symbol",
    "candle_interval",
    "open_time",
    "close_time",
    "close",
    "quote_asset_volume",
)


def decode_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return typed candles from the valid responses and quarantine the other responses."""
    return _parse_records(spark, snapshot, CANDLES)


def parse_feed_entries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the polled entries from well-formed RSS feeds and quarantine the other feeds."""
    return _parse_records(spark, snapshot, ARTICLES)


def salvage_broken_feeds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recover valid entries from truncated or malformed feeds to avoid losing a whole poll."""
    parsed_df = ARTICLES.parse(read_table(spark, snapshot, ARTICLES.payloads))
    rejected_df = collect.quarantine_rejected_payloads(
        create_scratch_warehouse(spark, snapshot), ARTICLES, parsed_df
    )
    if malformed_count := rejected_df.filter(F.col("status") == "bad_body").count():
        logger.warning(
            "%d feeds are malformed; keeping their intact entries", malformed_count
        )
    return feeds.salvage_entries(rejected_df)


def parse_any_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return HTML-sanitized entries from all fetched feeds of any dialect, even malformed ones."""
    payloads_df = read_landing_payloads(
        spark, ARTICLES.payloads, get_feed_landing_paths(snapshot)
    )
    return lenient_feeds.parse_any_feed(payloads_df).withColumnRenamed(
        "landing", "table_name"
    )


def collect_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the landed responses and return the newly inserted candles."""
    return (
        _run_collect(spark, snapshot, CANDLES)
        .select(*schemas.CANDLE_DOCS.names)
        .drop("seq_no")
    )


def collect_articles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest the landed feeds and return the articles whose GUID was not already stored."""
    return (
        _run_collect(spark, snapshot, ARTICLES)
        .select(*schemas.ARTICLE_DOCS.names)
        .drop("seq_no")
    )


def ingest_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run collection, returning each poll's status and fetched, added and skipped counts."""

    def summarize(kind: RecordType) -> DataFrame:
        key_columns = list(kind.record_key)
        record_keys = F.transform(
            "records",
            lambda record: F.struct(*(record[k].alias(k) for k in key_columns)),
        )
        payloads_df = collect.with_default_landing(
            read_table(spark, snapshot, kind.payloads), kind
        )
        parsed_df = checkpoint_dataframe(
            kind.parse(payloads_df).withColumn("records", record_keys).drop("body")
        )
        first_seen_df = first_per_key(
            payloads.records_of(parsed_df), key_columns, collect.POLL_ORDER
        )
        existing_keys_df = (
            read_table(spark, snapshot, kind.documents).select(*key_columns).distinct()
        )
        return payloads.ingest_summary(
            kind.name,
            parsed_df,
            first_seen_df.join(existing_keys_df, key_columns, "left_anti"),
        )

    return union_all(map_concurrently(spark, summarize, RECORD_TYPES)).drop(
        "landing", "cut", "is_malformed"
    )


def scan_documents(
    spark: SparkSession,
    snapshot: str,
    intervals: Sequence[str] = ("1m", "5m", "1h"),
    opened_from: datetime = datetime(2025, 6, 30),
    columns: Sequence[str] = SCANNED_COLUMNS,
) -> DataFrame:
    """Export candle documents to JSON files, then scan them filtered by interval and open time."""
    export_path = new_scratch_path(spark, "documents")
    json_files.export_documents(
        read_table(spark, snapshot, CANDLES.documents), export_path
    )
    is_recent = F.col("open_time") >= literal(opened_from)
    predicate = F.col("candle_interval").isin(*intervals) & is_recent
    return json_files.scan_documents(
        spark, export_path, schemas.CANDLE_DOCS, predicate, columns
    )


def append_documents(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append the exported articles to an empty collection, flagging those with a generated ID."""
    batch_df = read_table(spark, snapshot, ARTICLES.documents)
    stored_df = collect.append_documents(
        create_scratch_warehouse(spark, snapshot), ARTICLES, batch_df, run_time
    )
    missing_id_df = batch_df.filter(~is_filled(F.col("doc_id"))).select(
        "seq_no", F.lit(True).alias("new")
    )
    seq_no, doc_id, *content_columns = schemas.ARTICLE_DOCS.names
    return stored_df.join(missing_id_df, "seq_no", "left").select(
        seq_no, doc_id, F.col("new").isNotNull().alias("id_assigned"), *content_columns
    )


def load_raw_candles(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load new candle documents; return their envelopes with fields parsed back for verification."""
    return _run_load(
        spark, snapshot, CANDLES, run_time, ("symbol", "close_time", "volume")
    )


def load_raw_articles(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load new article documents; return their envelopes with fields parsed back for verification."""
    return _run_load(
        spark, snapshot, ARTICLES, run_time, ("title", "categories", "created_at")
    )


def upsert_raw_articles(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert all article documents; return the raw table with each envelope's upsert outcome."""
    target = create_scratch_warehouse(spark, snapshot, ARTICLES.raw).table(ARTICLES.raw)
    existing_ids_df = target.read().select("id", F.lit("updated").alias("outcome"))
    batch_df = load.upsert_documents(
        read_table(spark, snapshot, ARTICLES.documents), target, run_time
    )
    outcomes_df = (
        batch_df.select("id")
        .join(existing_ids_df, "id", "left")
        .fillna({"outcome": "inserted"})
    )
    title = get_top_level_string(F.col("data"), "title")
    return (
        target.read()
        .join(outcomes_df, "id", "left")
        .fillna({"outcome": "kept"})
        .select(*schemas.ENVELOPES.names, title.alias("title"), "outcome")
    )


def stage_candles(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge newly loaded candle envelopes into the staged table and return the full table."""
    return _run_staging(spark, snapshot, CANDLES, run_time)


def stage_articles(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append newly loaded article envelopes to the staged table and return the full table."""
    return _run_staging(spark, snapshot, ARTICLES, run_time)


def staging_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine and return the envelopes that fail type conversion, with each invalid field."""
    warehouse = create_scratch_warehouse(spark, snapshot)

    def quarantine_rejects(kind: RecordType) -> DataFrame:
        envelopes_df = ensure_min_partitions(read_table(spark, snapshot, kind.raw))
        unpacked_df = staging.unpack(
            envelopes_df, warehouse.table(kind.name).schema, SNAPSHOT_TIME
        )
        rejected_df = staging.get_rejected_envelopes(unpacked_df, kind.raw)
        return warehouse.quarantine(kind.raw).replace(rejected_df)

    return union_all(map_concurrently(spark, quarantine_rejects, RECORD_TYPES))


def _parse_records(spark: SparkSession, snapshot: str, kind: RecordType) -> DataFrame:
    parsed_df = checkpoint_dataframe(
        kind.parse(read_table(spark, snapshot, kind.payloads))
    )
    collect.quarantine_rejected_payloads(
        create_scratch_warehouse(spark, snapshot), kind, parsed_df
    )
    return payloads.records_of(parsed_df)


def _run_collect(spark: SparkSession, snapshot: str, kind: RecordType) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, snapshot, kind.documents)
    return collect.collect(warehouse, kind, read_table(spark, snapshot, kind.payloads))


def _run_load(
    spark: SparkSession,
    snapshot: str,
    kind: RecordType,
    run_time: datetime,
    field_names: Sequence[str],
) -> DataFrame:
    documents_df = read_table(spark, snapshot, kind.documents)
    target = create_scratch_warehouse(spark, snapshot, kind.raw).table(kind.raw)
    fields = F.from_json(
        "data", StructType([documents_df.schema[name] for name in field_names])
    )
    return (
        load.load_documents(documents_df, target, run_time)
        .withColumn("fields", fields)
        .select(*schemas.ENVELOPES.names, "fields.*")
    )


def _run_staging(
    spark: SparkSession, snapshot: str, kind: RecordType, run_time: datetime
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, snapshot, kind.raw, kind.name)
    stage(warehouse, kind, run_time)
    return warehouse.read(kind.name)
