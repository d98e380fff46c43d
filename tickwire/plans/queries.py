"""Cross-layer jobs that run against a scratch copy of a snapshot."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.ingest.kinds import ARTICLES, RECORD_TYPES, RecordType
from tickwire.operators.frames import from_values
from tickwire.operators.keys import KeySet
from tickwire.plans.audit import run_audits
from tickwire.plans.cycle import run_cycle, run_news_pipeline
from tickwire.plans.derived import build_models
from tickwire.plans.load import load_from_store
from tickwire.plans.models import rebuild_tables, update_daily_bars
from tickwire.plans.refresh import REFRESHED_LAYERS, RefreshOptions, refresh
from tickwire.plans.stage import stage
from tickwire.schemas import LONG, TEXT, columns
from tickwire.session import map_concurrently
from tickwire.sources.catalog import run_sql
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.snapshot import (
    EARLIER_RUN_TIME,
    SNAPSHOT_TIME,
    get_feed_landing_paths,
    get_table_path,
    create_scratch_warehouse,
)
from tickwire.sources.warehouse import LAYERS, Warehouse

# Candle, bar and positive-correlation day counts supporting each symbol's trend indicator.
TREND_EVIDENCE_SQL = """
    SELECT symbol, trend_indicator, candle_count, bar_count, agreeing_days
    FROM dm.market_overview
    JOIN (SELECT symbol, count(*) AS candle_count FROM stg.candles GROUP BY symbol) USING (symbol)
    JOIN (SELECT symbol, count(*) AS bar_count FROM ods.daily_bars GROUP BY symbol) USING (symbol)
    JOIN (
        SELECT
            symbol,
            count_if(sentiment_price_correlation = 'positive_correlation') AS agreeing_days
        FROM dm.news_impact
        GROUP BY symbol
    ) USING (symbol)
"""

_RAW_AND_STAGING_TABLES = (*LAYERS["raw"], *LAYERS["stg"])
_TABLE_STATUS_SCHEMA = columns(
    table_name=TEXT, layer=TEXT, status=TEXT, row_count=LONG, failed_checks=LONG
)
_AUDIT_SCHEMA = columns(phase=TEXT, kind=TEXT, audit=TEXT, findings=LONG, status=TEXT)


def refresh_gated(
    spark: SparkSession,
    snapshot: str,
    run_time: datetime = SNAPSHOT_TIME,
    layers: Sequence[str] = REFRESHED_LAYERS,
) -> DataFrame:
    """Refresh the layers in order, stopping if a check fails, and return each table's status."""
    warehouse = create_scratch_warehouse(spark, snapshot, *_RAW_AND_STAGING_TABLES)
    return from_values(
        spark,
        refresh(warehouse, run_time, RefreshOptions(layers)),
        _TABLE_STATUS_SCHEMA,
    )


def feeds_to_enriched_news(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the news pipeline on all feeds and return the enriched rows for new articles."""
    warehouse = create_scratch_warehouse(
        spark, snapshot, ARTICLES.documents, ARTICLES.raw, ARTICLES.name
    )
    inserted = run_news_pipeline(warehouse, get_feed_landing_paths(snapshot), run_time)
    new_ids = KeySet(inserted.select(F.col("doc_id").alias("news_id")), ["news_id"])
    return new_ids.find_in(warehouse.read("enriched_news").drop("processed_dttm"))


def audit_warehouse(
    spark: SparkSession,
    snapshot: str,
    earlier_run: datetime = EARLIER_RUN_TIME,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build the bars as of an earlier run, then audit before and after loading and staging."""
    warehouse = create_scratch_warehouse(
        spark, snapshot, *LAYERS["docs"], *_RAW_AND_STAGING_TABLES
    )
    update_daily_bars(warehouse, earlier_run, loaded_before=earlier_run)

    def run_audit_phase(phase: str) -> list[tuple]:
        results = run_audits(warehouse, run_time, f"{warehouse.root}/audits/{phase}")
        return [(phase, *result) for result in results]

    def load_and_stage(kind: RecordType) -> None:
        load_from_store(warehouse, kind, run_time)
        stage(warehouse, kind, run_time)

    before_results = run_audit_phase("before")
    map_concurrently(spark, load_and_stage, RECORD_TYPES)
    return from_values(spark, before_results + run_audit_phase("after"), _AUDIT_SCHEMA)


def query_layers(
    spark: SparkSession, snapshot: str, statement: str = TREND_EVIDENCE_SQL
) -> DataFrame:
    """Run a SQL statement against the ``raw``, ``stg``, ``ods`` and ``dm`` layers."""
    warehouse = create_scratch_warehouse(spark, snapshot, *_RAW_AND_STAGING_TABLES)
    rebuild_tables(warehouse, build_models(spark, snapshot), SNAPSHOT_TIME)
    return run_sql(warehouse, statement)
