"""Warehouse table definitions, organized by layer under a single root directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickwire import schemas
from tickwire.functions.times import literal
from tickwire.schemas import LONG, AUDIT_COLUMNS, columns, concat_schemas
from tickwire.sources.table import Table

# Lineage columns: collected documents reference their source payload, and loaded envelopes
# reference their source document. Both are null for rows from other sources.
_PAYLOAD_LINEAGE = columns(payload_id=LONG)
_DOCUMENT_LINEAGE = columns(seq_no=LONG)

LAYERS = {
    "docs": {
        "candle_docs": concat_schemas(schemas.CANDLE_DOCS, _PAYLOAD_LINEAGE),
        "article_docs": concat_schemas(schemas.ARTICLE_DOCS, _PAYLOAD_LINEAGE),
    },
    "raw": {
        "raw_candles": concat_schemas(schemas.ENVELOPES, _DOCUMENT_LINEAGE),
        "raw_articles": concat_schemas(schemas.ENVELOPES, _DOCUMENT_LINEAGE),
    },
    "stg": {"candles": schemas.CANDLES, "articles": schemas.ARTICLES},
    "ods": {
        "daily_bars": concat_schemas(schemas.DAILY_BARS, AUDIT_COLUMNS),
        "enriched_news": concat_schemas(schemas.ENRICHED_NEWS, AUDIT_COLUMNS),
    },
    "dm": {
        "market_overview": concat_schemas(schemas.MARKET_OVERVIEW, AUDIT_COLUMNS),
        "news_impact": concat_schemas(schemas.NEWS_IMPACT, AUDIT_COLUMNS),
    },
    "live": {"live_bars": concat_schemas(schemas.DAILY_BARS, AUDIT_COLUMNS)},
    "quarantine": {
        "rejected_candle_payloads": concat_schemas(
            schemas.CANDLE_PAYLOADS, schemas.PAYLOAD_STATUS
        ),
        "rejected_feed_payloads": concat_schemas(
            schemas.FEED_PAYLOADS, schemas.PAYLOAD_STATUS
        ),
        "rejected_candle_docs": schemas.REJECTED_DOCUMENTS,
        "rejected_article_docs": schemas.REJECTED_DOCUMENTS,
        "rejected_raw_candles": schemas.REJECTED_ENVELOPES,
        "rejected_raw_articles": schemas.REJECTED_ENVELOPES,
        "rejected_candles": concat_schemas(schemas.CANDLES, schemas.FAILED_CHECKS),
        "rejected_articles": concat_schemas(schemas.ARTICLES, schemas.FAILED_CHECKS),
    },
    "monitoring": {
        "candle_payloads_log": schemas.INGEST_LOG,
        "feed_payloads_log": schemas.INGEST_LOG,
        "candle_payloads_handled": schemas.PAYLOAD_IDS,
        "feed_payloads_handled": schemas.PAYLOAD_IDS,
        "check_results": schemas.CHECK_RESULTS,
        "metric_history": schemas.METRIC_HISTORY,
        "alerts": schemas.ALERTS,
        "quality_report": schemas.QUALITY_REPORT,
    },
    "models": {"return_coefficients": schemas.RETURN_COEFFICIENTS},
}
LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}

# Timestamp columns that downstream jobs use for incremental reads of ever-growing tables.
DATE_COLUMNS_BY_TABLE = {
    "candle_docs": ("open_time",),
    "raw_candles": ("process_at",),
    "raw_articles": ("process_at",),
    "candles": ("process_at", "open_time"),
    "articles": ("process_at",),
    "enriched_news": ("process_at",),
    "check_results": ("detected_at",),
}

# Additional columns whose maximum is the high-water mark that a job resumes from.
HIGH_WATER_COLUMNS_BY_TABLE = {
    "candle_docs": ("seq_no",),
    "article_docs": ("seq_no",),
    "daily_bars": ("trade_date", "processed_dttm"),
}

# Layers queried by analysts and covered by data quality checks, in pipeline order.
DATA_LAYERS = ("raw", "stg", "ods", "dm")
DATA_TABLES = tuple(name for layer in DATA_LAYERS for name in LAYERS[layer])


class Warehouse:
    """Catalog of the tables under ``root``, each stored at ``root/layer/name``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        layer = LAYER_BY_TABLE[name]
        location = f"{self.root}/{layer}/{name}"
        date_columns = DATE_COLUMNS_BY_TABLE.get(name, ())
        high_water_columns = HIGH_WATER_COLUMNS_BY_TABLE.get(name, ())
        return Table(
            self.spark, location, LAYERS[layer][name], date_columns, high_water_columns
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from the named table."""
        return self.table(f"rejected_{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        return self.table(name).read()


def with_processed_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ``processed_dttm`` audit column, set to ``run_time``."""
    return df.withColumn("processed_dttm", literal(run_time))
