"""Derive the layers downstream of staging from a snapshot, without writing to a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwire.market.bars import daily_bars
from tickwire.market.trends import market_overview
from tickwire.news.enrichment import enrich_news
from tickwire.news.impact import news_impact
from tickwire.news.sentiment import build_daily_sentiment
from tickwire.session import run_concurrently
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.snapshot import read_table
from tickwire.sources.warehouse import DATA_LAYERS, LAYERS

_IMPACT_INPUT_COLUMNS = ("symbol", "trade_date", "price_change_pct", "daily_volume")


def bars_of(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the daily bars without materializing them, for queries that read them only once."""
    return daily_bars(read_table(spark, snapshot, "candles"))


def news_of(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the enriched news lazily, so column pruning skips any columns a query does not use."""
    return enrich_news(read_table(spark, snapshot, "articles"))


def build_impact_mart(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the news impact mart from checkpoints, so candles and articles are scanned once."""
    return news_impact(
        *_checkpoint_daily_aggregates(spark, snapshot, _IMPACT_INPUT_COLUMNS)
    )


def build_models(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """Return the aggregates and marts keyed by table name, aggregating the candles only once."""
    sentiment, bars = _checkpoint_daily_aggregates(spark, snapshot)
    return {
        "daily_bars": bars,
        "enriched_news": news_of(spark, snapshot),
        "market_overview": market_overview(bars),
        "news_impact": news_impact(sentiment, bars),
    }


def build_layers(
    spark: SparkSession, snapshot: str, layers: Sequence[str] = DATA_LAYERS
) -> dict[str, DataFrame]:
    """Return the raw and staging tables by name, plus derived tables if ``layers`` needs them."""
    base_tables = {
        name: read_table(spark, snapshot, name)
        for name in (*LAYERS["raw"], *LAYERS["stg"])
    }
    return (
        base_tables
        if set(layers) <= {"raw", "stg"}
        else base_tables | build_models(spark, snapshot)
    )


def _checkpoint_daily_aggregates(
    spark: SparkSession, snapshot: str, bar_columns: Sequence[str] = ("*",)
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: checkpoint_dataframe(build_daily_sentiment(news_of(spark, snapshot))),
        lambda: checkpoint_dataframe(bars_of(spark, snapshot).select(*bar_columns)),
    )
