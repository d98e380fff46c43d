"""Full and incremental builds of the aggregate layer and the marts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.times import literal
from tickwire.market.bars import (
    BAR_KEY,
    filter_complete_candles,
    daily_bars,
    get_lookback_start,
)
from tickwire.market.trends import market_overview
from tickwire.news.enrichment import enrich_news
from tickwire.news.impact import news_impact
from tickwire.news.sentiment import build_daily_sentiment
from tickwire.operators.keys import KeySet
from tickwire.plans.screening import usable_rows
from tickwire.session import map_concurrently
from tickwire.sources.scratch import cached
from tickwire.sources.warehouse import Warehouse, with_processed_time


def rebuild_table(
    warehouse: Warehouse, name: str, df: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite a table, adding ``processed_dttm``; return the written rows without that column."""
    return (
        warehouse.table(name)
        .replace(with_processed_time(df, run_time))
        .drop("processed_dttm")
    )


def rebuild_aggregates(
    warehouse: Warehouse, candles: DataFrame, articles: DataFrame, run_time: datetime
) -> None:
    """Rebuild the daily bars and enriched news from the given staged rows."""
    tables = {"daily_bars": daily_bars(candles), "enriched_news": enrich_news(articles)}
    rebuild_tables(warehouse, tables, run_time)


def rebuild_marts(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild both marts from the stored aggregates."""
    bars = warehouse.read("daily_bars")
    news = warehouse.read("enriched_news")
    tables = {
        "market_overview": market_overview(bars),
        "news_impact": news_impact(build_daily_sentiment(news), bars),
    }
    rebuild_tables(warehouse, tables, run_time)


def rebuild_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], run_time: datetime
) -> None:
    """Overwrite multiple tables concurrently."""
    map_concurrently(
        warehouse.spark,
        lambda name: rebuild_table(warehouse, name, tables[name], run_time),
        tables,
    )


def update_daily_bars(
    warehouse: Warehouse, run_time: datetime, loaded_before: datetime | None = None
) -> None:
    """Recompute the bars from the start of the lookback window and upsert them by symbol and date.

    Older bars are left unchanged even if late candles have arrived. ``loaded_before`` excludes
    candles loaded at or after that time, to replay a historical run.
    """
    target = warehouse.table("daily_bars")
    start = get_lookback_start(target.highest("trade_date"))
    bars = daily_bars(
        filter_loaded_before(
            _read_candles_since(warehouse, "open_time", start), loaded_before
        )
    )
    target.delete_insert(with_processed_time(bars, run_time), BAR_KEY)


def repair_daily_bars(
    warehouse: Warehouse, loaded_since: datetime, run_time: datetime
) -> DataFrame:
    """Recompute and return all bars affected by candles loaded since ``loaded_since``.

    This backfills late-arriving candles outside the lookback window without rebuilding other bars.
    The marts are then rebuilt to stay consistent with the bars.
    """
    new_candles = filter_complete_candles(
        _read_candles_since(warehouse, "process_at", loaded_since)
    )
    with cached(new_candles.select(*BAR_KEY).distinct()) as stale_keys:
        keys = KeySet(stale_keys, BAR_KEY)
        _, min_date = keys.lowest
        candidates = _read_candles_since(
            warehouse, "open_time", get_lookback_start(min_date, days=0)
        )
        bars = with_processed_time(
            daily_bars(keys.find_in(filter_complete_candles(candidates))), run_time
        )
        repaired = warehouse.table("daily_bars").delete_insert(bars, BAR_KEY)
    rebuild_marts(warehouse, run_time)
    return repaired


def update_enriched_news(
    warehouse: Warehouse, run_time: datetime, loaded_before: datetime | None = None
) -> None:
    """Enrich newly loaded articles and upsert them, replacing all rows with the same ``news_id``."""
    target = warehouse.table("enriched_news")
    new_articles = usable_rows(
        warehouse, "articles", warehouse.table("articles").newer_than(target)
    )
    articles = filter_loaded_before(new_articles, loaded_before)
    target.delete_insert(
        with_processed_time(enrich_news(articles), run_time), ["news_id"]
    )


def filter_loaded_before(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows loaded before ``cutoff``, or all rows if it is None."""
    return df if cutoff is None else df.filter(F.col("process_at") < literal(cutoff))


def _read_candles_since(
    warehouse: Warehouse, column: str, start: datetime | None
) -> DataFrame:
    return usable_rows(
        warehouse, "candles", warehouse.table("candles").since(column, start)
    )
