"""Streams that incrementally update the aggregates and marts.

Counts and sums require exactly-once processing. Each batch is merged into a state table with one
row per key and committed together with its offset. Output rows are then derived from that state,
a step that is safe to retry.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwire import schemas
from tickwire.ingest.kinds import ARTICLES
from tickwire.ingest.staging import get_accepted_rows, get_rejected_envelopes, unpack
from tickwire.market.bars import (
    BAR_INPUT_COLUMNS,
    BAR_KEY,
    finalize_bars,
    merge_partial_bars,
    partial_bars,
)
from tickwire.market.trends import market_overview, get_latest_bars
from tickwire.news.enrichment import enrich_news
from tickwire.news.impact import news_impact
from tickwire.news.sentiment import (
    merge_sentiment_counts,
    with_sentiment_scores,
    aggregate_sentiment_counts,
)
from tickwire.operators.frames import ensure_min_partitions
from tickwire.operators.keys import KeySet
from tickwire.session import run_concurrently
from tickwire.sources.scratch import cached, checkpoint_dataframe
from tickwire.sources.table import ReaderOffset, Table
from tickwire.sources.warehouse import with_processed_time
from tickwire.streaming.runner import StreamRunner

BATCHES_PER_COMPACTION = 50


def start_enriching_news(runner: StreamRunner, landing: str) -> StreamingQuery:
    """Unpack and enrich incoming article envelopes, then append them to ``enriched_news``."""
    target = runner.warehouse.table("enriched_news")
    quarantine = runner.warehouse.quarantine(ARTICLES.raw)

    def process_batch(envelopes: DataFrame, offset: ReaderOffset) -> None:
        with cached(
            unpack(
                ensure_min_partitions(envelopes), schemas.ARTICLES, datetime.now(UTC)
            )
        ) as unpacked:
            rejected = get_rejected_envelopes(unpacked, ARTICLES.raw)
            news = _with_current_processed_time(
                enrich_news(get_accepted_rows(unpacked))
            )
            run_concurrently(
                target.spark,
                lambda: _append_idempotently(quarantine, rejected, offset),
                lambda: _append_idempotently(target, news, offset),
            )

    return runner.start(
        "enriched_news", runner.read(ARTICLES.raw, landing), process_batch
    )


def start_daily_bars(runner: StreamRunner, landing: str) -> StreamingQuery:
    """Upsert the daily bar for each symbol and date with new candles, however late they arrive."""
    target = runner.warehouse.table("daily_bars")
    bar_state = runner.state("daily_bars", "partial_bars", schemas.PARTIAL_BARS)

    def process_batch(candles: DataFrame, offset: ReaderOffset) -> None:
        updated_bars = _merge_idempotently(
            bar_state, partial_bars(candles), BAR_KEY, merge_partial_bars, offset
        )
        target.delete_insert(
            _with_current_processed_time(finalize_bars(updated_bars)), BAR_KEY
        )

    return runner.start(
        "daily_bars", _read_candle_stream(runner, landing), process_batch
    )


def start_market_overview(runner: StreamRunner, landing: str) -> StreamingQuery:
    """Update the ``market_overview`` mart from incoming candles.

    The state holds the latest 30 bars per symbol. Older bars can never re-enter that window, so
    they are safe to evict. Each batch updates only the symbols it contains.
    """
    mart = runner.warehouse.table("market_overview")
    bar_state = runner.state("market_overview", "newest_bars", schemas.PARTIAL_BARS)

    def merge_latest_bars(partials: DataFrame) -> DataFrame:
        return get_latest_bars(merge_partial_bars(partials))

    def process_batch(candles: DataFrame, offset: ReaderOffset) -> None:
        updated_bars = _merge_idempotently(
            bar_state, partial_bars(candles), ["symbol"], merge_latest_bars, offset
        )
        mart.delete_insert(
            _with_current_processed_time(market_overview(finalize_bars(updated_bars))),
            ["symbol"],
        )

    return runner.start(
        "market_overview", _read_candle_stream(runner, landing), process_batch
    )


def start_news_impact(
    runner: StreamRunner, candle_landing: str, article_landing: str
) -> StreamingQuery:
    """Update the ``news_impact`` mart from candles and articles, which may arrive in either order.

    One query reads both directories, so the mart has a single writer. Each batch replaces all rows
    for the affected dates, which also removes a date's news-only row once that date has a bar.
    """
    mart = runner.warehouse.table("news_impact")
    bar_state = runner.state("news_impact", "partial_bars", schemas.PARTIAL_BARS)
    sentiment_state = runner.state(
        "news_impact", "sentiment_counts", schemas.SENTIMENT_COUNTS
    )
    news = enrich_news(runner.read("articles", article_landing))
    # After the union, articles have a null symbol and candles have a null publication date, so
    # each aggregation ignores rows from the other source.
    combined_stream = _read_candle_stream(runner, candle_landing).unionByName(
        news.select("pub_date_only", "sentiment"), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, offset: ReaderOffset) -> None:
        batch_counts = aggregate_sentiment_counts(batch)
        updated_bars, updated_counts = run_concurrently(
            mart.spark,
            lambda: _merge_idempotently(
                bar_state, partial_bars(batch), BAR_KEY, merge_partial_bars, offset
            ),
            lambda: _merge_idempotently(
                sentiment_state,
                batch_counts,
                ["news_date"],
                merge_sentiment_counts,
                offset,
            ),
        )
        affected_dates = updated_bars.select("trade_date").union(
            updated_counts.select("news_date")
        )
        # Distinct dates are few enough to collect, and literal filters prune the state table scans.
        days = affected_dates.agg(
            F.collect_set(F.col("trade_date").cast("string"))
        ).first()[0]
        daily_counts = merge_sentiment_counts(
            sentiment_state.read().filter(_build_date_filter("news_date", days))
        )
        daily_partials = merge_partial_bars(
            bar_state.read().filter(_build_date_filter("trade_date", days))
        )
        updated_impact = news_impact(
            with_sentiment_scores(daily_counts), finalize_bars(daily_partials)
        )
        mart.delete_insert(
            _with_current_processed_time(updated_impact), ["analysis_date"]
        )

    return runner.start("news_impact", combined_stream, process_batch)


def _read_candle_stream(runner: StreamRunner, landing: str) -> DataFrame:
    return runner.read("candles", landing).select(*BAR_INPUT_COLUMNS)


def _append_idempotently(
    table: Table, rows: DataFrame, offset: ReaderOffset
) -> DataFrame:
    """Append a batch unless its offset is already committed, and return its rows either way."""
    return rows if table.has_reached(offset) else table.append(rows, offset)


def _merge_idempotently(
    state: Table,
    updates: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    offset: ReaderOffset,
) -> DataFrame:
    """Merge a batch into the state unless already committed; return the state rows for its keys."""
    if (offset.position + 1) % BATCHES_PER_COMPACTION == 0:
        state.compact()
    batch_keys = KeySet(checkpoint_dataframe(updates), key)
    existing = batch_keys.find_in(state.read())
    if state.has_reached(offset):
        return existing
    return state.delete_insert(
        merge_fn(existing.unionByName(batch_keys.batch)), key, offset
    )


def _build_date_filter(column: str, days: list[str]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"{column} IN ({date_literals})" if days else "false"


def _with_current_processed_time(rows: DataFrame) -> DataFrame:
    return with_processed_time(rows, datetime.now(UTC))
