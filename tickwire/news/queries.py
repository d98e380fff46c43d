"""News analytics queries over a snapshot's articles and prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickwire.news import headlines, impact, sentiment
from tickwire.plans.derived import bars_of, build_impact_mart, news_of
from tickwire.plans.models import rebuild_table, update_enriched_news
from tickwire.sources.snapshot import (
    EARLIER_RUN_TIME,
    SNAPSHOT_TIME,
    read_table,
    create_scratch_warehouse,
)


def enriched_news(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return all articles enriched with date parts, text lengths and keyword sentiment."""
    news_df = news_of(spark, snapshot)
    return rebuild_table(
        create_scratch_warehouse(spark, snapshot), "enriched_news", news_df, run_time
    )


def enriched_news_incremental(
    spark: SparkSession,
    snapshot: str,
    earlier_run_time: datetime = EARLIER_RUN_TIME,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the enriched news after an initial load and one incremental load.

    Each row carries the timestamp of the run that wrote it.
    """
    warehouse = create_scratch_warehouse(spark, snapshot, "articles")
    update_enriched_news(warehouse, earlier_run_time, loaded_before=earlier_run_time)
    update_enriched_news(warehouse, run_time)
    return warehouse.read("enriched_news")


def news_impact(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return daily market-wide sentiment joined to each symbol's price change."""
    mart_df = build_impact_mart(spark, snapshot)
    return rebuild_table(
        create_scratch_warehouse(spark, snapshot), "news_impact", mart_df, run_time
    )


def daily_sentiment(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily article counts by sentiment, with the net score and positive ratio."""
    return sentiment.build_daily_sentiment(news_of(spark, snapshot))


def sentiment_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the article count and mean title length per day and sentiment."""
    return sentiment.aggregate_by_day_and_sentiment(news_of(spark, snapshot))


def recent_sentiment_matrix(
    spark: SparkSession, snapshot: str, days: int = 10
) -> DataFrame:
    """Return article counts pivoted by sentiment for the most recent days with news."""
    return sentiment.build_recent_sentiment_matrix(news_of(spark, snapshot), days)


def title_length_box(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return box plot statistics of title length for each sentiment."""
    return sentiment.compute_title_length_boxplot(news_of(spark, snapshot))


def news_per_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the article count per day, along with the daily mean."""
    return sentiment.count_news_per_day(news_of(spark, snapshot))


def category_sentiment(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the article count, distinct source count and sentiment per category."""
    return sentiment.aggregate_sentiment_by_category(news_of(spark, snapshot))


def publication_rhythm(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the article count and net sentiment per source, weekday and hour."""
    return sentiment.aggregate_publication_times(news_of(spark, snapshot))


def latest_news(spark: SparkSession, snapshot: str, count: int = 1000) -> DataFrame:
    """Return the most recent articles with their sentiment and text metrics."""
    return headlines.get_latest_news(news_of(spark, snapshot), count)


def sentiment_examples(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a few recent headlines per sentiment for spot-checking the keyword rule."""
    return headlines.get_sentiment_examples(news_of(spark, snapshot))


def sentiment_lead_lag(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the lead-lag relationship between daily sentiment and each symbol's price change."""
    return impact.sentiment_lead_lag(
        daily_sentiment(spark, snapshot), bars_of(spark, snapshot)
    )


def tagged_news_impact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each symbol's daily price change with the sentiment of articles tagged with it."""
    return impact.tagged_news_impact(news_of(spark, snapshot), bars_of(spark, snapshot))


def article_price_reaction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a symbol's price change over the day following each article about it."""
    candles_df = read_table(spark, snapshot, "candles")
    return impact.compute_article_price_reaction(news_of(spark, snapshot), candles_df)
