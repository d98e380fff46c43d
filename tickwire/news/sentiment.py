"""Aggregate enriched news by day, sentiment, category and source. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.labels import SENTIMENTS
from tickwire.functions.numbers import percent, rounded_percent
from tickwire.functions.text import distinct_terms
from tickwire.operators.boxplot import compute_boxplot_stats
from tickwire.operators.frames import where_present
from tickwire.operators.ranking import top_n_rows


def count_with_sentiment(sentiment: str) -> Column:
    """Count the articles in a group that have the given sentiment."""
    return F.count_if(F.col("sentiment") == sentiment)


def compute_net_sentiment() -> Column:
    """Return a group's positive article count minus its negative article count."""
    return count_with_sentiment("positive") - count_with_sentiment("negative")


def filter_dated_news(news_df: DataFrame) -> DataFrame:
    """Keep articles with a non-null publication date and add that date as ``news_date``."""
    return where_present(news_df, "pub_date_only").withColumn(
        "news_date", F.col("pub_date_only")
    )


def aggregate_sentiment_counts(news_df: DataFrame) -> DataFrame:
    """Return the total, positive and negative article counts per day."""
    return filter_dated_news(news_df).groupBy("news_date").agg(*_build_count_columns())


def merge_sentiment_counts(counts: DataFrame) -> DataFrame:
    """Sum the partial counts from multiple batches into one row per day."""
    date_col, *count_cols = schemas.SENTIMENT_COUNTS.names
    return counts.groupBy(date_col).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def with_sentiment_scores(counts: DataFrame) -> DataFrame:
    """Add the neutral count, net score and positive ratio to the daily counts."""
    total = F.col("news_count")
    positive = F.col("positive_news")
    negative = F.col("negative_news")
    positive_pct = rounded_percent(
        positive.cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return counts.withColumns(
        {
            "neutral_news": total - positive - negative,
            "sentiment_score": positive - negative,
            "positive_ratio": positive_pct.cast(schemas.SHARE),
        }
    )


def build_daily_sentiment(news_df: DataFrame) -> DataFrame:
    """Return the sentiment counts, net score and positive ratio for each day with news."""
    return with_sentiment_scores(aggregate_sentiment_counts(news_df))


def aggregate_by_day_and_sentiment(news_df: DataFrame) -> DataFrame:
    """Return the article count and mean title length per day and sentiment."""
    return (
        filter_dated_news(news_df)
        .groupBy("news_date", "sentiment")
        .agg(
            F.count("*").alias("news_count"),
            F.avg("title_length").alias("avg_title_length"),
        )
    )


def build_sentiment_matrix(news_df: DataFrame) -> DataFrame:
    """Pivot article counts into one row per day with news and one column per sentiment."""
    return (
        filter_dated_news(news_df)
        .groupBy("news_date")
        .agg(*(count_with_sentiment(s).alias(s) for s in SENTIMENTS))
    )


def build_recent_sentiment_matrix(news_df: DataFrame, days: int = 10) -> DataFrame:
    """Return the sentiment matrix for the latest days with news, indexed from 0, oldest first."""
    recent_df = build_sentiment_matrix(news_df).orderBy(F.desc("news_date")).limit(days)
    return top_n_rows(recent_df, [F.asc("news_date")], days, "place").select(
        "news_date", (F.col("place") - 1).alias("position"), *SENTIMENTS
    )


def count_news_per_day(news_df: DataFrame) -> DataFrame:
    """Return the article count for each day with news, along with the mean over those days."""
    daily_df = (
        filter_dated_news(news_df)
        .groupBy("news_date")
        .agg(F.count("*").alias("news_count"))
    )
    return daily_df.withColumn(
        "mean_per_day", daily_df.agg(F.avg("news_count")).scalar()
    )


def compute_title_length_boxplot(news_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of title length for each sentiment."""
    return compute_boxplot_stats(news_df, "title_length", "sentiment")


def aggregate_sentiment_by_category(news_df: DataFrame) -> DataFrame:
    """Return article counts, net sentiment and distinct source count per lowercased category."""
    category = F.explode(distinct_terms(F.col("categories"), F.lower))
    return (
        news_df.withColumn("category", category)
        .groupBy("category")
        .agg(
            *_build_count_columns(),
            compute_net_sentiment().alias("sentiment_score"),
            F.count_distinct("source").alias("source_count"),
            F.max("pub_date").alias("last_pub_date"),
        )
    )


def aggregate_publication_times(news_df: DataFrame) -> DataFrame:
    """Return article count, net sentiment and share of source total by source, weekday and hour."""
    source_total = F.sum("news_count").over(Window.partitionBy("source"))
    return (
        filter_dated_news(news_df)
        .groupBy("source", "pub_day_of_week", "pub_hour")
        .agg(
            F.count("*").alias("news_count"),
            compute_net_sentiment().alias("sentiment_score"),
        )
        .withColumn("share_pct", percent(F.col("news_count"), source_total))
    )


def _build_count_columns() -> list[Column]:
    return [
        F.count("*").alias("news_count"),
        count_with_sentiment("positive").alias("positive_news"),
        count_with_sentiment("negative").alias("negative_news"),
    ]
