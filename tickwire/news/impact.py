"""Join news sentiment with price data.

``sentiment`` parameters take the output of ``build_daily_sentiment``. With one narrow row per
day, it is small enough to broadcast, which avoids shuffling the bars by date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.labels import sign_agreement
from tickwire.functions.numbers import percent
from tickwire.functions.statistics import correlation
from tickwire.functions.times import add_days
from tickwire.news.sentiment import filter_dated_news, compute_net_sentiment
from tickwire.operators.frames import union_all, where_present
from tickwire.operators.keys import KeySet, first_per_key
from tickwire.operators.timeseries import asof_join_within_day
from tickwire.sources.scratch import checkpoint_dataframe

_NEWS_METRIC_COLUMNS = (
    "news_count",
    "positive_news",
    "negative_news",
    "sentiment_score",
    "positive_ratio",
)
_NUM_SALT_BUCKETS = 128


def news_impact(sentiment: DataFrame, bars: DataFrame) -> DataFrame:
    """Join market-wide daily sentiment to each symbol's return and label whether their signs agree.

    Bars on days without news get zero-filled news metrics. A day with news but no bars produces
    one row with a null symbol.
    """
    daily_sentiment = sentiment.withColumnRenamed("news_date", "analysis_date")
    daily_returns = bars.select(
        F.col("trade_date").alias("analysis_date"),
        "symbol",
        "price_change_pct",
        "daily_volume",
    )
    trading_days = F.broadcast(daily_returns.select("analysis_date").distinct())
    returns_with_sentiment = daily_returns.join(
        F.broadcast(daily_sentiment), "analysis_date", "left"
    ).fillna(0, _NEWS_METRIC_COLUMNS)
    news_only_days = daily_sentiment.join(trading_days, "analysis_date", "left_anti")
    return (
        union_all([returns_with_sentiment, news_only_days])
        .withColumn("sentiment_price_correlation", _compare_sentiment_to_price())
        .select(*schemas.NEWS_IMPACT.names)
    )


def sentiment_lead_lag(
    sentiment: DataFrame, bars: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Correlate each symbol's returns with sentiment at each lag. At positive lags, sentiment leads."""
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    score = F.col("sentiment_score")
    change = F.col("change")
    return (
        bars.withColumn("change", F.col("price_change_pct").cast("double"))
        .withColumn("lag_days", lags)
        .withColumn("news_date", F.date_sub("trade_date", "lag_days"))
        .join(F.broadcast(sentiment), "news_date", "left")
        .groupBy("symbol", "lag_days")
        .agg(
            F.regr_count(change, score).alias("pair_count"),
            correlation(score, change).alias("r"),
        )
    )


def extract_symbol_mentions(news: DataFrame) -> DataFrame:
    """Explode dated articles to one row per distinct category, normalized as a ``symbol``."""
    tags = F.array_distinct(F.transform("categories", lambda tag: F.upper(F.trim(tag))))
    return where_present(
        filter_dated_news(news).withColumn("symbol", F.explode(tags)), "symbol"
    )


def aggregate_sentiment_by_tag(news: DataFrame) -> DataFrame:
    """Compute the article count and net sentiment per tag and ``trade_date``."""
    return (
        extract_symbol_mentions(news)
        .groupBy("symbol", F.col("news_date").alias("trade_date"))
        .agg(
            F.count("*").alias("news_count"),
            compute_net_sentiment().alias("sentiment_score"),
        )
    )


def tagged_news_impact(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Join bars to the sentiment of same-day articles tagged with their symbol."""
    daily_returns = bars.select("symbol", "trade_date", "price_change_pct")
    return (
        aggregate_sentiment_by_tag(news)
        .join(daily_returns, ["symbol", "trade_date"])
        .withColumn("sentiment_price_correlation", _compare_sentiment_to_price())
    )


def compute_article_price_reaction(news: DataFrame, candles: DataFrame) -> DataFrame:
    """Compare each tagged symbol's price at an article's publication time and one day later.

    Prices come from an as-of join to the latest close in the preceding 24 hours. Lookups are
    deduplicated by symbol, publication time and salt, which spreads skewed keys across tasks.
    """
    close_prices = where_present(candles, "symbol", "close_time", "close_price").select(
        "symbol", F.col("close_time").alias("moment"), "candle_id", "close_price"
    )
    symbols = KeySet(
        checkpoint_dataframe(close_prices.select("symbol").distinct()), ["symbol"]
    )
    mentions = checkpoint_dataframe(
        symbols.find_in(extract_symbol_mentions(news))
        .select("news_id", "pub_date", "sentiment", "symbol")
        .distinct()
        .withColumn("salt", F.pmod(F.hash("news_id"), F.lit(_NUM_SALT_BUCKETS)))
    )
    join_keys = ["symbol", "pub_date", "salt"]
    lookup_times = (
        mentions.select(*join_keys)
        .distinct()
        .withColumn("days_later", F.explode(F.lit([0, 1])))
        .withColumn("moment", add_days(F.col("pub_date"), F.col("days_later")))
    )
    deduplicated_prices = first_per_key(
        close_prices, ["symbol", "moment"], ["candle_id"]
    )

    def price_at(day_offset: int) -> Column:
        return F.max(F.when(F.col("days_later") == day_offset, F.col("close_price")))

    reactions = (
        asof_join_within_day(
            lookup_times, deduplicated_prices, ["symbol"], "moment", "close_price"
        )
        .groupBy(*join_keys)
        .agg(
            price_at(0).alias("price_before"),
            price_at(1).alias("price_after"),
            percent(price_at(1) - price_at(0), price_at(0)).alias("change_pct"),
        )
    )
    return mentions.join(reactions, join_keys).select(
        "news_id",
        "pub_date",
        "sentiment",
        "symbol",
        "price_before",
        "price_after",
        "change_pct",
    )


def _compare_sentiment_to_price() -> Column:
    return sign_agreement(F.col("sentiment_score"), F.col("price_change_pct"))
