"""Correlation and regression analysis of market and news features."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.labels import correlation_strength
from tickwire.functions.statistics import correlation, has_multiple_values
from tickwire.market.trends import get_change_bps
from tickwire.operators.frames import from_values, union_all, where_present
from tickwire.schemas import TEXT, columns

FEATURES = (
    "current_price",
    "volatility_7d",
    "total_volume",
    "avg_sentiment_score",
    "total_news",
    "avg_price_change_pct",
)

# Sentiment-price pairs, which are reported regardless of correlation strength.
ALWAYS_REPORTED_PAIRS = (
    ("current_price", "avg_sentiment_score"),
    ("avg_sentiment_score", "avg_price_change_pct"),
)


def build_symbol_features(overview_df: DataFrame, impact_df: DataFrame) -> DataFrame:
    """Build six features per symbol: three from the market overview, three from the news mart."""
    news_features_df = impact_df.groupBy("symbol").agg(
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.sum("news_count").alias("total_news"),
        _mean_price_change().alias("avg_price_change_pct"),
    )
    market_features_df = overview_df.withColumnRenamed("volume_24h", "total_volume")
    return market_features_df.join(news_features_df, "symbol").select(
        "symbol", *FEATURES
    )


def compute_feature_correlations(features_df: DataFrame) -> DataFrame:
    """Compute the full correlation matrix in long format, using pairwise-complete observations.

    An all-null placeholder row ensures every cell appears for empty input without affecting results.
    """
    placeholder_df = from_values(
        features_df.sparkSession, [(None,)], columns(symbol=TEXT)
    )
    values = F.array(*(F.col(name).cast("double") for name in FEATURES))
    indices = F.sequence(F.lit(0), F.lit(len(FEATURES) - 1))
    x = F.get("values", F.least("a", "b"))
    y = F.get("values", F.greatest("a", "b"))
    r = correlation(x, y)
    feature_names = F.lit(list(FEATURES))
    return (
        union_all([features_df, placeholder_df])
        .select(values.alias("values"))
        .withColumn("a", F.explode(indices))
        .withColumn("b", F.explode(indices))
        .groupBy("a", "b")
        .agg(
            F.regr_count(y, x).alias("symbol_count"),
            F.when(F.col("a") == F.col("b"), F.signum(r)).otherwise(r).alias("r"),
        )
        .withColumns(
            {
                "feature_a": F.get(feature_names, "a"),
                "feature_b": F.get(feature_names, "b"),
            }
        )
        .select("feature_a", "feature_b", "symbol_count", "r")
    )


def filter_notable_correlations(matrix_df: DataFrame) -> DataFrame:
    """Return each strongly or moderately correlated pair once, plus the sentiment-price pairs."""
    pair = F.concat_ws(" ", "feature_a", "feature_b")
    is_notable = F.col("strength").isin("strong", "moderate")
    return (
        matrix_df.filter(pair.isin(*map(" ".join, combinations(FEATURES, 2))))
        .select(
            "feature_a",
            "feature_b",
            "r",
            correlation_strength(F.col("r")).alias("strength"),
        )
        .filter(is_notable | pair.isin(*map(" ".join, ALWAYS_REPORTED_PAIRS)))
    )


def fit_sentiment_return_regression(impact_df: DataFrame) -> DataFrame:
    """Return daily mean sentiment and price change, with a least-squares fit across all days."""
    daily_df = impact_df.groupBy("analysis_date").agg(
        F.avg("sentiment_score").alias("mean_score"),
        _mean_price_change().alias("mean_change_pct"),
    )
    score = F.col("mean_score")
    change = F.col("mean_change_pct")
    coefficients = F.struct(
        F.regr_slope(change, score).alias("slope"),
        F.regr_intercept(change, score).alias("intercept"),
    )
    fit_df = where_present(daily_df, "mean_change_pct").agg(
        F.when(has_multiple_values(score), coefficients)
    )
    return (
        daily_df.withColumn("line", fit_df.scalar())
        .select(*daily_df.columns, "line.*")
        .withColumn("fitted_change_pct", F.col("intercept") + F.col("slope") * score)
    )


def _mean_price_change() -> Column:
    return F.avg(get_change_bps()) / 100
