"""Report queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.market.trends import market_overview
from tickwire.operators.frames import from_values, union_with_label
from tickwire.plans.analysis import write_analysis
from tickwire.plans.derived import (
    bars_of,
    build_impact_mart,
    build_layers,
    build_models,
    news_of,
)
from tickwire.reports import advice, features, summaries
from tickwire.schemas import LONG, TEXT, columns
from tickwire.sources.scratch import checkpoint_dataframe, new_scratch_path


def analysis_report(
    spark: SparkSession, snapshot: str, output: str | None = None
) -> DataFrame:
    """Write the source table for every chart and summary, and return each table's row count."""
    output = output or new_scratch_path(spark, "analysis")
    figures = write_analysis(build_layers(spark, snapshot), output)
    zero_counts_df = from_values(
        spark, ((name, 0) for name in figures), columns(figure=TEXT, rows=LONG)
    )
    unit_counts = {
        name: df.select(F.lit(1).alias("rows")) for name, df in figures.items()
    }
    unit_counts_df = union_with_label("figure", unit_counts)
    return (
        zero_counts_df.union(unit_counts_df)
        .groupBy("figure")
        .agg(F.sum("rows").alias("row_count"))
    )


def dashboard_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the key market, news and trading metrics in long format."""
    bars_df = checkpoint_dataframe(bars_of(spark, snapshot))
    return summaries.build_dashboard_summary(
        market_overview(bars_df), news_of(spark, snapshot), bars_df
    )


def table_coverage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the row count, distinct symbol count and date range of each warehouse table."""
    return summaries.summarize_table_coverage(build_layers(spark, snapshot))


def label_shares(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the count and percentage of each sentiment, trend and agreement label."""
    models = build_models(spark, snapshot)
    return summaries.compute_label_frequencies(
        models["enriched_news"], models["market_overview"], models["news_impact"]
    )


def agreement_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return how often news sentiment agrees with price moves, and whether most rows agree."""
    return summaries.agreement_summary(build_impact_mart(spark, snapshot))


def sentiment_return_fit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fit a linear regression of the market's mean daily price change on daily sentiment score."""
    return features.fit_sentiment_return_regression(build_impact_mart(spark, snapshot))


def symbol_features(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return six market and news features for each symbol."""
    models = build_models(spark, snapshot)
    return features.build_symbol_features(
        models["market_overview"], models["news_impact"]
    )


def feature_correlations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the correlation matrix of the six features across all symbols."""
    return features.compute_feature_correlations(symbol_features(spark, snapshot))


def notable_correlations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the strong and moderate feature correlations, plus the sentiment-price ones."""
    return features.filter_notable_correlations(feature_correlations(spark, snapshot))


def trading_advice(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recommend buy, hold or sell per symbol based on trend, volume, news sentiment and risk."""
    return advice.build_trading_advice(
        checkpoint_dataframe(bars_of(spark, snapshot)), news_of(spark, snapshot)
    )
