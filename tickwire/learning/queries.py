"""Queries that train and apply models on a snapshot."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwire.learning import headlines, keywords, returns, segments
from tickwire.learning.robust_fit import fit_robust_line
from tickwire.operators.frames import from_values
from tickwire.plans.derived import bars_of, build_impact_mart
from tickwire.schemas import DOUBLE, LONG, columns
from tickwire.sources.scratch import checkpoint_dataframe, new_scratch_path
from tickwire.sources.snapshot import read_table, create_scratch_warehouse


def headline_sentiment_model(
    spark: SparkSession,
    snapshot: str,
    cutoff: datetime = datetime(2025, 5, 24),
    model_location: str | None = None,
) -> DataFrame:
    """Train a sentiment model on the labels before ``cutoff``, save it, and score all articles.

    Each run saves its model in a new timestamped directory under ``model_location``.
    """
    models_dir = model_location or new_scratch_path(spark, "headline-models")
    model_path = f"{models_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    articles_df = read_table(spark, snapshot, "articles")
    labels_df = read_table(spark, snapshot, "headline_labels")
    headlines_df = checkpoint_dataframe(
        headlines.get_labelled_headlines(articles_df, labels_df, cutoff)
    )
    headlines.train(headlines_df, model_path)
    return headlines.score(headlines_df, model_path)


def keyword_accuracy(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute how often reader labels agree with each keyword in the keyword rule."""
    articles_df = read_table(spark, snapshot, "articles")
    labels_df = read_table(spark, snapshot, "headline_labels")
    return keywords.keyword_accuracy(
        headlines.get_labelled_headlines(articles_df, labels_df)
    )


def next_day_return_model(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Fit per-symbol coefficients on days before ``cutoff``, save them, and forecast the rest."""
    examples_df = returns.build_return_examples(build_impact_mart(spark, snapshot))
    table = create_scratch_warehouse(spark, snapshot).table("return_coefficients")
    coefficients_df = table.replace(returns.fit_coefficients(examples_df, cutoff))
    return returns.forecast(examples_df, coefficients_df, cutoff)


def robust_sentiment_fit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Regress daily price change on sentiment, using a fit robust to bad ticks and extreme days."""
    line = fit_robust_line(
        build_impact_mart(spark, snapshot), "sentiment_score", "price_change_pct"
    )
    schema = columns(point_count=LONG, slope=DOUBLE, intercept=DOUBLE, mean_loss=DOUBLE)
    return from_values(spark, [line], schema)


def symbol_risk_segments(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster symbols into three segments by volatility and turnover."""
    return segments.segment_symbols(
        segments.build_risk_features(bars_of(spark, snapshot))
    )
