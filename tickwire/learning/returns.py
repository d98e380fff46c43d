"""Forecast each symbol's next-day price change from the current day's change and sentiment.

The model is ridge regression with two features. Its closed-form solution needs only a symbol's
means and centred sums of products, so all symbols are fitted in a single aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwire.operators.frames import where_present

RIDGE_PENALTY = 1.0
MIN_TRAINING_EXAMPLES = 10


def build_return_examples(impact_df: DataFrame) -> DataFrame:
    """Label each bar that has a non-null change with the next calendar day's change, if any."""
    symbol_window = Window.partitionBy("symbol").orderBy("analysis_date")
    has_next_day = (
        F.date_diff(F.lead("analysis_date").over(symbol_window), "analysis_date") == 1
    )
    return where_present(impact_df, "price_change_pct").select(
        "symbol",
        "analysis_date",
        "sentiment_score",
        "price_change_pct",
        F.when(has_next_day, F.lead("price_change_pct").over(symbol_window)).alias(
            "actual_change_pct"
        ),
    )


def fit_coefficients(examples_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a model per symbol on the examples before ``cutoff``.

    Symbols with too few training examples get null coefficients.
    """
    score = "sentiment_score"
    change = "price_change_pct"
    actual = "actual_change_pct"
    sxx_score = F.regr_sxx(actual, score) + RIDGE_PENALTY
    sxx_change = F.regr_sxx(actual, change) + RIDGE_PENALTY
    sxy_features = F.regr_sxy(change, score)
    sxy_score = F.regr_sxy(actual, score)
    sxy_change = F.regr_sxy(actual, change)

    has_min_examples = F.count("*") >= MIN_TRAINING_EXAMPLES
    determinant = F.when(
        has_min_examples, sxx_score * sxx_change - sxy_features * sxy_features
    )
    score_weight = F.try_divide(
        sxx_change * sxy_score - sxy_features * sxy_change, determinant
    )
    change_weight = F.try_divide(
        sxx_score * sxy_change - sxy_features * sxy_score, determinant
    )
    mean_score, mean_change, mean_actual = (
        F.avg(F.col(name).cast("double")) for name in (score, change, actual)
    )
    intercept = mean_actual - score_weight * mean_score - change_weight * mean_change
    return (
        where_present(examples_df, actual)
        .filter(F.col("analysis_date") < cutoff)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("training_count"),
            intercept.alias("intercept"),
            score_weight.alias("sentiment_weight"),
            change_weight.alias("change_weight"),
        )
    )


def forecast(
    examples_df: DataFrame, coefficients_df: DataFrame, cutoff: date
) -> DataFrame:
    """Apply each symbol's model to its examples on or after ``cutoff``."""
    prediction = (
        F.col("intercept")
        + F.col("sentiment_weight") * F.col("sentiment_score")
        + F.col("change_weight") * F.col("price_change_pct")
    )
    return (
        examples_df.filter(F.col("analysis_date") >= cutoff)
        .join(coefficients_df, "symbol", "left")
        .select(
            "symbol",
            "analysis_date",
            F.zeroifnull("training_count").alias("training_count"),
            prediction.alias("predicted_change_pct"),
            "actual_change_pct",
        )
    )
