"""Rule-based classification of headlines and market metrics."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwire.functions.text import contains_any

SENTIMENTS = ("positive", "negative", "neutral")
TRENDS = ("uptrend", "downtrend", "sideways")
AGREEMENT_LABELS = ("positive_correlation", "negative_correlation", "no_correlation")

# Keywords that classify a headline as positive or negative.
POSITIVE_WORDS = ("bull", "surge", "rally", "gain", "up", "rise", "positive")
NEGATIVE_WORDS = ("bear", "crash", "fall", "drop", "down", "decline", "negative")

# Volatility thresholds, in percentage points, above which a symbol's risk is high or medium.
HIGH_RISK_THRESHOLD = Decimal("0.05")
MEDIUM_RISK_THRESHOLD = Decimal("0.03")

# Thresholds on the absolute coefficient above which a correlation is strong or moderate.
STRONG_CORRELATION_THRESHOLD = 0.5
MODERATE_CORRELATION_THRESHOLD = 0.3


def keyword_sentiment(
    title: Column,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> Column:
    """Classify headline sentiment by keyword; positive keywords take precedence.

    Keywords match as substrings, so "support" is positive and "airdrop" is negative.
    """
    return (
        F.when(contains_any(title, positive), "positive")
        .when(contains_any(title, negative), "negative")
        .otherwise("neutral")
    )


def trend_label(price: Column, short_ma: Column, long_ma: Column) -> Column:
    """Classify the trend; sideways unless price, short MA and long MA are strictly ordered."""
    return (
        F.when((price > short_ma) & (short_ma > long_ma), "uptrend")
        .when((price < short_ma) & (short_ma < long_ma), "downtrend")
        .otherwise("sideways")
    )


def sign_agreement(sentiment_score: Column, price_change: Column) -> Column:
    """Label whether sentiment and price change share a sign; zero or null means no correlation."""
    sign = F.signum(sentiment_score) * F.signum(price_change)
    return (
        F.when(sign > 0, "positive_correlation")
        .when(sign < 0, "negative_correlation")
        .otherwise("no_correlation")
    )


def risk_band(
    volatility: Column,
    high: Decimal = HIGH_RISK_THRESHOLD,
    medium: Decimal = MEDIUM_RISK_THRESHOLD,
) -> Column:
    """Classify volatility as high, medium or low risk; null is treated as low."""
    return (
        F.when(volatility > high, "high")
        .when(volatility > medium, "medium")
        .otherwise("low")
    )


def correlation_strength(r: Column) -> Column:
    """Classify the strength of a correlation by its absolute value."""
    magnitude = F.round(
        F.abs(r), 12
    )  # Round so floating-point error cannot cross a threshold
    return (
        F.when(r.isNull(), "undefined")
        .when(magnitude > STRONG_CORRELATION_THRESHOLD, "strong")
        .when(magnitude > MODERATE_CORRELATION_THRESHOLD, "moderate")
        .otherwise("weak")
    )
