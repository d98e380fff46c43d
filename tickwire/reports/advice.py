"""Rule-based buy, hold or sell advice from a symbol's trend, volume, news and risk.

Three signals each score +1, 0 or -1: the trend; the latest price change, if volume was above
average; and the sentiment of the past week's articles tagged with the symbol. A net score of at
least +2 is a buy and at most -2 a sell, but buying a high-risk symbol requires +3. Symbols with no
recent trading are held. This heuristic summarizes the indicators and does not predict prices.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.labels import risk_band
from tickwire.functions.numbers import safe_divide
from tickwire.functions.statistics import unrounded_mean
from tickwire.market.trends import SHORT_WINDOW_BARS, market_overview, get_latest_bars
from tickwire.news.impact import aggregate_sentiment_by_tag

# Daily volatility thresholds, in percentage points, above which a position is high or medium risk.
HIGH_RISK_POINTS = Decimal(5)
MEDIUM_RISK_POINTS = Decimal(3)

NEWS_LOOKBACK_DAYS = 7
STALE_AFTER_DAYS = 3


def build_trading_advice(bars_df: DataFrame, news_df: DataFrame) -> DataFrame:
    """Return one row per symbol with its signals, net ``score``, ``advice`` and ``reason``."""
    as_of_date = bars_df.agg(F.max("trade_date")).scalar()
    volume = F.col("daily_volume")
    is_latest = F.col("age") == 1
    volume_ratio = safe_divide(
        F.max(F.when(is_latest, volume)), unrounded_mean(F.when(~is_latest, volume))
    )
    volume_ratio_df = (
        get_latest_bars(bars_df, SHORT_WINDOW_BARS + 1)
        .groupBy("symbol")
        .agg(volume_ratio.alias("volume_ratio"))
    )
    sentiment_df = (
        aggregate_sentiment_by_tag(news_df)
        .filter(
            F.date_diff(as_of_date, "trade_date").between(0, NEWS_LOOKBACK_DAYS - 1)
        )
        .groupBy("symbol")
        .agg(F.sum("sentiment_score").alias("news_score"))
    )
    risk_level = risk_band(F.col("volatility_7d"), HIGH_RISK_POINTS, MEDIUM_RISK_POINTS)
    signal_columns = (
        "trend_indicator",
        "risk_band",
        "volume_ratio",
        "news_score",
        "score",
    )
    return (
        market_overview(bars_df)
        .join(volume_ratio_df, "symbol")
        .join(sentiment_df, "symbol", "left")
        .fillna({"news_score": 0})
        .withColumns({"risk_band": risk_level, "score": _net_signal_score()})
        .withColumn(
            "verdict", _advice_with_reason(F.date_diff(as_of_date, "last_update_date"))
        )
        .select(
            "symbol", "last_update_date", "current_price", *signal_columns, "verdict.*"
        )
    )


def _net_signal_score() -> Column:
    trend = F.col("trend_indicator")
    signals = (
        F.when(trend == "uptrend", 1).when(trend == "downtrend", -1),
        F.when(F.col("volume_ratio") > 1, F.signum("daily_change_pct")),
        F.signum("news_score"),
    )
    return sum(F.zeroifnull(signal.cast("int")) for signal in signals)


def _advice_with_reason(days_since_update: Column) -> Column:
    def build_advice(advice: str, reason: str) -> Column:
        return F.struct(F.lit(advice).alias("advice"), F.lit(reason).alias("reason"))

    score = F.col("score")
    is_high_risk = F.col("risk_band") == "high"
    return (
        F.when(
            days_since_update > STALE_AFTER_DAYS,
            build_advice("hold", "no recent trading"),
        )
        .when(score <= -2, build_advice("sell", "most signals point down"))
        .when(
            (score == 2) & is_high_risk,
            build_advice("hold", "too volatile to buy on two signals"),
        )
        .when(score >= 2, build_advice("buy", "most signals point up"))
        .otherwise(build_advice("hold", "signals are weak or mixed"))
    )
