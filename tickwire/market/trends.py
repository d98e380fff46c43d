"""Moving averages, volatility and trend indicators over daily bars.

Window frames are measured in bars, not calendar days. A symbol has at most one bar per day
regardless of its candle count, so each window partition is bounded by the number of days.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.labels import (
    HIGH_RISK_THRESHOLD,
    MEDIUM_RISK_THRESHOLD,
    risk_band,
    trend_label,
)
from tickwire.functions.numbers import safe_divide
from tickwire.functions.statistics import integer_stddev
from tickwire.operators.boxplot import compute_boxplot_stats
from tickwire.operators.ranking import with_row_number, top_n_per_key

SHORT_WINDOW_BARS = 7
LONG_WINDOW_BARS = 30
OPENING_BALANCE = 100


def get_symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def get_latest_bars(bars: DataFrame, count: int = LONG_WINDOW_BARS) -> DataFrame:
    """Return the latest ``count`` bars per symbol, ranked by ``age`` (1 is the most recent)."""
    return top_n_per_key(bars, ["symbol"], [F.desc("trade_date")], count, "age")


def market_overview(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its moving averages, volatility and trend.

    Only the latest 30 bars per symbol are shuffled. The trend uses the unrounded averages.
    """

    def latest_value(column_name: str) -> Column:
        return F.max(F.when(F.col("age") == 1, F.col(column_name)))

    def within_short_window(value: Column) -> Column:
        return F.when(F.col("age") <= SHORT_WINDOW_BARS, value)

    current_price = latest_value("daily_close")
    short_mean = F.avg(within_short_window(_get_precise_close()))
    long_mean = F.avg(_get_precise_close())
    volatility = integer_stddev(within_short_window(get_change_bps()))
    return (
        get_latest_bars(bars)
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_update_date"),
            current_price.alias("current_price"),
            latest_value("daily_volume").alias("volume_24h"),
            latest_value("daily_trades_count").alias("trades_24h"),
            latest_value("price_change_pct").alias("daily_change_pct"),
            short_mean.cast(schemas.MEAN_PRICE).alias("ma_7d"),
            long_mean.cast(schemas.MEAN_PRICE).alias("ma_30d"),
            _bps_to_percent(volatility).alias("volatility_7d"),
            trend_label(current_price, short_mean, long_mean).alias("trend_indicator"),
        )
    )


def build_trend_history(bars: DataFrame) -> DataFrame:
    """Compute unrounded moving averages and volatility, plus the trend label, for each bar."""
    trend = trend_label(F.col("daily_close"), F.col("short_mean"), F.col("long_mean"))
    return _with_rolling_stats(bars).select(
        "symbol",
        "trade_date",
        "daily_close",
        *_get_moving_average_columns(),
        (F.col("volatility") / 100).alias("volatility_7d"),
        trend.alias("trend_indicator"),
    )


def average_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where the short moving average crosses above or below the long one."""
    direction = F.when(F.col("short_mean") > F.col("long_mean"), "up").otherwise("down")
    return (
        _with_rolling_stats(bars)
        .filter(F.col("short_mean") != F.col("long_mean"))
        .withColumn("direction", direction)
        .withColumn("previous", F.lag("direction").over(get_symbol_window()))
        .filter(F.col("direction") != F.col("previous"))
        .select(
            "symbol",
            "trade_date",
            "direction",
            "daily_close",
            *_get_moving_average_columns(),
        )
    )


def crossover_backtest(bars: DataFrame) -> DataFrame:
    """Backtest buying on upward crossovers and selling on downward crossovers for each symbol.

    Trades execute at the crossover bar's close, with no fees or short selling. A bar's return is
    zero unless both its close and the previous close are positive. Returns are compounded by
    summing log returns.
    """
    cumulative_window = get_symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = get_symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    close = F.col("daily_close")
    short_mean = F.col("short_mean")
    long_mean = F.col("long_mean")
    prev_close = F.lag(close).over(get_symbol_window())
    log_return = F.when(
        (close > 0) & (prev_close > 0), F.log(safe_divide(close, prev_close))
    ).otherwise(0.0)
    is_crossover = F.col("is_above") != F.last("is_above", ignorenulls=True).over(
        preceding_window
    )
    strategy_log_return = F.when(F.col("is_held"), F.col("growth")).otherwise(0.0)
    return (
        _with_rolling_stats(bars)
        .withColumn("is_above", F.when(short_mean != long_mean, short_mean > long_mean))
        .withColumns(
            {"growth": log_return, "is_entry": F.when(is_crossover, F.col("is_above"))}
        )
        .withColumn(
            "is_held", F.last("is_entry", ignorenulls=True).over(preceding_window)
        )
        .withColumn("account", F.sum(strategy_log_return).over(cumulative_window))
        .withColumn("peak", F.max("account").over(cumulative_window))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_if("is_held").alias("held_count"),
            F.count_if("is_entry").alias("entry_count"),
            (OPENING_BALANCE * F.exp(F.sum(strategy_log_return))).alias("final_value"),
            (OPENING_BALANCE * F.exp(F.sum("growth"))).alias("buy_and_hold_value"),
            F.exp(F.min(F.col("account") - F.col("peak"))).alias(
                "lowest_share_of_peak"
            ),
        )
    )


def compute_volatility_boxplot(bars: DataFrame) -> DataFrame:
    """Compute box plot statistics of each symbol's rounded rolling volatility."""
    volatility = _bps_to_percent(F.col("volatility")).alias("volatility")
    return compute_boxplot_stats(
        _with_rolling_stats(bars).select("symbol", volatility), "volatility", "symbol"
    )


def rank_by_volatility(
    overview: DataFrame,
    high_threshold: Decimal = HIGH_RISK_THRESHOLD,
    medium_threshold: Decimal = MEDIUM_RISK_THRESHOLD,
) -> DataFrame:
    """Rank symbols by descending volatility and assign each a risk band."""
    ordered = overview.select("symbol", "volatility_7d").orderBy(
        F.desc_nulls_last("volatility_7d"), "symbol"
    )
    band = risk_band(F.col("volatility_7d"), high_threshold, medium_threshold)
    return with_row_number(ordered, "position").withColumn("risk_band", band)


def get_change_bps() -> Column:
    """Return the price change in whole basis points, which sum exactly as doubles."""
    return (F.col("price_change_pct") * 100).cast("double")


def _get_precise_close() -> Column:
    """Widen the close's decimal scale so its averages compare and round like the exact values."""
    return F.col("daily_close").cast("decimal(28,16)")


def _with_rolling_stats(bars: DataFrame) -> DataFrame:
    short_window = get_symbol_window().rowsBetween(
        1 - SHORT_WINDOW_BARS, Window.currentRow
    )
    long_window = get_symbol_window().rowsBetween(
        1 - LONG_WINDOW_BARS, Window.currentRow
    )
    return bars.withColumns(
        {"precise_close": _get_precise_close(), "change": get_change_bps()}
    ).withColumns(
        {
            "short_mean": F.avg("precise_close").over(short_window),
            "long_mean": F.avg("precise_close").over(long_window),
            "volatility": integer_stddev(F.col("change"), short_window),
        }
    )


def _get_moving_average_columns() -> tuple[Column, Column]:
    return (
        F.col("short_mean").cast("double").alias("ma_7d"),
        F.col("long_mean").cast("double").alias("ma_30d"),
    )


def _bps_to_percent(bps: Column) -> Column:
    return (bps.cast("decimal(28,0)") / 100).cast(schemas.PERCENT)
