"""Market analytics queries over a snapshot's candles."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.functions.labels import HIGH_RISK_THRESHOLD, MEDIUM_RISK_THRESHOLD
from tickwire.functions.times import literal
from tickwire.market import bars, comovement, patterns, series, trends
from tickwire.plans.derived import bars_of
from tickwire.plans.models import rebuild_table, repair_daily_bars, update_daily_bars
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.snapshot import (
    EARLIER_RUN_TIME,
    SNAPSHOT_TIME,
    read_table,
    create_scratch_warehouse,
)


def daily_bars(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return one bar per symbol and day, with its price change."""
    return rebuild_table(
        create_scratch_warehouse(spark, snapshot),
        "daily_bars",
        bars_of(spark, snapshot),
        run_time,
    )


def daily_bars_incremental(
    spark: SparkSession,
    snapshot: str,
    previous_run_time: datetime = EARLIER_RUN_TIME,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run an initial and an incremental load, and return bars stamped by the run that wrote them."""
    warehouse = create_scratch_warehouse(spark, snapshot, "candles")
    update_daily_bars(warehouse, previous_run_time, loaded_before=previous_run_time)
    update_daily_bars(warehouse, run_time)
    return warehouse.read("daily_bars")


def late_candles(
    spark: SparkSession, snapshot: str, previous_run_time: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Find candles loaded since the previous run that predate the next run's lookback window."""
    candles = _read_candles(spark, snapshot)
    is_processed = F.col("process_at") < literal(previous_run_time)
    latest_date = (
        bars.filter_complete_candles(candles.filter(is_processed))
        .agg(F.max("trade_date"))
        .first()[0]
    )
    return bars.late_candles(
        candles.filter(~is_processed), bars.get_lookback_start(latest_date)
    )


def daily_bars_repaired(
    spark: SparkSession,
    snapshot: str,
    previous_run_time: datetime = EARLIER_RUN_TIME,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run an initial load, recompute only the bars with new candles, and return all bars."""
    warehouse = create_scratch_warehouse(spark, snapshot, "candles")
    update_daily_bars(warehouse, previous_run_time, loaded_before=previous_run_time)
    repair_daily_bars(warehouse, previous_run_time, run_time)
    return warehouse.read("daily_bars")


def market_overview(
    spark: SparkSession, snapshot: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write and return each symbol's latest price, moving averages, volatility and trend."""
    overview = trends.market_overview(bars_of(spark, snapshot))
    return rebuild_table(
        create_scratch_warehouse(spark, snapshot), "market_overview", overview, run_time
    )


def trend_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute moving averages, volatility and trend per symbol and day."""
    return trends.build_trend_history(bars_of(spark, snapshot))


def average_crossovers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find entry and exit signals where the short moving average crosses the long one."""
    return trends.average_crossovers(bars_of(spark, snapshot))


def crossover_backtest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backtest the moving average crossover strategy against buy-and-hold for each symbol."""
    return trends.crossover_backtest(bars_of(spark, snapshot))


def volatility_box(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute box plot statistics of each symbol's rolling volatility for risk comparison."""
    return trends.compute_volatility_boxplot(bars_of(spark, snapshot))


def volatility_ranking(
    spark: SparkSession,
    snapshot: str,
    high: Decimal = HIGH_RISK_THRESHOLD,
    medium: Decimal = MEDIUM_RISK_THRESHOLD,
) -> DataFrame:
    """Rank symbols by current volatility and assign each a risk band."""
    overview = trends.market_overview(bars_of(spark, snapshot))
    return trends.rank_by_volatility(overview, high, medium)


def symbol_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize each symbol's full history: price range, up/down days, returns and peak volume."""
    return patterns.summarize_symbols(bars_of(spark, snapshot))


def candlestick_shapes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the position, direction, body and wick of each daily candlestick."""
    return patterns.compute_candlestick_shapes(bars_of(spark, snapshot))


def leading_symbol_prices(
    spark: SparkSession, snapshot: str, count: int = 3
) -> DataFrame:
    """Return the closing prices of the most recently traded symbols."""
    close_prices = bars_of(spark, snapshot).select(*bars.BAR_KEY, "daily_close")
    return patterns.get_recent_symbol_prices(checkpoint_dataframe(close_prices), count)


def reversal_patterns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find bullish and bearish engulfing patterns in the daily bars."""
    return patterns.reversal_patterns(bars_of(spark, snapshot))


def volume_confirmed_breakouts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find breakouts from the recent price range and flag those confirmed by volume."""
    return patterns.volume_confirmed_breakouts(bars_of(spark, snapshot))


def correlated_symbol_pairs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find all symbol pairs with strongly correlated daily returns."""
    return comovement.find_correlated_symbol_pairs(bars_of(spark, snapshot))


def comoving_symbol_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group symbols that are linked, directly or transitively, by correlated daily returns."""
    daily_returns = bars_of(spark, snapshot).select(*bars.BAR_KEY, "price_change_pct")
    return comovement.find_comoving_symbol_groups(checkpoint_dataframe(daily_returns))


def resample_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Resample candles to 1h, 4h and 1d without double-counting overlapping intervals."""
    return series.resample_candles(_read_candles(spark, snapshot))


def rolling_24h_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute rolling 24-hour volume, trade count, price range and VWAP at each candle."""
    return series.rolling_24h_stats(_read_candles(spark, snapshot))


def exponential_averages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute short and long exponential moving averages for each candle series."""
    return series.exponential_averages(_read_candles(spark, snapshot))


def candle_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find time ranges with missing candles in each series."""
    return series.candle_gaps(_read_candles(spark, snapshot))


def duplicate_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find duplicate candles and the excess volume they add to the daily bars."""
    return series.duplicate_candles(_read_candles(spark, snapshot))


def _read_candles(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "candles")
