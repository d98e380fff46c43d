"""Aggregate candles into daily OHLCV bars.

A *partial* bar aggregates a subset of a day's candles and retains the first and last candle.
Partial bars for the same day can be merged in any order, so a streaming job can update a daily
bar without rereading its candles.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.numbers import rounded_percent
from tickwire.functions.times import literal
from tickwire.operators.frames import where_present

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_INPUT_COLUMNS = (
    "symbol",
    "open_time",
    "close_time",
    "process_at",
    *PRICE_COLUMNS,
    "volume",
    "quote_asset_volume",
    "number_of_trades",
)

# An incremental run recomputes the latest stored date and this many days before it.
LOOKBACK_DAYS = 1


def filter_complete_candles(candles: DataFrame) -> DataFrame:
    """Drop candles that are missing a field required for bars, and add ``trade_date``."""
    complete_candles = where_present(
        candles, "symbol", "open_time", "volume", *PRICE_COLUMNS
    )
    return complete_candles.withColumn("trade_date", F.col("open_time").cast("date"))


def daily_bars(candles: DataFrame, interval: str | None = None) -> DataFrame:
    """Build one bar per symbol and day, using a single scan and shuffle.

    All intervals are included by default, so overlapping intervals double-count volume. Pass
    ``interval`` to aggregate only that interval.
    """
    if interval is not None:
        candles = candles.filter(F.col("candle_interval") == interval)
    return finalize_bars(partial_bars(candles))


def partial_bars(candles: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate candles by symbol, day and any extra grouping keys, such as a streaming window."""
    sort_key = F.struct(*schemas.CANDLE_SORT_KEY.names)
    return (
        filter_complete_candles(candles)
        .groupBy(*BAR_KEY, *extra_keys)
        .agg(
            F.min(sort_key).alias("first_candle"),
            F.max(sort_key).alias("last_candle"),
            F.max("high_price").alias("daily_high"),
            F.min("low_price").alias("daily_low"),
            F.sum("volume").alias("daily_volume"),
            F.sum("quote_asset_volume").alias("daily_quote_volume"),
            F.sum("number_of_trades").alias("daily_trades_count"),
            F.count("*").alias("candles_count"),
        )
    )


def merge_partial_bars(partials: DataFrame) -> DataFrame:
    """Merge partial bars into one row per symbol and day."""
    sum_columns = (
        "daily_volume",
        "daily_quote_volume",
        "daily_trades_count",
        "candles_count",
    )
    return partials.groupBy(*BAR_KEY).agg(
        F.min("first_candle").alias("first_candle"),
        F.max("last_candle").alias("last_candle"),
        F.max("daily_high").alias("daily_high"),
        F.min("daily_low").alias("daily_low"),
        *(
            F.sum(name).cast(schemas.PARTIAL_BARS[name].dataType).alias(name)
            for name in sum_columns
        ),
    )


def finalize_bars(partials: DataFrame) -> DataFrame:
    """Convert partial bars to daily bars, adding the open, close and price change."""
    open_price = F.col("first_candle.open_price")
    close_price = F.col("last_candle.close_price")
    return partials.withColumns(
        {
            "daily_open": open_price,
            "daily_close": close_price,
            "price_change_pct": rounded_percent(
                close_price - open_price, open_price
            ).cast(schemas.PERCENT),
            "price_change_abs": (close_price - open_price).cast(schemas.AMOUNT_CHANGE),
        }
    ).select(*schemas.DAILY_BARS.names)


def get_lookback_start(
    latest_date: date | None, days: int = LOOKBACK_DAYS
) -> datetime | None:
    """Return midnight ``days`` days before the latest stored date, or None for a full refresh."""
    if latest_date is None or (latest_date - date.min).days < days:
        return None
    return datetime.combine(latest_date - timedelta(days=days), time.min)


def late_candles(new_candles: DataFrame, lookback_start: datetime | None) -> DataFrame:
    """Find new candles that open before the lookback window, which incremental runs would miss."""
    days_behind = F.date_diff(literal(lookback_start).cast("date"), "trade_date")
    return (
        filter_complete_candles(new_candles)
        .select(
            "candle_id",
            "symbol",
            "candle_interval",
            "open_time",
            "process_at",
            "trade_date",
        )
        .withColumn("days_behind", days_behind)
        .filter(F.col("days_behind") > 0)
    )
