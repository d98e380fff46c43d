"""Summary statistics, candlestick geometry and chart patterns derived from daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.numbers import percent, safe_divide
from tickwire.functions.statistics import unrounded_mean
from tickwire.market.trends import SHORT_WINDOW_BARS, get_symbol_window
from tickwire.operators.ranking import top_n_rows


def summarize_symbols(bars: DataFrame) -> DataFrame:
    """Summarize price range, up/down days, returns and volume per symbol. Flat days count as up."""
    day_count = F.count("*")
    up_days = F.count_if(_is_bullish())
    down_days = F.count_if(~_is_bullish())
    volume_desc_key = F.struct(-F.col("daily_volume"), "trade_date")
    return bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        day_count.alias("day_count"),
        F.min("daily_low").alias("lowest_low"),
        F.max("daily_high").alias("highest_high"),
        F.max_by("daily_close", "trade_date").alias("latest_close"),
        up_days.alias("up_days"),
        down_days.alias("down_days"),
        percent(up_days, day_count).alias("up_pct"),
        percent(down_days, day_count).alias("down_pct"),
        F.max("price_change_pct").alias("max_change_pct"),
        F.min("price_change_pct").alias("min_change_pct"),
        unrounded_mean(F.abs("price_change_pct")).alias("mean_abs_change_pct"),
        unrounded_mean(F.col("daily_volume")).alias("mean_volume"),
        F.max("daily_volume").alias("peak_volume"),
        F.min_by("trade_date", volume_desc_key).alias("peak_volume_date"),
    )


def with_chart_position(bars: DataFrame) -> DataFrame:
    """Add ``position``, a zero-based consecutive index of each symbol's bars in date order."""
    return bars.withColumn("position", F.row_number().over(get_symbol_window()) - 1)


def compute_candlestick_shapes(bars: DataFrame) -> DataFrame:
    """Compute the position, direction, body and wick needed to plot each bar."""
    bottom, top = _get_body_bounds()
    return with_chart_position(bars).select(
        "symbol",
        "trade_date",
        "position",
        F.when(_is_bullish(), "up").otherwise("down").alias("direction"),
        bottom.alias("body_bottom"),
        (top - bottom).cast(schemas.AMOUNT_CHANGE).alias("body_height"),
        F.col("daily_low").alias("wick_low"),
        F.col("daily_high").alias("wick_high"),
        "daily_volume",
    )


def get_most_recent_symbols(bars: DataFrame, count: int = 3) -> DataFrame:
    """Return the most recently traded symbols with their ``symbol_rank``, breaking ties by name."""
    last_trade_dates = bars.groupBy("symbol").agg(F.max("trade_date").alias("last_day"))
    order_by = [F.desc("last_day"), F.asc("symbol")]
    return top_n_rows(last_trade_dates, order_by, count, "symbol_rank").drop("last_day")


def get_recent_symbol_prices(bars: DataFrame, count: int = 3) -> DataFrame:
    """Return the full closing price history of the ``count`` most recently traded symbols."""
    selected_bars = bars.join(
        F.broadcast(get_most_recent_symbols(bars, count)), "symbol"
    )
    return with_chart_position(selected_bars).select(
        "symbol", "symbol_rank", "trade_date", "position", "daily_close"
    )


def reversal_patterns(bars: DataFrame) -> DataFrame:
    """Find bullish and bearish engulfing patterns on consecutive days, with the next day's return."""

    def value_at_day_offset(offset: int, value: Column) -> Column:
        offset_date = F.lead("trade_date", offset).over(get_symbol_window())
        is_adjacent = F.date_diff(offset_date, "trade_date") == offset
        return F.when(is_adjacent, F.lead(value, offset).over(get_symbol_window()))

    bottom, top = _get_body_bounds()
    change = F.col("price_change_abs")
    prev_body = F.col("before")
    is_reversal = F.signum(change) * F.signum(prev_body["change"]) < 0
    is_engulfing = (bottom <= prev_body["bottom"]) & (top >= prev_body["top"])
    has_larger_body = F.abs(change) > F.abs(prev_body["change"])
    body = F.struct(bottom.alias("bottom"), top.alias("top"), change.alias("change"))
    pattern = F.when(change > 0, "bullish_engulfing").otherwise("bearish_engulfing")
    return (
        bars.withColumns(
            {
                "before": value_at_day_offset(-1, body),
                "next_change_pct": value_at_day_offset(1, F.col("price_change_pct")),
            }
        )
        .filter(is_reversal & is_engulfing & has_larger_body)
        .withColumn("pattern", pattern)
        .select(
            "symbol", "trade_date", "pattern", "price_change_pct", "next_change_pct"
        )
    )


def volume_confirmed_breakouts(
    bars: DataFrame, lookback: int = SHORT_WINDOW_BARS
) -> DataFrame:
    """Find closes outside the previous ``lookback`` bars' range and flag volume confirmation."""
    lookback_window = get_symbol_window().rowsBetween(-lookback, -1)
    close = F.col("daily_close")
    direction = F.when(close > F.max("daily_high").over(lookback_window), "up").when(
        close < F.min("daily_low").over(lookback_window), "down"
    )
    scaled_volume = F.col("daily_volume") * lookback
    lookback_volume = F.sum("daily_volume").over(lookback_window)
    return bars.select(
        "symbol",
        "trade_date",
        F.when(F.count("*").over(lookback_window) == lookback, direction).alias(
            "direction"
        ),
        "daily_close",
        safe_divide(scaled_volume, lookback_volume).alias("volume_ratio"),
        (scaled_volume > lookback_volume).alias("is_confirmed"),
    ).filter(F.col("direction").isNotNull())


def _is_bullish() -> Column:
    return F.col("daily_close") >= F.col("daily_open")


def _get_body_bounds() -> tuple[Column, Column]:
    return F.least("daily_open", "daily_close"), F.greatest("daily_open", "daily_close")
