"""Time series operations on candles. A series is keyed by symbol and interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire import schemas
from tickwire.functions.numbers import safe_divide
from tickwire.market.bars import PRICE_COLUMNS, filter_complete_candles
from tickwire.operators import timeseries
from tickwire.operators.frames import where_present
from tickwire.operators.keys import KeySet, first_per_key, last_per_key
from tickwire.sources.scratch import checkpoint_dataframe

SERIES_KEY = ("symbol", "candle_interval")
CANDLE_KEY = (*SERIES_KEY, "open_time")

# Intervals supported by the warehouse, mapped to their duration in minutes.
INTERVAL_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "1h": 60, "4h": 240, "1d": 1440}
RESAMPLED_INTERVALS = ("1h", "4h", "1d")
EMA_SPANS = {"ema_7": 7, "ema_30": 30}


def get_interval_minutes(interval_column: str) -> Column:
    """Map an interval column to its duration in minutes, or null for unsupported intervals."""
    minutes_by_interval = F.map_from_arrays(
        F.lit([*INTERVAL_MINUTES]), F.lit([*INTERVAL_MINUTES.values()])
    )
    return F.try_element_at(minutes_by_interval, F.col(interval_column))


def deduplicate_candles(candles: DataFrame, *value_columns: str) -> DataFrame:
    """Deduplicate by series and open time, keeping the values of the lowest ``candle_id``."""
    projected = candles.select(*CANDLE_KEY, "candle_id", *value_columns)
    return first_per_key(projected, CANDLE_KEY, ["candle_id"]).drop("candle_id")


def resample_candles(candles: DataFrame) -> DataFrame:
    """Resample candles to 1h, 4h and 1d, using a single source interval per bucket.

    Intervals overlap, so summing across them would double-count trades. Each bucket uses the
    source interval with the highest coverage, preferring the finer interval on a tie.
    """
    value_columns = (*PRICE_COLUMNS, "volume")
    target_minutes = get_interval_minutes("target_interval")
    hour = F.hour("open_time")
    start_hour = (hour - hour % (target_minutes / 60)).cast("int")
    bucket_start = F.col("day").cast(schemas.TIMESTAMP) + F.make_dt_interval(
        hours=start_hour
    )
    bucket_key = ("symbol", "day", "target_interval", "bucket_start")
    # Buckets never span days, so both aggregations can reuse one shuffle by symbol and day.
    buckets_by_source = (
        deduplicate_candles(
            _filter_supported_intervals(filter_complete_candles(candles)),
            *value_columns,
        )
        .withColumn("day", F.col("open_time").cast("date"))
        .repartition("symbol", "day")
        .withColumn("minutes", get_interval_minutes("candle_interval"))
        .withColumn("target_interval", F.explode(F.lit(list(RESAMPLED_INTERVALS))))
        .filter(F.col("minutes") <= target_minutes)
        .withColumn("bucket_start", bucket_start)
        .groupBy(*bucket_key, F.col("candle_interval").alias("source_interval"))
        .agg(
            F.min_by("open_price", "open_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "open_time").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("minutes").alias("covered"),
            (-F.min("minutes")).alias("fineness"),
        )
    )
    is_complete = (F.col("covered") >= target_minutes).alias("is_complete")
    return last_per_key(buckets_by_source, bucket_key, ["covered", "fineness"]).select(
        "symbol",
        "target_interval",
        "bucket_start",
        "source_interval",
        *value_columns,
        is_complete,
    )


def rolling_24h_stats(candles: DataFrame) -> DataFrame:
    """Compute trailing 24-hour volume, trade count, price range and VWAP at each candle."""
    value_columns = (
        "high_price",
        "low_price",
        "volume",
        "quote_asset_volume",
        "number_of_trades",
    )
    deduplicated = deduplicate_candles(
        where_present(filter_complete_candles(candles), "candle_interval"),
        *value_columns,
    )
    turnover = F.col("quote_asset_volume")
    aggregates = {
        "candle_count": timeseries.make_sum_aggregate(F.lit(1)),
        "volume_24h": timeseries.make_sum_aggregate(F.col("volume")),
        "trades_24h": timeseries.make_sum_aggregate(F.col("number_of_trades")),
        "high_24h": timeseries.highest(F.col("high_price")),
        "low_24h": timeseries.lowest(F.col("low_price")),
        "turnover": timeseries.make_sum_aggregate(turnover),
        "priced_volume": timeseries.make_sum_aggregate(
            F.when(turnover.isNotNull(), F.col("volume"))
        ),
    }
    # Use the raw row count as an estimate; counting deduplicated rows would add another shuffle.
    raw_count = candles.count()
    return (
        timeseries.with_rolling_24h_aggregates(
            deduplicated, SERIES_KEY, "open_time", aggregates, expected_rows=raw_count
        )
        .withColumn("volume_24h", F.col("volume_24h").cast(schemas.AMOUNT_SUM))
        .withColumn("vwap_24h", safe_divide(F.col("turnover"), F.col("priced_volume")))
        .drop("turnover", "priced_volume")
    )


def exponential_averages(candles: DataFrame) -> DataFrame:
    """Compute short and long exponential moving averages of the close price for each series."""
    deduplicated = deduplicate_candles(
        where_present(candles, *CANDLE_KEY, "close_price"), "close_price"
    )
    return timeseries.with_exponential_averages(
        deduplicated, SERIES_KEY, "open_time", "close_price", EMA_SPANS
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Find time ranges with missing candles in each series, for use in backfills."""
    step = F.make_dt_interval(mins=get_interval_minutes("candle_interval"))
    valid_candles = _filter_supported_intervals(where_present(candles, *CANDLE_KEY))
    gap_start = F.col("earlier") + step
    gap_end = F.col("later")
    return timeseries.find_gaps(valid_candles, SERIES_KEY, "open_time", step).select(
        *SERIES_KEY,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        F.ceil(_to_seconds(gap_end - gap_start) / _to_seconds(step))
        .cast("long")
        .alias("missing_candles"),
    )


def duplicate_candles(candles: DataFrame) -> DataFrame:
    """Find candles stored under multiple IDs and the excess volume later duplicates add to bars.

    Duplicate keys are identified from the key columns first, so only matching rows are compared.
    """
    key_counts = where_present(candles, *CANDLE_KEY).groupBy(*CANDLE_KEY).count()
    duplicate_keys = KeySet(
        checkpoint_dataframe(key_counts.filter(F.col("count") > 1)), CANDLE_KEY
    )
    volume = F.coalesce("volume", F.lit(0).cast(schemas.AMOUNT))
    versions = (
        duplicate_keys.find_in(candles)
        .groupBy(*CANDLE_KEY, *PRICE_COLUMNS, "volume")
        .agg(
            F.count("*").alias("copies"),
            F.sum(volume).alias("total_volume"),
            F.min(F.struct("process_at", "candle_id", volume.alias("volume"))).alias(
                "first"
            ),
        )
    )
    first_candle = F.min("first")
    extra_volume = (
        F.sum("total_volume").cast(schemas.AMOUNT_SUM) - first_candle["volume"]
    )
    return versions.groupBy(*CANDLE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        first_candle["candle_id"].alias("first_candle_id"),
        extra_volume.cast(schemas.AMOUNT_SUM).alias("extra_volume"),
    )


def _filter_supported_intervals(candles: DataFrame) -> DataFrame:
    return candles.filter(F.col("candle_interval").isin(*INTERVAL_MINUTES))


def _to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")
