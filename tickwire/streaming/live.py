"""Live bars: a low-latency view of recent days, backed by Spark's streaming state store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwire.functions.times import epoch_micros
from tickwire.market.bars import (
    BAR_KEY,
    filter_complete_candles,
    finalize_bars,
    partial_bars,
)
from tickwire.market.series import SERIES_KEY
from tickwire.sources.table import ReaderOffset
from tickwire.sources.warehouse import with_processed_time
from tickwire.streaming.runner import StreamRunner


def deduplicate_candle_stream(candles: DataFrame, delay: str) -> DataFrame:
    """Drop duplicate candles and those that open more than ``delay`` before the latest one."""
    # Watermarks require a timezone-aware timestamp.
    event_time = F.timestamp_micros(epoch_micros(F.col("open_time")))
    return (
        candles.withColumn("event_time", event_time)
        .withWatermark("event_time", delay)
        .dropDuplicates([*SERIES_KEY, "event_time"])
    )


def start_live_bars(
    runner: StreamRunner, landing: str, delay: str = "2 days"
) -> StreamingQuery:
    """Maintain ``live_bars``, updating only days within ``delay`` of the latest event time.

    Unlike the daily bars, live bars exclude duplicate and late candles. In exchange, the state
    is limited to recent days and batches need no historical lookups.
    """
    target = runner.warehouse.table("live_bars")
    candles = deduplicate_candle_stream(
        filter_complete_candles(runner.read("candles", landing)), delay
    )
    bars = finalize_bars(partial_bars(candles, F.window("event_time", "1 day")))

    def process_batch(updated_bars: DataFrame, _: ReaderOffset) -> None:
        target.delete_insert(
            with_processed_time(updated_bars, datetime.now(UTC)), BAR_KEY
        )

    return runner.start("live_bars", bars, process_batch)
