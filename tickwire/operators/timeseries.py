"""Operators for time series of any length.

A window over an entire series would run in a single task. These operators split each series into
time buckets, process the buckets in parallel, and carry over only the state that each bucket needs
from earlier ones.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwire.functions.times import MICROS_PER_DAY, epoch_day, epoch_micros, add_days
from tickwire.operators.frames import where_present

TIME_BUCKET_DAYS = 8

# A ``with_rolling_24h_aggregates`` task buffers its rows in three sorts at once, using about 1 KB
# per row in total.
ROWS_PER_TASK = 150_000


def _stretch(day: Column) -> Column:
    return F.floor(day / TIME_BUCKET_DAYS)


def _to_cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def find_gaps(
    df: DataFrame, key: Sequence[str], time_col: str, step: Column
) -> DataFrame:
    """Return consecutive timestamps, ``earlier`` and ``later``, that are more than ``step`` apart.

    ``step`` is an interval that depends only on the key. Each time bucket is reduced to its first
    and last timestamps and its inner gaps, so the series-wide window sees only these summaries.
    """
    current_time = F.col(time_col)
    previous_time = F.lag(time_col).over(
        Window.partitionBy(*key, "_stretch").orderBy(time_col)
    )
    inner_gap = F.when(
        current_time - F.col("earlier") > step,
        F.struct("earlier", current_time.alias("later")),
    )
    buckets_df = (
        df.select(*key, time_col)
        .distinct()
        .withColumn("_stretch", _stretch(epoch_day(F.col(time_col))))
        .withColumn("earlier", previous_time)
        .groupBy(*key, "_stretch")
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.collect_list(inner_gap).alias("inner_gaps"),
        )
    )
    previous_bucket_end = F.lag("last").over(
        Window.partitionBy(*key).orderBy("_stretch")
    )
    boundary_gap = F.struct(
        previous_bucket_end.alias("earlier"), F.col("first").alias("later")
    )
    return (
        buckets_df.withColumn("seam", boundary_gap)
        .select(*key, F.inline(F.array_append("inner_gaps", F.col("seam"))))
        .filter(F.col("later") - F.col("earlier") > step)
    )


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results over disjoint row sets can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def make_sum_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values, which is null if there are none."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def highest(value: Column) -> MergeableAggregate:
    """Return a mergeable max aggregate."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column) -> MergeableAggregate:
    """Return a mergeable min aggregate."""
    return MergeableAggregate(value, F.min, F.least)


def with_rolling_24h_aggregates(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, MergeableAggregate],
    expected_rows: int | None = None,
) -> DataFrame:
    """Compute each row's aggregates over the trailing window ``(t - 24h, t]`` of its series.

    Timestamps must be unique within a series. The window is split into a prefix of the current day
    and a suffix of the previous day. Both are cumulative aggregates: one forwards to the current
    row, the other backwards to the oldest row in the window. This takes constant work per row,
    whereas a sliding frame would re-aggregate the entire window for every row.

    The partition count is derived from the row count, because Spark would size partitions by
    compressed shuffle bytes, which greatly underestimates sort memory. This triggers an eager count
    unless ``expected_rows`` provides an estimate. The estimate does not affect the results.
    """
    row_count = df.count() if expected_rows is None else expected_rows
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )
    day = epoch_day(F.col(time_col))
    # Replicate the last day of each bucket into the next bucket as lookback.
    buckets = F.sequence(_stretch(day), _stretch(day + 1))
    day_window = Window.partitionBy(*key, "_stretch", "_day")
    descending_window = Window.partitionBy(*key, "_stretch").orderBy(F.desc("_micros"))
    lookback_window = descending_window.rangeBetween(
        Window.unboundedPreceding, MICROS_PER_DAY - 1
    )

    def build_cumulative_aggregates(order_by: Column) -> Column:
        window = _to_cumulative_window(day_window.orderBy(order_by))
        return F.struct(
            *(
                agg.aggregate(agg.value).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )

    def merge_partials(name: str) -> Column:
        previous_day_partial = F.when(
            F.col("_oldest._day") < F.col("_day"), F.col(f"_oldest._rest.{name}")
        )
        return (
            aggregates[name]
            .combine(F.col(f"_so_far.{name}"), previous_day_partial)
            .alias(name)
        )

    return (
        df.withColumns({"_day": day, "_micros": epoch_micros(F.col(time_col))})
        .withColumn("_stretch", F.explode(buckets))
        .repartition(num_partitions, *key, "_stretch")
        .withColumn("_rest", build_cumulative_aggregates(F.desc("_micros")))
        .withColumn("_oldest", F.last(F.struct("_day", "_rest")).over(lookback_window))
        .filter(F.col("_stretch") == _stretch(F.col("_day")))
        .withColumn("_so_far", build_cumulative_aggregates(F.asc("_micros")))
        .select(*key, time_col, *map(merge_partials, aggregates))
    )


def with_exponential_averages(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    spans: Mapping[str, int],
) -> DataFrame:
    """Add one exponential moving average (EMA) per span, with smoothing factor ``2 / (span + 1)``.

    Timestamps must be unique within a series, and each EMA is seeded with the series' first value.
    The recurrence is linear, so each chunk of rows can be computed independently from an initial
    value of 0. The chunk's true initial EMA, folded from earlier chunks, is then decayed and added.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must cover at least 2 rows")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    # Limit the chunk size so the weights, which grow as decay ** -step, do not overflow a double.
    chunk_size = int(200 / -math.log10(min(decays.values())))

    bucket_key = [*key, "_stretch"]
    row_index = (
        F.row_number().over(Window.partitionBy(*bucket_key).orderBy(time_col)) - 1
    )
    step = F.col("_step")
    chunk_window = _to_cumulative_window(
        Window.partitionBy(*bucket_key, "_run").orderBy("_step")
    )

    def compute_partial_ema(decay: float) -> Column:
        weighted_sum = F.sum(
            F.col(value_col).cast("double") * F.pow(decay, -step)
        ).over(chunk_window)
        return (1 - decay) * F.pow(decay, step) * weighted_sum

    # Apply the join's implied not-null filter up front so both sides can reuse the same shuffles.
    chunks_df = (
        df.select(
            *key,
            time_col,
            value_col,
            _stretch(epoch_day(F.col(time_col))).alias("_stretch"),
        )
        .transform(where_present, *bucket_key)
        .withColumns(
            {"_run": F.floor(row_index / chunk_size), "_step": row_index % chunk_size}
        )
        .withColumns(
            {name: compute_partial_ema(decay) for name, decay in decays.items()}
        )
    )
    initial_emas = F.col("_starts")[F.col("_run")]
    ema_cols = (
        (F.col(name) + initial_emas[name] * F.pow(decay, step + 1)).alias(name)
        for name, decay in decays.items()
    )
    initial_emas_df = _compute_initial_emas(chunks_df, key, value_col, decays)
    return chunks_df.join(initial_emas_df, bucket_key).select(
        *key, time_col, value_col, *ema_cols
    )


def _compute_initial_emas(
    chunks_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """For each time bucket, build a map from chunk index to the EMAs just before that chunk."""
    chunk_summaries_df = chunks_df.groupBy(*key, "_stretch", "_run").agg(
        F.count("*").alias("_length"),
        F.min_by(value_col, "_step").cast("double").alias("_first"),
        *(F.max_by(name, "_step").alias(name) for name in decays),
    )
    series_window = Window.partitionBy(*key)
    cumulative_window = _to_cumulative_window(series_window.orderBy("_stretch", "_run"))
    # Weights underflow a double after this many rows, so older chunks contribute nothing.
    lookback_rows = math.ceil(
        math.log(sys.float_info.min) / math.log(max(decays.values()))
    )
    lookback_window = series_window.orderBy("_end").rangeBetween(
        -lookback_rows, Window.currentRow
    )

    def compute_chunk_end_ema(name: str) -> Column:
        return F.aggregate(
            "_runs",
            "_seed",
            lambda acc, chunk: acc * F.pow(decays[name], chunk["_length"])
            + chunk[name],
        )

    seed_emas = F.struct(*(F.col("_seed").alias(name) for name in decays))
    initial_emas = F.coalesce(
        F.lag("_after").over(series_window.orderBy("_end")), seed_emas
    )
    return (
        chunk_summaries_df.withColumns(
            {
                "_end": F.sum("_length").over(cumulative_window),
                "_seed": F.first("_first").over(cumulative_window),
            }
        )
        .withColumn(
            "_runs", F.collect_list(F.struct("_length", *decays)).over(lookback_window)
        )
        .withColumn(
            "_after",
            F.struct(*(compute_chunk_end_ema(name).alias(name) for name in decays)),
        )
        .withColumn("_before", initial_emas)
        .groupBy(*key, "_stretch")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_run", "_before"))).alias(
                "_starts"
            )
        )
    )


def asof_join_within_day(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """As-of join each left row to the latest right value for its key within ``[t - 24h, t]``.

    The value is null if there is no match. ``right_df`` must be unique by key and timestamp. Both
    sides are unioned and sorted within each day, starting from the previous day's last right row,
    which avoids the row explosion of a range join.
    """
    day = epoch_day(F.col(time_col)).alias("_day")
    same_day_df = right_df.select(
        *key, time_col, day, F.struct(time_col, value_col).alias("_reading")
    )
    carryover_df = (
        right_df.groupBy(*key, day)
        .agg(
            F.max(time_col).alias(time_col),
            F.max_by(value_col, time_col).alias(value_col),
        )
        .select(
            *key,
            time_col,
            (F.col("_day") + 1).alias("_day"),
            F.struct(time_col, value_col),
        )
    )
    flagged_left_df = left_df.select("*", day, F.lit(True).alias("_is_moment"))
    timeline_df = same_day_df.union(carryover_df).unionByName(
        flagged_left_df, allowMissingColumns=True
    )

    day_window = Window.partitionBy(*key, "_day").orderBy(
        time_col, F.asc_nulls_first("_is_moment")
    )
    latest = F.col("_latest")
    is_within_tolerance = add_days(latest[time_col], F.lit(1)) >= F.col(time_col)
    return (
        timeline_df.withColumn(
            "_latest", F.last("_reading", True).over(_to_cumulative_window(day_window))
        )
        .filter(F.col("_is_moment"))
        .select(
            *left_df.columns,
            F.when(is_within_tolerance, latest[value_col]).alias(value_col),
        )
    )
