"""Anomaly monitors that score a table's daily metrics against their recent history.

Scoring uses the three-sigma rule for control charts (Shewhart, 1931). Tables are aggregated to one
value per series and day before any window runs, so window size is bounded by the number of days.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tickwire.operators.frames import union_all, where_present

HISTORY_ROWS = 14
MIN_HISTORY_ROWS = 7
MAX_DEVIATIONS = 3

# Columns that uniquely identify a metric series.
SERIES_KEY_COLUMNS = ("table_name", "check_name", "column_name", "metric", "dimensions")
ROW_COUNT = "row_count"

# These metrics use floating-point sums, so their rounding error depends on row order.
_INEXACT_METRICS = ("mean", "stddev")
_RELATIVE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class RowCountMonitor:
    """Monitors the row count per ``day``, overall or grouped by ``dimensions``."""

    table: str
    day: str
    dimensions: tuple[str, ...] = ()
    column: ClassVar[None] = None

    @property
    def name(self) -> str:
        """The check name under which the monitor reports."""
        return "dimension_anomalies" if self.dimensions else "volume_anomalies"


@dataclass(frozen=True)
class ProfileMonitor:
    """Monitors the nulls, range and spread per ``day`` of one ``column``, or of all columns."""

    table: str
    day: str
    column: str | None = None

    @property
    def name(self) -> str:
        """The check name under which the monitor reports."""
        return "column_anomalies" if self.column else "all_columns_anomalies"


Monitor = RowCountMonitor | ProfileMonitor


def run_monitors(
    inputs: Mapping[Monitor, DataFrame], history_df: DataFrame | None = None
) -> DataFrame:
    """Run each monitor on its input and return one scored row per series and ``bucket_date``.

    If the inputs cover only the latest days, pass the earlier days' metrics as ``history_df``.
    """
    count_dfs = [
        _compute_row_counts(df, m)
        for m, df in inputs.items()
        if isinstance(m, RowCountMonitor)
    ]
    stats_dfs = [
        _aggregate_column_stats(df, m)
        for m, df in inputs.items()
        if isinstance(m, ProfileMonitor)
    ]
    metric_dfs = [_unpivot_profile_metrics(union_all(stats_dfs))] if stats_dfs else []
    if history_df is not None:
        past_metrics_df = history_df.select(
            *SERIES_KEY_COLUMNS, "bucket_date", "metric_value"
        )
        count_dfs.append(past_metrics_df.filter(F.col("metric") == ROW_COUNT))
        metric_dfs.append(past_metrics_df.filter(F.col("metric") != ROW_COUNT))
    if count_dfs:
        metric_dfs.append(_fill_missing_days(union_all(count_dfs)))
    return score(union_all(metric_dfs), SERIES_KEY_COLUMNS)


def score(metrics_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``history_mean``, ``z_score`` and ``is_anomaly`` for each ``metric_value``.

    Each value is compared with up to 14 preceding values; at least 7 are required to flag an
    anomaly. A constant history has no z-score, and any deviation from it is an anomaly.
    """
    window = (
        Window.partitionBy(*series_keys)
        .orderBy("bucket_date")
        .rowsBetween(-HISTORY_ROWS, -1)
    )
    value = F.col("metric_value")
    rolling_stats = {
        "history_mean": F.avg(value).over(window),
        "_low": F.min(value).over(window),
        "_high": F.max(value).over(window),
        "_is_long": F.count(value).over(window) >= MIN_HISTORY_ROWS,
        "_z": F.try_divide(
            value - F.avg(value).over(window), F.stddev_samp(value).over(window)
        ),
    }
    _, low, high, has_enough_history, z = map(F.col, rolling_stats)
    is_inexact = F.col("metric").isin(*_INEXACT_METRICS)
    tolerance = F.when(is_inexact, F.abs(high) * _RELATIVE_TOLERANCE).otherwise(0.0)
    # Integer counts often land exactly on the threshold; rounding error must not push them over.
    is_at_threshold = F.abs(F.abs(z) / MAX_DEVIATIONS - 1) <= _RELATIVE_TOLERANCE
    adjusted_z = F.when(is_at_threshold, F.signum(z) * MAX_DEVIATIONS).otherwise(z)
    is_outlier = F.coalesce(
        F.abs("z_score") > MAX_DEVIATIONS, F.abs(value - high) > tolerance
    )
    return (
        metrics_df.withColumns(rolling_stats)
        .withColumn(
            "z_score", F.when(has_enough_history & (high - low > tolerance), adjusted_z)
        )
        .withColumn("is_anomaly", has_enough_history & is_outlier)
        .select(*metrics_df.columns, "history_mean", "z_score", "is_anomaly")
    )


def _monitor_label_columns(monitor: Monitor) -> list[Column]:
    return [
        F.lit(monitor.table).alias("table_name"),
        F.lit(monitor.name).alias("check_name"),
    ]


def _bucket_date(monitor: Monitor) -> Column:
    return F.col(monitor.day).cast("date").alias("bucket_date")


def _compute_row_counts(df: DataFrame, monitor: RowCountMonitor) -> DataFrame:
    counts_df = (
        where_present(df, monitor.day)
        .groupBy(_bucket_date(monitor), *monitor.dimensions)
        .count()
    )
    return counts_df.select(
        *_monitor_label_columns(monitor),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(ROW_COUNT).alias("metric"),
        F.array(*monitor.dimensions).cast("array<string>").alias("dimensions"),
        "bucket_date",
        F.col("count").cast("double").alias("metric_value"),
    )


def _fill_missing_days(counts_df: DataFrame) -> DataFrame:
    """Zero-fill missing days in each series, from its first day to the last day of its table."""
    monitor_keys = ["table_name", "check_name"]
    last_dates_df = counts_df.groupBy(*monitor_keys).agg(
        F.max("bucket_date").alias("last_date")
    )
    window = Window.partitionBy(*monitor_keys, "dimensions").orderBy("bucket_date")
    gap_end = F.coalesce(F.date_sub(F.lead("bucket_date").over(window), 1), "last_date")
    filled_count = F.when(F.col("days_on") == 0, F.col("metric_value")).otherwise(0.0)
    return (
        counts_df.join(F.broadcast(last_dates_df), monitor_keys)
        .withColumn("empty_days", F.date_diff(gap_end, "bucket_date"))
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            *SERIES_KEY_COLUMNS,
            F.date_add("bucket_date", "days_on").alias("bucket_date"),
            filled_count.alias("metric_value"),
        )
    )


def _get_kind_and_measure(field: StructField) -> tuple[str, Column]:
    """Return a field's kind and measure: value for numbers, length for strings, else nullness."""
    column = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return "number", column.cast("double")
    if isinstance(field.dataType, StringType):
        return "text", F.length(column).cast("double")
    return "other", F.when(column.isNotNull(), 0.0)


def _aggregate_column_stats(df: DataFrame, monitor: ProfileMonitor) -> DataFrame:
    """Compute the same summary statistics for every profiled column and day in a single scan."""
    fields = [df.schema[monitor.column]] if monitor.column else df.schema.fields
    kinds, measures = zip(*map(_get_kind_and_measure, fields), strict=True)
    value = F.col("value")
    return (
        where_present(df, monitor.day)
        .select(
            _bucket_date(monitor),
            F.posexplode(F.array(*measures)).alias("place", "value"),
        )
        .groupBy("bucket_date", "place")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(value == 0).alias("zeros"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("stddev"),
        )
        .select(
            "*",
            *_monitor_label_columns(monitor),
            F.get(F.lit([field.name for field in fields]), "place").alias(
                "column_name"
            ),
            F.get(F.lit(list(kinds)), "place").alias("kind"),
        )
    )


def _unpivot_profile_metrics(stats_df: DataFrame) -> DataFrame:
    """Unpivot column statistics to one row per non-null metric that applies to the column's kind."""
    low = F.col("min")
    high = F.col("max")
    zero_count = F.col("zeros")
    mean = F.when(low == high, low).otherwise(F.col("mean"))
    numeric_metrics = {
        "min": low,
        "max": high,
        "mean": mean,
        "stddev": F.col("stddev"),
        "zero_count": zero_count,
    }
    string_metrics = {
        "min_length": low,
        "max_length": high,
        "mean_length": mean,
        "empty_count": zero_count,
    }
    metrics = {
        "null_count": F.col("nulls"),
        "null_share": F.col("nulls") / F.col("rows"),
        **{
            name: F.when(F.col("kind") == "number", value)
            for name, value in numeric_metrics.items()
        },
        **{
            name: F.when(F.col("kind") == "text", value)
            for name, value in string_metrics.items()
        },
    }
    metric_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    return stats_df.select(
        "table_name",
        "check_name",
        "column_name",
        F.array().cast("array<string>").alias("dimensions"),
        "bucket_date",
        F.explode(metric_map).alias("metric", "metric_value"),
    ).filter(F.col("metric_value").isNotNull())
