"""Low-cost approximate profiling with mergeable sketches, whose size does not grow with the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.numbers import percent

PERCENTILES = (1, 25, 50, 75, 99)

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
SKETCH_BITS = 15


def estimate_candle_quantiles(
    candles_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of percentage price change and quote volume per candle interval."""
    measures = {
        "change_pct": percent(
            F.col("close_price") - F.col("open_price"), F.col("open_price")
        ),
        "quote_volume": F.col("quote_asset_volume").cast("double"),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in measures
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        candles_df.withColumns(measures)
        .groupBy("candle_interval")
        .agg(F.array(*summaries).alias("summaries"))
        .select("candle_interval", F.inline("summaries"))
        .select("*", F.explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("candle_interval", "measure", "percent", "value_count", "estimate")
    )


def estimate_distinct_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, per load month and overall.

    The table is scanned once: the overall (``all``) estimate is the union of the monthly sketches.
    """

    def summarize_column(name: str) -> Column:
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.hll_sketch_agg(value_hash, SKETCH_BITS).alias("sketch"),
        )

    month = F.trunc(F.col("process_at").cast("date"), "month").alias("month")
    periods = F.array(
        F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all")
    )
    return (
        df.groupBy(month)
        .agg(F.array(*map(summarize_column, column_names)).alias("summaries"))
        .select("month", F.inline("summaries"))
        .withColumn("period", F.explode(periods))
        .groupBy("column_name", "period")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
