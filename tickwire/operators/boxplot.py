"""Exact box plot statistics per group."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}
FENCE_FACTOR = Decimal("1.5")


def compute_boxplot_stats(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of a column's non-null values per group.

    Quartiles use linear interpolation. The fences lie 1.5 * IQR below Q1 and above Q3, and the
    whiskers are the most extreme values within the fences. The arithmetic is exact for integers
    and decimals, so rounding never turns a value on a fence into an outlier.

    Rows are pre-aggregated into a histogram, so the cost per group depends on its number of
    distinct values rather than its row count.
    """
    group_window = Window.partitionBy(group_col)
    histogram_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("occurrences"))
        .withColumn("reached", F.sum("occurrences").over(group_window.orderBy("value")))
        .withColumn("value_count", F.sum("occurrences").over(group_window))
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("reached") > index, F.col("value"))).over(
            group_window
        )

    def compute_quantile(fraction: Decimal) -> Column:
        index = (F.col("value_count") - 1) * fraction
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * (index % 1)

    fence_offset = (F.col("q3") - F.col("q1")) * FENCE_FACTOR
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        histogram_df.withColumns(
            {name: compute_quantile(fraction) for name, fraction in QUARTILES.items()}
        )
        .groupBy(group_col)
        .agg(
            F.max("value_count").alias("value_count"),
            *(F.max(name).cast("double").alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("occurrences"))).alias(
                "outlier_count"
            ),
        )
    )
