"""Helpers for creating and combining DataFrames and controlling their query plans."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def from_values(
    spark: SparkSession, values: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def where_present(rows: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Unlike ``dropna``, this allows filter pushdown."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns, such as parsed values, without predicate pushdown.

    A regular filter is pushed below the projection, where every reference to such a column parses
    the row again. A generator that yields zero or one element is not moved by the optimizer.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return rows.withColumn("_keep", filter_generator).drop("_keep")


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance rows ahead of parsing if there are fewer input files than cores."""
    has_enough_files = (
        len(rows.inputFiles()) >= rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows if has_enough_files else rows.hint("rebalance")
