"""Helpers for splitting skewed shards so that each split fits in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickwire.session import get_shuffle_partitions
from tickwire.sources.shipping import distribute_package


def count_splits(row_count: Column, limit: int) -> Column:
    """Return the number of splits needed for at most ``limit`` rows each, with a minimum of 1."""
    return F.greatest(F.ceil(row_count / limit), F.lit(1)).cast("int")


def explode_split_ids(num_splits: Column | str) -> Column:
    """Generate one row per split id, from 0 to ``num_splits - 1``."""
    num_splits = F.col(num_splits) if isinstance(num_splits, str) else num_splits
    return F.explode(F.sequence(F.lit(0), num_splits - 1))


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a fixed partition count.

    This stops AQE from coalescing partitions that are small but expensive to process.
    """
    distribute_package(df.sparkSession)
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
