"""Row numbering and top-N operators that avoid shuffling a whole table into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwire.functions.evaluation import constant_array
from tickwire.sources.scratch import checkpoint_dataframe

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_row_number(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers in the current row order; sort first to get a ranking.

    Rows are numbered within each partition, and only the partition sizes are collected to compute
    the offsets. A checkpoint between the two steps keeps them consistent under retries.
    """
    indexed_df = checkpoint_dataframe(
        df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = constant_array(list(accumulate(ordered_sizes, initial=start)), "bigint")
    return indexed_df.withColumn(
        output_col, F.get(offsets, partition_id) + F.col(output_col) % (1 << _ROW_BITS)
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1. Spark limits rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
