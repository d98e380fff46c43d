"""Deduplication by key, and semi and anti joins between a batch and a much larger table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.times import literal
from tickwire.operators.groups import SaltedGroups

MAX_BROADCAST_BYTES = 128 << 20

# Per-row overhead in a broadcast hash table, excluding the values themselves.
_BYTES_PER_ENTRY = 100


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order, with nulls sorting first.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key in ascending ``order_by`` order, with nulls sorting first."""
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*key, "_chosen.*").select(*df.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan all columns of the DataFrame to estimate whether it is small enough to broadcast."""
    row_string = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    size_bytes = F.zeroifnull(F.sum(F.octet_length(row_string) + _BYTES_PER_ENTRY))
    return df.agg(size_bytes).first()[0] <= MAX_BROADCAST_BYTES


class KeySet:
    """A batch's join keys, used to find or remove matching rows in a much larger table.

    The size of the keys is estimated up front. If small enough, they are broadcast and the table is
    not shuffled. Otherwise the join is salted to avoid skew from hot keys. The keys are read more
    than once, so cache the batch if it is expensive to compute. Null keys never match.
    """

    def __init__(self, batch_df: DataFrame, key: Sequence[str]) -> None:
        self.batch = batch_df
        self.key = list(key)
        size_bytes, self.lowest, self.highest = batch_df.agg(
            F.zeroifnull(
                F.sum(F.octet_length(F.concat_ws("", *key)) + _BYTES_PER_ENTRY)
            ),
            F.struct(*(F.min(name).alias(name) for name in key)),
            F.struct(*(F.max(name).alias(name) for name in key)),
        ).first()
        self.is_small = size_bytes <= MAX_BROADCAST_BYTES

    def find_in(self, table_df: DataFrame) -> DataFrame:
        """Return the table rows that match a batch key, pushing the key range down to the scan."""
        for name, low, high in zip(self.key, self.lowest, self.highest, strict=True):
            table_df = table_df.filter(F.col(name).between(literal(low), literal(high)))
        return self._join(table_df, "left_semi")

    def remove_from(self, table_df: DataFrame) -> DataFrame:
        """Return the table rows that do not match any batch key."""
        return self._join(table_df, "left_anti")

    def missing_from(self, table_df: DataFrame) -> DataFrame:
        """Return the batch rows whose key is not in the table."""
        table_keys_df = table_df.select(*self.key)
        matched_keys_df = self.find_in(
            table_keys_df if self.is_small else table_keys_df.distinct()
        ).distinct()
        return self.batch.join(matched_keys_df, self.key, "left_anti").select(
            *self.batch.columns
        )

    def _join(self, table_df: DataFrame, how: str) -> DataFrame:
        keys_df = self.batch.select(*self.key)
        if self.is_small:
            return table_df.join(F.broadcast(keys_df), self.key, how).select(
                *table_df.columns
            )
        groups = SaltedGroups(table_df, self.key, F.struct(*table_df.columns))
        flagged_keys_df = keys_df.distinct().withColumn("_wanted", F.lit(True))
        joined_df = groups.attach(groups.summary().join(flagged_keys_df, self.key))
        return joined_df.filter(F.isnotnull("_wanted") == (how == "left_semi")).select(
            *table_df.columns
        )
