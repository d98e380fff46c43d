"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.session import get_shuffle_partitions


class SaltedGroups:
    """Rows grouped by a non-null key and salted across partitions by a hash of ``salt_by``.

    A summary has one row per key and records the salts that occur for that key. Attaching it
    replicates the row once per salt, so rare keys are not replicated and hot keys reach every task.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], salt_by: Column | str
    ) -> None:
        num_salts = F.lit(get_shuffle_partitions(rows.sparkSession))
        self._rows = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), num_salts).cast("int")
        )
        self._key = list(key)

    def summary(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key. The result may be filtered or given more columns."""
        salts = F.collect_set("_salt").alias("_salts")
        return self._rows.groupBy(*self._key).agg(*aggregates, salts)

    def attach(self, summary_df: DataFrame) -> DataFrame:
        """Left join each row to its key's summary; the added columns are null if there is none."""
        replicated_df = summary_df.withColumn("_salt", F.explode("_salts")).drop(
            "_salts"
        )
        return self._rows.join(replicated_df, [*self._key, "_salt"], "left").drop(
            "_salt"
        )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates like an unbounded window, without shuffling a key into one task."""
    groups = SaltedGroups(rows, key, salt_by)
    return groups.attach(groups.summary(*aggregates))
