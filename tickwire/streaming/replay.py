"""Replay a stored table through a stream, as in a backfill."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.functions.times import literal

REPLAY_BATCHES = 3


def write_landing_batches(
    df: DataFrame, order_column: str, landing: str, batches: int = REPLAY_BATCHES
) -> Iterator[None]:
    """Write all rows, unchanged, to ``landing`` in consecutive ranges of ``order_column``.

    Each iteration writes one range, and the ranges hold roughly equal numbers of rows.
    ``order_column`` must not contain nulls.
    """
    fractions = F.lit([index / batches for index in range(1, batches + 1)])
    quantiles = (
        df.agg(F.percentile_approx(order_column, fractions)).first()[0]
        or [None] * batches
    )
    boundaries = [literal(quantile) for quantile in quantiles[:-1]]
    for index in range(batches):
        batch = df.filter(F.col(order_column) > boundaries[index - 1]) if index else df
        if index < len(boundaries):
            batch = batch.filter(F.col(order_column) <= boundaries[index])
        batch.write.mode("append").parquet(landing)
        yield
