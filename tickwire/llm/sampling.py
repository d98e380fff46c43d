"""Bounded sampling of training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(
    df: DataFrame, key: str, limit: int, row_count: int | None = None
) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by the hash of ``key``.

    Rows are prefiltered so that only about ``2 * limit`` reach a single task, regardless of table
    size. Pass ``row_count`` if it is known, to avoid counting the rows.
    """
    key_hash = F.xxhash64(key)
    row_count = df.count() if row_count is None else row_count
    return (
        df.filter(F.pmod(key_hash, F.lit(max(row_count, 1))) < 2 * limit)
        .orderBy(key_hash)
        .limit(limit)
    )


def filter_binary_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for rows with a non-null id and a label of 0 or 1."""
    df = labels.select("doc_id", F.col("label").cast("int"))
    return df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))


def join_labelled_texts(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Broadcast-join a bounded label sample to the documents, returning ``text`` and ``label``."""
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
