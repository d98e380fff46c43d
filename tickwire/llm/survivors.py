"""Apply the results of a deduplication operator to the original documents."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.operators.keys import fits_broadcast
from tickwire.sources.scratch import checkpoint_dataframe


def drop_duplicate_documents(
    docs: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``deduplicate`` marks as ``kept``, with the input schema unchanged.

    The operator receives a composite key of id and text hash as ``doc_id``. This preserves id
    ordering and keeps exactly one row per group, even with null or non-unique ids or fully
    duplicated rows.

    If the keys to drop are small enough to broadcast, the remaining rows are not shuffled.
    Otherwise the texts are shuffled once, by id.
    """
    composite_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    dedup_results = deduplicate(docs.select(composite_key.alias("doc_id"), "text"))
    duplicate_keys = checkpoint_dataframe(
        dedup_results.groupBy(F.to_json("doc_id").alias("key"))
        .agg(F.count_if("kept").alias("kept_rows"))
        .filter(F.col("kept_rows") != 1)
    )
    tied_keys = duplicate_keys.filter(F.col("kept_rows") > 1)
    join_strategy = "broadcast" if fits_broadcast(duplicate_keys) else "merge"
    keyed_docs = docs.select(
        F.to_json(composite_key).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = keyed_docs.join(
        duplicate_keys.hint(join_strategy), "key", "left_anti"
    )
    if not tied_keys.isEmpty():
        tied_docs = keyed_docs.join(tied_keys.hint(join_strategy), "key", "left_semi")
        deduplicated = deduplicated.union(tied_docs.dropDuplicates(["key"]))
    return deduplicated.select("row.*")
