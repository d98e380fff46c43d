"""Exact deduplication against a persistent digest index, using only built-in Spark operators.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct
digests, and a sort-merge anti join selects the new ones to append. The index is never shuffled or
rewritten, and document text is never shuffled.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.operators.groups import SaltedGroups
from tickwire.session import get_shuffle_partitions
from tickwire.sources import files
from tickwire.sources.scratch import checkpoint_dataframe, new_scratch_path


class DigestIndex:
    """Persistent index from the SHA-256 digest of each text to its canonical document id.

    All state is stored under ``location``, so later sessions can reuse it. ``id_type`` and
    ``buckets`` apply only when the index is created, so choose ``buckets`` for its eventual size.
    It defaults to the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        id_type: str = "bigint",
        buckets: int = 0,
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        layout_path = f"{self.location}/layout.json"
        if not files.exists(spark, layout_path):
            new_layout = {
                "id_type": id_type,
                "buckets": buckets or get_shuffle_partitions(spark),
            }
            files.create_directory(spark, f"{self.location}/digests")
            files.create_text(spark, layout_path, json.dumps(new_layout))
        stored_layout = json.loads(files.read_text(spark, layout_path))
        self.id_type = stored_layout["id_type"]
        self.buckets = stored_layout["buckets"]

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add new texts to the index and flag which rows to keep.

        Texts are compared byte for byte, with null treated as empty. An indexed text retains its
        existing ``keep_id``, and a new text gets the highest ``doc_id`` among its duplicates. This
        is idempotent: rerunning a batch, even after a failure, inserts no duplicates and returns
        the same result.

        Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size`` (number of rows
        in this batch with the same text), ``kept`` and ``text_sha256``. Null ids sort lowest,
        identical rows get identical results, and empty input produces empty output.
        """
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        digests_df = checkpoint_dataframe(docs.select("doc_id", digest.alias("digest")))
        groups = SaltedGroups(digests_df, ["digest"], "doc_id")
        agg_exprs = F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        # The checkpoint also prevents the anti join from being pushed below the aggregation.
        summary_df = checkpoint_dataframe(groups.summary(*agg_exprs))
        with self._registered() as table_name:
            self.unseen(summary_df.select("digest", "keep_id")).write.insertInto(
                table_name
            )
        return groups.attach(self._join(summary_df.drop("keep_id"), "inner")).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def read(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text, partitioned by digest."""
        with self._registered() as table_name:
            return self.spark.table(table_name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index. Expects one row per digest."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        """Join with the index, repartitioning ``df`` to match its buckets so it is not shuffled."""
        repartitioned_df = df.repartition(self.buckets, "digest")
        return repartitioned_df.join(self.read().hint("merge"), "digest", how)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        """Temporarily register the index in the catalog, which Spark requires for bucketing.

        The table is external, so dropping it does not delete its files.
        """
        table_name = f"digest_index_{uuid4().hex}"
        escaped_path = f"{self.location}/digests".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id {self.id_type}) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_path}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def exact_duplicates(docs: DataFrame, index_location: str | None = None) -> DataFrame:
    """Deduplicate documents against the index at ``index_location``, or a new index by default.

    See ``DigestIndex.deduplicate`` for the output columns.
    """
    spark = docs.sparkSession
    location = index_location or new_scratch_path(spark, "digests")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return DigestIndex(spark, location, id_type).deduplicate(docs)
