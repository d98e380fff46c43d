"""Tests for exact deduplication and the digest index."""

from hashlib import sha256

from tests.llm.support import EDGE_CASE_ROWS, collect_sorted_rows, documents
from tickwire.llm.exact_dedup import DigestIndex, exact_duplicates


def test_keeps_highest_id_among_identical_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "Same text"),
        (9, "same text "),
        *((n, "hot") for n in range(10, 200)),
    ]
    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    assert collect_sorted_rows(
        exact_duplicates(documents(spark, rows))
    ) == collect_sorted_rows(expected)


def test_incremental_batch_is_idempotent_and_indexes_only_new_texts(spark, tmp_path):
    index_path = str(tmp_path / "an index's folder")
    DigestIndex(spark, index_path, buckets=3).deduplicate(
        documents(spark, [(1, "a"), (2, "b")])
    )
    for _ in range(2):
        result = exact_duplicates(
            documents(spark, [(3, "b"), (4, "c"), (5, "c")]), index_path
        )
        assert collect_sorted_rows(result.select("doc_id", "keep_id")) == [
            (3, 2),
            (4, 5),
            (5, 5),
        ]
    reopened_index = DigestIndex(spark, index_path, buckets=7)
    assert reopened_index.buckets == 3
    assert collect_sorted_rows(reopened_index.read().select("keep_id")) == [
        (1,),
        (2,),
        (5,),
    ]


def test_bucketed_join_avoids_index_shuffle_and_python_udfs(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    result = index.deduplicate(documents(spark, [(1, "a")]))
    unseen_df = index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest"))
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
