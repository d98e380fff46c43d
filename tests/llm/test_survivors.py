"""Tests that deduplication keeps exactly one row per group with broadcast and salted joins."""

from tests.llm.support import EDGE_CASE_ROWS, collect_sorted_rows, documents
from tickwire.llm.exact_dedup import exact_duplicates
from tickwire.llm.survivors import drop_duplicate_documents


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark, either_join):
    duplicate_rows = [(9, "thrice")] * 3 + [(8, "thrice")] + [(None, "twice")] * 2
    docs = documents(spark, [*EDGE_CASE_ROWS, *duplicate_rows])
    dropped_rows = {(1, None), (None, None), (4, "same text"), (8, "thrice")}
    deduped_df = drop_duplicate_documents(docs, exact_duplicates)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == collect_sorted_rows({*EDGE_CASE_ROWS, *duplicate_rows} - dropped_rows)


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    deduped_df = drop_duplicate_documents(
        documents(spark, enumerate("abca")), exact_duplicates
    )
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [(1,), (2,), (3,)]
    deduped_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
