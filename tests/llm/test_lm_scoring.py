"""Tests that n-gram backoff scores match a recursive reference implementation."""

import math
import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows
from tickwire.llm.lm_scoring import count_ngrams, score_leave_one_out, score_documents


def ngrams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return [tuple(words[max(end - 3, 0) : end]) for end in range(1, len(words) + 1)]


def counted(text):
    return Counter(
        ngram[start:] for ngram in ngrams(text) for start in range(len(ngram) + 1)
    )


def backoff_score(ngram, counts):
    if not ngram:
        return 1 / max(counts[()], 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * backoff_score(ngram[1:], counts)
    )


def reference_score_row(doc_id, text, counts):
    scores = [math.log10(backoff_score(ngram, counts)) for ngram in ngrams(text)]
    return {
        "doc_id": doc_id,
        "n_words": len(scores),
        "unknown_words": sum(not counts[ngram[-1:]] for ngram in ngrams(text)),
        "log10_score": math.fsum(scores),
        "perplexity": 10 ** -(sum(scores) / len(scores)) if scores else None,
    }


def test_leave_one_out_scores_match_reference(spark):
    rng = Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(rng, rng.randrange(60))) for n in range(10, 40)),
    ]
    corpus_counts = sum((counted(text) for _, text in rows), Counter())
    expected = [
        reference_score_row(doc_id, text, corpus_counts - counted(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_leave_one_out(documents(spark, rows), block_bytes=2000), expected
    )


def test_scores_new_documents_with_saved_ngram_counts(spark, tmp_path):
    counts = count_ngrams(documents(spark, [(1, "a b c"), (2, "A b, d"), (3, "b c")]))
    for i, table in enumerate(counts.tables):
        table.write.parquet(f"{tmp_path}/{i}")
    loaded_counts = replace(
        counts, tables=[spark.read.parquet(f"{tmp_path}/{n}") for n in range(3)]
    )
    result = score_documents(
        documents(spark, [(1, "a b c"), (2, "d b c x")]), loaded_counts
    )
    assert [
        10**row.log10_score for row in result.orderBy("doc_id").collect()
    ] == pytest.approx(
        [2 / 8 * 2 / 2 * 1 / 2, 1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3) * (0.4**3 / 8)]
    )
