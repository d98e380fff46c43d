"""Tests that BPE encoding and decoding exactly match the tokenizers library."""

import os
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_sorted_rows, documents
from tickwire.llm import bpe
from tickwire.llm.arrays import to_list_array
from tickwire.llm.texts import iter_text_batches

TEXT_FRAGMENTS = [
    *("a", "aa", "the", "s", "t", "é", "中", "😀", "́", "1", "²", "!", "\0"),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　"),
    *("'", "'s", "'re", "'ll", "'S", "<|endoftext|>", "<|", "endoftext|>"),
]


def assert_encoding_matches(reference_tokenizer, tokenizer, texts):
    encoded = [
        to_list_array(*tokenizer.encode(batch))
        for _, batch in iter_text_batches(pa.array(texts))
    ]
    for text, ids in zip(texts, pa.concat_arrays(encoded).to_pylist(), strict=True):
        assert (
            ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_encodes_whitespace_contractions_and_special_tokens(library, tokenizer):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(10_000)
    ]
    assert_encoding_matches(library, tokenizer, texts)


def test_encodes_wide_range_of_unicode_code_points(library, tokenizer):
    code_points = [
        *range(0x500),
        *range(0x500, 0xD800, 23),
        *range(0xE000, 0x32000, 29),
    ]
    assert_encoding_matches(
        library, tokenizer, [f"a{c}'s 1{c}{c} !{c}" for c in map(chr, code_points)]
    )


def test_encodes_very_long_words(library, tokenizer):
    letters = "".join(Random(2).choices("abcdefgh", k=20_000))
    assert_encoding_matches(
        library, tokenizer, ["a" * 10_001, " " * 5000, "ab" * 999, letters]
    )


@pytest.mark.parametrize(("part_bytes", "reach"), [(1, 1), (7, 1), (23, 1), (64, 3)])
def test_encoding_is_independent_of_chunk_boundaries(
    library, tokenizer, monkeypatch, part_bytes, reach
):
    monkeypatch.setattr(bpe, "_PART_BYTES", part_bytes)
    monkeypatch.setattr(bpe, "_TOKENS_BESIDE_SEAM", reach)
    rng = Random(4)
    texts = ["<|endoftext|>" * 9, "ÃÂ" * 500]
    for fragments in (
        "ab",
        "etaoins",
        "01",
        "-=*._",
        "中文的é",
        ["inter", "nation", "al", "ly"],
    ):
        for max_repeats in (1, 3, 150) * 20:
            sampled = rng.choices(fragments, k=60)
            texts.append(
                "".join(fragment * rng.randint(1, max_repeats) for fragment in sampled)
            )
    assert_encoding_matches(library, tokenizer, texts)


def test_long_word_needs_few_merge_iterations(tokenizer, monkeypatch):
    calls, original_ranks = [], bpe.Tokenizer._ranks
    monkeypatch.setattr(
        bpe.Tokenizer, "_ranks", lambda *args: calls.append(1) or original_ranks(*args)
    )
    ((_, batch),) = iter_text_batches(
        pa.array(["".join(Random(5).choices("etaoinshrdlu", k=50_000))])
    )
    tokenizer.encode(batch)
    assert len(calls) < 200


def test_round_trip_preserves_text(spark, library, tokenizer):
    expected = collect_sorted_rows(
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    docs = documents(spark, EDGE_CASE_ROWS)
    encoded_df = docs.select("doc_id", bpe.encode("text", tokenizer).alias("ids"))
    assert (
        collect_sorted_rows(
            encoded_df.withColumn("decoded", bpe.decode("ids", tokenizer))
        )
        == expected
    )
    assert collect_sorted_rows(bpe.round_trip(docs, tokenizer)) == expected


def test_decoding_arbitrary_ids_matches_reference(library, tokenizer):
    rng = Random(3)
    token_ids = [*range(100, 260), 50_256, 60_000, 8582, 447]
    id_lists = [rng.choices(token_ids, k=rng.randrange(6)) for _ in range(3000)]
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert tokenizer.decode(pa.array(id_lists)).to_pylist() == expected


def test_decode_skips_null_and_invalid_ids(spark, tokenizer):
    ids_df = spark.sql("VALUES (array(64, NULL, -1)), (NULL) AS lists(ids)")
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", tokenizer)).collect()
    ] == ["a", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
