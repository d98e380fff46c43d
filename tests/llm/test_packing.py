"""Tests for sequence packing: dominance reduction, best-fit decreasing and token placement."""

import struct
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, combinations
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    documents,
    generate_text,
)
from tickwire.llm.bin_plans import BinGroup, best_fit_decreasing, reduce_by_dominance
from tickwire.llm.packing import pack_documents, pack_pieces, build_sequences

CAPACITY = 30


@cache
def fewest_bins(items: tuple[int, ...]) -> int:
    if not items:
        return 0
    first, *rest = items
    return 1 + min(
        fewest_bins(tuple(sorted((Counter(rest) - Counter(subset)).elements())))
        for size in range(len(items))
        for subset in combinations(rest, size)
        if first + sum(subset) <= CAPACITY
    )


def expand_bin_contents(plan):
    bin_contents = (content for content, count in plan for _ in range(count))
    return [list(Counter(dict(content)).elements()) for content in bin_contents]


def test_dominance_reduction_preserves_optimality():
    rng, bin_size_counts = Random(1), Counter()
    for _ in range(600):
        items = [rng.randint(3, rng.choice([16, 28])) for _ in range(8)]
        fixed_groups, remaining_counts = reduce_by_dominance(Counter(items), CAPACITY)
        bins, remaining_items = expand_bin_contents(fixed_groups), sorted(
            Counter(remaining_counts).elements()
        )
        assert sorted(sum(bins, remaining_items)) == sorted(items)
        assert all(sum(content) <= CAPACITY for content in bins)
        assert len(bins) + fewest_bins(tuple(remaining_items)) == fewest_bins(
            tuple(sorted(items))
        )
        bin_size_counts.update(map(len, bins))
    assert bin_size_counts.keys() == {1, 2, 3}


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = Random(2)
    for _ in range(200):
        items, bin_loads = rng.choices(rng.sample(range(1, CAPACITY + 1), 6), k=60), []
        for item in sorted(items, reverse=True):
            bin_loads = sorted([*filter(None, bin_loads), 0], reverse=True)
            bin_loads[
                next(n for n, load in enumerate(bin_loads) if load + item <= CAPACITY)
            ] += item
        planned_bins = expand_bin_contents(
            best_fit_decreasing(Counter(items), CAPACITY)
        )
        assert sorted(map(sum, planned_bins)) == sorted(filter(None, bin_loads))


def test_plan_size_is_independent_of_corpus_size():
    assert reduce_by_dominance({20: 10**12, 10: 10**12 + 1}, CAPACITY) == (
        [BinGroup(((20, 1), (10, 1)), 10**12), BinGroup(((10, 1),), 1)],
        {},
    )
    rng = Random(3)
    length_counts = {length: rng.randrange(10**12) for length in range(1, 1025)}
    assert len(best_fit_decreasing(length_counts, 1024)) < 3 * 1024


def test_packs_every_token_exactly_once_without_gaps(spark, library, tokenizer):
    rng = Random(4)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(rng, rng.randrange(900))) for n in range(10, 90)),
    ]
    rows += [(100 + n, " a" * n) for n in (1022, 1023, 1024, 2047)]
    expected = []
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            piece_ids = ids[max(end - 1024, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(piece_ids),
                    len(piece_ids),
                    checksum,
                    piece_ids,
                )
            )

    packed_df = pack_documents(documents(spark, rows), tokenizer)
    pieces = packed_df.orderBy("offset").collect()
    assert collect_sorted_rows(piece[:6] for piece in pieces) == collect_sorted_rows(
        expected
    )
    sequences = build_sequences(packed_df).collect()
    for sequence in sequences:
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= 1024
        assert sequence.ids == [
            token for piece in sequence_pieces for token in piece.ids
        ]
    assert len(sequences) <= 1.03 * sum(piece.length for piece in pieces) / 1024


@pytest.mark.parametrize(
    ("length", "expected"), [("5", 40), ("id % 5 + 1", 24), ("2", 20)]
)
def test_full_and_partial_pieces_get_distinct_sequence_ids(spark, length, expected):
    pieces_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS doc_id", f"bigint({length}) AS length"
    )
    sequence_lengths = (
        pack_pieces(pieces_df, 5).groupBy("sequence_id").sum("length").collect()
    )
    assert (
        len(sequence_lengths) == expected
        and max(total for _, total in sequence_lengths) <= 5
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 5"):
        pack_pieces(spark.range(1, 9).selectExpr("id AS doc_id", "id AS length"), 5)
