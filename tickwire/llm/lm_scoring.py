"""Distributed stupid-backoff language model scoring, without loading the model into memory.

See Brants et al., "Large Language Models in Machine Translation", 2007. For each n-gram length:

1. Explode the documents into n-grams, keyed by a 64-bit hash.
2. Aggregate the n-grams into a count table, bucketed by that hash.
3. Join the exploded n-grams to the count table, bucket by bucket.

The counts are then joined back to the documents and the word scores are summed. One Spark row per
n-gram would shuffle many times the corpus size, so documents are grouped into blocks and each row
stores the distinct n-grams of one (block, bucket) pair as compressed columns. This also avoids hot
keys: even the most frequent n-gram has only one entry per block.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwire.llm import arrays
from tickwire.llm.texts import iter_text_batches, sanitize_text
from tickwire.operators.frames import union_with_label
from tickwire.schemas import DOUBLE, LONG, columns
from tickwire.session import get_shuffle_partitions, switched_on
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.shipping import distribute_package

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

BLOCK_BYTES = 6 << 20
WORDS_PER_BUCKET = 1 << 20

_WORDS_SCHEMA = "offsets binary, vocabulary binary, codes binary, words bigint"
_NGRAMS_SCHEMA = "bucket bigint, block bigint, keys binary, counts binary"
_COUNTS_SCHEMA = "bucket bigint, keys binary, counts binary"
_JOINED_SCHEMA = "block bigint, bucket bigint, counts binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class NgramCounts:
    """One count table per n-gram length, starting at 1, and the corpus size in ``words``.

    The tables are ordinary DataFrames with one row per bucket, so they can be saved and reloaded.
    """

    tables: Sequence[DataFrame]
    buckets: int
    words: int


def count_ngrams(
    docs: DataFrame, order: int = NGRAM_ORDER, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words. N-grams never cross document boundaries."""
    return _build_count_tables(_tokenize_blocks(docs, block_bytes), order, min_count=1)[
        1
    ]


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents against the n-gram counts of another corpus.

    Words are lowercased alphanumeric runs. A word's score is the count of its longest known n-gram
    divided by the count of that n-gram's context, multiplied by ``backoff`` for each context word
    dropped. An out-of-vocabulary word backs off once more and is given a count of 1.

    Returns ``doc_id``, ``n_words``, ``unknown_words``, ``log10_score`` and ``perplexity`` for every
    input row, including duplicates and rows with a null id. A text that is null or has no words
    gets a score of 0 and a null perplexity.
    """
    blocks = _tokenize_blocks(docs, block_bytes)
    joined = [
        _join(_explode_ngrams(blocks, length, counts.buckets), table)
        for length, table in enumerate(counts.tables, 1)
    ]
    return _score_blocks(blocks, joined, counts.words, backoff, leave_out=False)


def score_leave_one_out(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row like ``score_documents``, using the n-gram counts of all other rows.

    A model trained on a document knows all of its n-grams and would rank gibberish highest, so each
    row's own counts are subtracted. Singleton n-grams then always have a count of 0, so they are
    pruned from the count tables without affecting any score.
    """
    blocks = _tokenize_blocks(docs, block_bytes)
    exploded, counts = _build_count_tables(blocks, order, min_count=2)
    joined = list(map(_join, exploded, counts.tables))
    return _score_blocks(blocks, joined, counts.words, backoff, leave_out=True)


def _tokenize_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize the texts once, checkpointing to keep the document-to-block assignment stable."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], block_bytes):
                words = texts.words()
                word_bytes = words.distinct.view(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                )
                vocabulary = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)
                block = {
                    "doc_ids": arrays.to_list_array(
                        batch["doc_id"][rows], [0, len(texts)]
                    ),
                    "offsets": [_pack(words.offsets)],
                    "vocabulary": [_pack(vocabulary)],
                    "codes": [_pack(words.codes)],
                    "words": [len(words.codes)],
                }
                yield pa.record_batch(block)

    distribute_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, {_WORDS_SCHEMA}"
    encoded = docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        encode_blocks, schema
    )
    return checkpoint_dataframe(
        encoded.withColumn("block", F.monotonically_increasing_id())
    )


def _explode_ngrams(blocks: DataFrame, length: int, num_buckets: int) -> DataFrame:
    """Return the distinct n-grams of ``length`` and their counts, one row per block and bucket."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            _, hashes = next(islice(_Block.of(row).ngrams(), length - 1, None))
            keys, counts = np.unique(hashes, return_counts=True)
            bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int64)
            starts = np.flatnonzero(arrays.run_starts(bucket_ids))
            if len(starts):
                ngrams = {
                    "bucket": bucket_ids[starts],
                    "block": pa.repeat(row["block"][0], len(starts)),
                    "keys": [_pack_sorted(part) for part in np.split(keys, starts[1:])],
                    "counts": [_pack(part) for part in np.split(counts, starts[1:])],
                }
                yield pa.record_batch(ngrams)

    return blocks.drop("doc_ids").mapInArrow(explode, _NGRAMS_SCHEMA)


def _build_count_tables(
    blocks: DataFrame, order: int, min_count: int
) -> tuple[list[DataFrame], NgramCounts]:
    """Return the exploded n-grams of each length and their count tables, pruned by ``min_count``."""

    def sum_counts(ngrams: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpack_sorted(part) for part in ngrams["keys"]])
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        counts = _unpack_all(ngrams["counts"])[sort_order]
        starts = np.flatnonzero(arrays.run_starts(keys))
        totals = np.add.reduceat(counts, starts)
        is_frequent = totals >= min_count
        packed = {
            "keys": [_pack_sorted(keys[starts[is_frequent]])],
            "counts": [_pack(totals[is_frequent])],
        }
        return pa.table({"bucket": ngrams["bucket"][:1], **packed})

    total_words = blocks.agg(F.sum("words")).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(blocks.sparkSession),
        math.ceil(total_words / WORDS_PER_BUCKET),
    )
    exploded = [
        _explode_ngrams(blocks, length, num_buckets) for length in range(1, order + 1)
    ]
    tables = [
        ngrams.groupBy("bucket").applyInArrow(sum_counts, _COUNTS_SCHEMA)
        for ngrams in exploded
    ]
    return exploded, NgramCounts(tables, num_buckets, total_words)


def _join(ngrams: DataFrame, table: DataFrame) -> DataFrame:
    """Look up each exploded n-gram in the count table, preserving order. Missing keys get 0."""

    def lookup_bucket(probe: pa.Table, lookup: pa.Table) -> pa.Table:
        keys = np.cumsum(_unpack_all(lookup["keys"]))
        counts = np.append(_unpack_all(lookup["counts"]), np.uint64(0))
        matched = (
            counts[arrays.find_sorted(keys, _unpack_sorted(part))]
            for part in probe["keys"]
        )
        packed = pa.array(map(_pack, matched), pa.binary())
        return pa.table(
            {"block": probe["block"], "bucket": probe["bucket"], "counts": packed}
        )

    # The hashes are by far the largest shuffle, so clean up its files before the next n-gram length.
    with switched_on(ngrams.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cogrouped = ngrams.groupBy("bucket").cogroup(table.groupBy("bucket"))
        joined = cogrouped.applyInArrow(lookup_bucket, _JOINED_SCHEMA)
    return checkpoint_dataframe(joined)


def _score_blocks(
    blocks: DataFrame,
    joined: Sequence[DataFrame],
    total_words: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    order = len(joined)

    def sum_per_document(row: pa.Table, block_counts: pa.Table) -> pa.Table:
        block, block_counts = _Block.of(row), block_counts.sort_by("bucket")
        counts = (
            _unpack_all(
                block_counts["counts"].filter(
                    block_counts["length"].to_numpy() == length
                )
            )
            for length in range(1, order + 1)
        )
        scores, is_unknown = block.word_scores(counts, total_words, backoff, leave_out)
        doc_indices = arrays.offsets_to_row_indices(block.offsets)
        doc_lengths = np.diff(block.offsets)
        totals = np.bincount(doc_indices, scores, len(doc_lengths)).astype(float)
        result = {
            "doc_id": row["doc_ids"][0].values,
            "n_words": doc_lengths,
            "unknown_words": np.bincount(
                doc_indices[is_unknown], minlength=len(doc_lengths)
            ),
            "log10_score": totals,
            "perplexity": pa.array(
                10 ** (-totals / np.maximum(doc_lengths, 1)), mask=doc_lengths == 0
            ),
        }
        return pa.table(result)

    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema = columns(
        doc_id=id_type,
        n_words=LONG,
        unknown_words=LONG,
        log10_score=DOUBLE,
        perplexity=DOUBLE,
    )
    all_counts = union_with_label("length", dict(enumerate(joined, 1)))
    by_block = blocks.groupBy("block").cogroup(all_counts.groupBy("block"))
    return by_block.applyInArrow(sum_per_document, schema)


class _Block(NamedTuple):
    """The concatenated word hashes of a block of documents, with each document's offset."""

    offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "_Block":
        words = _unpack(row["vocabulary"][0])[_unpack(row["codes"][0]).view(np.int64)]
        return cls(_unpack(row["offsets"][0]).view(np.int64), words)

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams of each length, starting at 1."""
        positions = np.arange(len(self.words)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )
        hashes = self.words
        for context_length in count():
            ends = np.flatnonzero(positions >= context_length)
            yield ends, hashes[ends]
            hashes = _mix_hashes(np.roll(hashes, 1)) + self.words

    def word_scores(
        self,
        counts: Iterable[np.ndarray],
        total_words: int,
        backoff: float,
        leave_out: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log10 score and out-of-vocabulary flag, given the counts per length."""
        doc_indices = arrays.offsets_to_row_indices(self.offsets)
        context_counts = total_words - np.diff(self.offsets)[doc_indices] * leave_out
        scores = 1 / np.maximum(context_counts, 1)
        is_unknown = np.ones(len(doc_indices), bool)
        for key_counts, (ends, hashes) in zip(counts, self.ngrams(), strict=False):
            ngram_counts = np.zeros(len(doc_indices), np.int64)
            ngram_counts[ends] = _lookup_counts(
                hashes, key_counts, doc_indices[ends] if leave_out else None
            )
            scores[ends] *= backoff
            np.divide(
                ngram_counts,
                np.maximum(context_counts, ngram_counts),
                out=scores,
                where=ngram_counts > 0,
            )
            is_unknown &= ngram_counts <= 0
            context_counts = np.roll(ngram_counts, 1)
        return np.log10(scores), is_unknown


def _lookup_counts(
    hashes: np.ndarray, counts: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the count for each hash, given the ``counts`` of the sorted distinct hashes.

    If ``doc_indices`` is given, occurrences within the same document are subtracted.
    """
    sort_order = np.argsort(hashes)
    key_indices = np.cumsum(arrays.run_starts(hashes[sort_order])) - 1
    sorted_counts = counts.view(np.int64)[key_indices]
    if doc_indices is not None:
        sort_order = np.sort(key_indices << 32 | sort_order) & 0xFFFFFFFF
        starts = np.flatnonzero(
            arrays.run_starts(key_indices << 32 | doc_indices[sort_order])
        )
        in_doc_counts = np.diff(starts, append=len(hashes))
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    result = np.empty_like(sorted_counts)
    result[sort_order] = sorted_counts
    return result


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its standard constants."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers as little-endian byte planes, omitting unused high bytes."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    payload = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(_unpack, column)])


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(packed))
