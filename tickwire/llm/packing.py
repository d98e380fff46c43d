"""Bin-pack tokenized documents into fixed-length sequences, splitting only oversized documents.

Planning needs only a histogram of piece lengths, which Spark aggregates to at most ``capacity``
rows. Dominance reduction fixes the provably optimal sequences and best-fit decreasing packs the
rest. Spark then ranks the pieces within each length and joins them to the planned slots, so the
packing is global and independent of how the corpus is partitioned.

A full-length piece is the trivial dominant set and forms its own sequence. It is assigned within
its partition, so less than one sequence's worth of tokens is shuffled per document.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwire.llm import arrays
from tickwire.llm.bin_plans import BinGroup, best_fit_decreasing, reduce_by_dominance
from tickwire.llm.bpe import Tokenizer
from tickwire.llm.texts import TextBatch, map_texts
from tickwire.operators.frames import from_values
from tickwire.schemas import LONG, columns
from tickwire.session import get_shuffle_partitions
from tickwire.sources.scratch import checkpoint_dataframe

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

_BATCH_BYTES = 4 << 20
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"
_SLOTS_SCHEMA = columns(
    length=LONG,
    first_rank=LONG,
    end_rank=LONG,
    first_sequence=LONG,
    each=LONG,
    first_offset=LONG,
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and pack into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; all pieces but the first are full-length.
    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (within the document),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (within the sequence). ``with_ids``
    adds the ``ids`` column that ``build_sequences`` requires; without it, no tokens are stored or
    shuffled.

    A null or empty text becomes the single token ``eos_id``. Every input row is packed, including
    duplicates and rows with a null id. Empty input produces empty output.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(texts: TextBatch) -> dict[str, pa.Array]:
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        return {
            "pieces": _split_documents(ids, np.diff(offsets) + 1, capacity, with_ids)
        }

    piece_schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    split_docs = map_texts(
        docs, tokenize_and_split, f"pieces array<struct<{piece_schema}>>", _BATCH_BYTES
    )
    return pack_pieces(split_docs.select("doc_id", F.inline("pieces")), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id`` and a ``length``.

    Lengths must be between 1 and ``capacity``. Sequence ids are unique but not consecutive.
    """
    salted = _salt_pieces(checkpoint_dataframe(pieces))
    counts = checkpoint_dataframe(salted.groupBy("length", "share").count())
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    histogram.pop(capacity, None)
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    plan = [*fixed_bins, *best_fit_decreasing(remaining, capacity)]

    is_full = F.col("length") == capacity
    # A retried task reads the same checkpointed rows, so the generated ids are deterministic.
    full_sequence_id = F.monotonically_increasing_id() + sum(
        group.count for group in plan
    )
    full_pieces = salted.filter(is_full).select("row.*", full_sequence_id, F.lit(0))
    return _assign_slots(
        _rank_within_length(salted.filter(~is_full), counts), plan
    ).union(full_pieces)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_documents(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int, with_ids: bool
) -> pa.Array:
    """Split the concatenated token ids into a list of pieces for each document."""
    doc_offsets = arrays.lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = arrays.offsets_to_row_indices(doc_offsets)
    piece_indices = np.arange(len(doc_indices)) - doc_offsets[doc_indices]
    lengths = np.where(
        piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
    )
    bounds = arrays.lengths_to_offsets(lengths)
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), bounds[1:-1])
    ]
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": bounds[:-1] - bounds[doc_offsets[doc_indices]],
        "length": lengths,
        "ids_crc32": np.array(checksums, np.int64),
    }
    if with_ids:
        fields["ids"] = arrays.to_list_array(ids, bounds)
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return arrays.to_list_array(pieces, doc_offsets)


def _assign_slots(ranked: DataFrame, plan: Iterable[BinGroup]) -> DataFrame:
    """Assign each piece to its planned slot by length and rank."""
    # Safe to broadcast: each length adds at most a few bin groups, so capacity bounds the size.
    slots = F.broadcast(
        from_values(ranked.sparkSession, _iter_slots(plan), _SLOTS_SCHEMA)
    )
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(slots, "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence") + F.call_function("div", slot_index, "each")
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_index % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def _iter_slots(plan: Iterable[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each piece length in each bin group."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for group in plan:
        offset = 0
        for length, pieces_per_bin in group.content:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_bin * group.count
            yield length, first_rank, next_rank[
                length
            ], first_sequence, pieces_per_bin, offset
            offset += pieces_per_bin * length
        first_sequence += group.count


def _salt_pieces(pieces: DataFrame) -> DataFrame:
    """Add a salt column, ``share``, to avoid skew when most pieces have the same length."""
    num_salts = F.lit(get_shuffle_partitions(pieces.sparkSession))
    key_columns = (name for name in ("doc_id", "piece") if name in pieces.columns)
    return pieces.select(
        "length",
        F.pmod(F.xxhash64(*key_columns), num_salts).alias("share"),
        F.struct("*").alias("row"),
    )


def _rank_within_length(salted: DataFrame, counts: DataFrame) -> DataFrame:
    """Assign a zero-based rank within each length, given the row counts per length and salt."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    salt_offsets = counts.withColumn("before", running_total - F.col("count"))
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("row")
    )
    return salted.join(salt_offsets, ["length", "share"]).select(
        "length", "row", (F.col("before") + rank_in_salt - 1).alias("rank")
    )
