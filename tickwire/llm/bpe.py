"""Byte-level BPE encoding and decoding, with merges vectorised across words.

The symbols of all distinct words in a batch are stored in one flat array. In each round, every word
merges its lowest-ranked pair, with ranks looked up by binary search over the sorted pair keys. The
number of rounds is therefore set by the word that needs the most, regardless of how many words the
batch has. No shuffle is required.

A very long word would take thousands of rounds, so it is merged in chunks and then re-merged around
the split points. The result is exact: a token sequence is a word's encoding if every adjacent pair
is the encoding of its concatenation. See Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickwire.llm import arrays
from tickwire.llm.texts import (
    TextBatch,
    make_nondeterministic_udf,
    map_texts,
    apply_text_udf,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max

# Larger batches contain more duplicate words, and each distinct word is encoded only once.
_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20

_PART_BYTES = 64
_TOKENS_BESIDE_SEAM = 3


@dataclass(frozen=True)
class Tokenizer:
    """Array-backed byte-level BPE tokenizer.

    The last entry of ``pair_ranks`` is a sentinel for pairs that have no merge rule.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file; by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(settings)
        vocab = settings["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        added_ids = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in added_ids.items()}
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        merges = settings["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        keys = left * len(tokens) + right
        ranks = np.argsort(keys)
        return cls(
            tokens=pa.array(tokens, pa.large_binary()),
            byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
            pair_keys=keys[ranks],
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged_ids=merged.astype(np.int32),
            added_ids=added_ids,
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        bounds = self._word_bounds(texts)
        words = arrays.to_binary_array(texts.data, bounds).dictionary_encode()
        ids, offsets = arrays.flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return ids, offsets[np.searchsorted(bounds, texts.offsets)]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids, offsets = arrays.flatten_lists(id_lists)
        is_unknown = (ids < 0) | (ids >= len(self.tokens))
        data, bounds = arrays.flatten_bytes(
            self.tokens.take(pa.array(ids, mask=is_unknown))
        )
        byte_strings = arrays.to_binary_array(data, bounds[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _word_bounds(self, texts: TextBatch) -> np.ndarray:
        """Pre-tokenize the texts and return word offsets. Each added token is a single word."""
        content = texts.data.tobytes()
        spans = np.array(self._added_spans(content, texts.offsets), np.int64).reshape(
            -1, 2
        )
        is_word_start = _find_word_starts(
            TextBatch(texts.data, np.union1d(texts.offsets, spans)), content
        )
        for start, stop in spans:
            is_word_start[start + 1 : stop] = False
        return np.flatnonzero(is_word_start)

    def _added_spans(
        self, content: bytes, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        found_tokens = sorted(
            (token for token in self.added_ids if token in content), reverse=True
        )
        if not found_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. A merged symbol stays at the position of its first byte."""
        data, offsets = arrays.flatten_bytes(words)
        symbol_ids = self.byte_ids[data]
        for token, token_id in self.added_ids.items():
            if (word_index := words.index(token).as_py()) >= 0:
                symbol_ids[offsets[word_index] : offsets[word_index + 1]] = -1
                symbol_ids[offsets[word_index]] = token_id
        is_word_start = np.zeros(len(data), bool)
        is_word_start[offsets[:-1]] = True
        symbol_ids = self._merge_in_parts(
            symbol_ids, is_word_start, _find_split_points(symbol_ids, offsets)
        )
        positions = np.flatnonzero(symbol_ids >= 0)
        return arrays.to_list_array(
            symbol_ids[positions], np.searchsorted(positions, offsets)
        )

    def _merge_in_parts(
        self,
        unmerged_ids: np.ndarray,
        is_word_start: np.ndarray,
        split_points: np.ndarray,
    ) -> np.ndarray:
        """Merge each chunk independently, then re-merge a window around each split point.

        If a window's first or last token changes, that edge becomes a new split point and is
        re-merged with twice the radius.
        """
        is_chunk_start = is_word_start.copy()
        is_chunk_start[split_points] = True
        symbol_ids = self._merge(unmerged_ids, is_chunk_start)
        radius = _TOKENS_BESIDE_SEAM
        while len(split_points):
            bounds = np.append(np.flatnonzero(symbol_ids >= 0), len(symbol_ids))
            start, stop = _merge_ranges(
                np.searchsorted(bounds, split_points), radius, len(bounds) - 1
            )
            offsets = arrays.lengths_to_offsets(bounds[stop] - bounds[start])
            positions = (
                np.arange(offsets[-1])
                + (bounds[start] - offsets[:-1])[arrays.offsets_to_row_indices(offsets)]
            )
            is_chunk_start = is_word_start[positions]
            is_chunk_start[offsets[:-1]] = True

            edge_positions = bounds[np.r_[start, stop - 1]]
            old_edge_ids = symbol_ids[edge_positions]
            symbol_ids[positions] = self._merge(unmerged_ids[positions], is_chunk_start)
            split_points = np.sort(
                bounds[np.r_[start, stop]][symbol_ids[edge_positions] != old_edge_ids]
            )
            split_points = split_points[~np.append(is_word_start, True)[split_points]]
            radius = 2 * radius
        return symbol_ids

    def _merge(self, symbol_ids: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Run merge rounds until no word has a mergeable pair. Empty positions hold -1."""
        positions = np.flatnonzero(symbol_ids >= 0)
        symbols = symbol_ids[positions]
        is_word_start = is_word_start[positions]
        ranks = np.empty(len(symbols), np.int32)
        stale_indices = np.arange(len(symbols))
        result = np.full_like(symbol_ids, -1)
        while len(symbols):
            ranks[stale_indices] = _NO_MERGE
            stale_indices = stale_indices[
                ~np.append(is_word_start, True)[stale_indices + 1]
            ]
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )

            word_starts = np.flatnonzero(is_word_start)
            lengths = np.diff(word_starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            is_active = min_ranks != _NO_MERGE
            done_indices = np.flatnonzero(~is_active)
            result[positions[done_indices]] = symbols[done_indices]

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            ranks = ranks[active_indices]
            positions = positions[active_indices]
            is_word_start = is_word_start[active_indices]
            stale_indices = np.flatnonzero(ranks < 0)
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Most pairs repeat, so they are deduplicated first."""
        keys = pa.array(
            left.astype(np.int64) * len(self.tokens) + right
        ).dictionary_encode()
        key_indices = arrays.find_sorted(self.pair_keys, keys.dictionary.to_numpy())
        return self.pair_ranks[key_indices][keys.indices.to_numpy()]


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text to token ids without truncation. Null or empty text gives an empty array.

    No special tokens are added, but any that appear in the text are encoded to their own ids.
    """
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    def encode_batch(texts: TextBatch) -> pa.Array:
        return arrays.to_list_array(*broadcast_tokenizer.value.encode(texts))

    return apply_text_udf(text, encode_batch, "array<int>", _BATCH_BYTES)


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text, including special tokens. A null array gives an empty string."""
    broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().to_numpy()
        filled_ids = arrays.to_list_array(
            id_lists.flatten().fill_null(-1), arrays.lengths_to_offsets(lengths)
        )
        batches = arrays.iter_batch_slices(lengths, _BATCH_TOKENS)
        return pa.concat_arrays(
            [broadcast_tokenizer.value.decode(filled_ids[batch]) for batch in batches]
        )

    return make_nondeterministic_udf(decode_batch, "string")(F.coalesce(ids, F.array()))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id``, its token ``ids`` and the text ``decoded`` from them.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task instead of
    two. Duplicate rows and rows with a null id are kept, and empty input gives empty output.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: TextBatch) -> dict[str, pa.Array]:
        ids = arrays.to_list_array(*broadcast_tokenizer.value.encode(texts))
        return {"ids": ids, "decoded": broadcast_tokenizer.value.decode(ids)}

    return map_texts(
        docs, encode_and_decode, "ids array<int>, decoded string", _BATCH_BYTES
    )


def _find_word_starts(texts: TextBatch, content: bytes) -> np.ndarray:
    """Return a mask of the byte-level pre-tokenizer's word starts, plus a trailing end marker.

    A word is a run of characters of the same class. Unless it ends the text, a whitespace run has
    its last character split off, which is prefixed to the next word if it is a space. Contractions
    take precedence over these rules.
    """
    classes = texts.classes(_get_character_class)
    is_word_start = texts.run_starts(classes)
    follows_space = np.zeros_like(is_word_start)
    follows_space[1:] = is_word_start[1:] & (classes == _SPACE)
    follows_space[texts.offsets] = False
    is_last_space = follows_space[1:]
    is_word_start[1:] &= ~(is_last_space & (texts.data == ord(" ")))
    is_word_start[:-1] |= is_last_space & (texts.data < 128)
    multibyte_ends = np.flatnonzero(is_last_space & (texts.data >= 128))
    is_word_start[
        np.where(
            texts.data[multibyte_ends - 1] >= 0xC0,
            multibyte_ends - 1,
            multibyte_ends - 2,
        )
    ] = True

    spans = [match.span() for match in _CONTRACTIONS.finditer(content)]
    start, stop = np.array(spans, np.int64).reshape(-1, 2).T
    is_contraction = is_word_start[start] & (
        stop <= texts.offsets[np.searchsorted(texts.offsets, start, "right")]
    )
    is_word_start[start[is_contraction] + 1] = False
    is_word_start[stop[is_contraction]] = True
    return is_word_start


@cache
def _get_character_class(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_split_points(symbol_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return evenly spaced positions at which to split long words, never inside an added token."""
    positions = np.arange(0, len(symbol_ids), _PART_BYTES)
    offset_in_word = (
        positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
    )
    return positions[(offset_in_word >= _PART_BYTES) & (symbol_ids[positions] >= 0)]


def _merge_ranges(
    centres: np.ndarray, radius: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of ranges around sorted centres, merging any that touch."""
    is_first = np.append(True, np.diff(centres) > 2 * radius)
    is_last = np.roll(is_first, -1)
    return np.maximum(centres[is_first] - radius, 0), np.minimum(
        centres[is_last] + radius, end
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting from the left."""
    indices = np.arange(len(positions))
    is_run_start = arrays.run_starts(positions - indices)
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) & 1 == 0]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _validate_byte_level_bpe(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or settings["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
