"""Vectorized processing of text batches stored as one flat array of UTF-8 bytes."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
)
from tickwire.sources.shipping import distribute_package

# Target batch size, which bounds a task's memory use. A text is never split across batches.
BATCH_BYTES = 2 << 20

# Overhead added to each text's size, so that batches of short texts are bounded too.
_BYTES_PER_TEXT = 256


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: ``codes`` index into ``distinct``; ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Valid UTF-8 texts concatenated into one byte array and delimited by ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points of all texts, and each text's offsets into them."""
        continuation_counts = self.count(self.data & 0xC0 == 0x80)
        return _decode_code_points(self.data), self.offsets - lengths_to_offsets(
            continuation_counts
        )

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return each byte's character class, calling ``classify`` once per distinct character."""
        ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        classes = np.frombuffer(bytearray(self.data).translate(ascii_table), np.uint8)
        non_ascii = np.flatnonzero(self.data >= 128)
        code_points = _decode_code_points(self.data[non_ascii])
        distinct = np.unique(code_points)
        lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
        lookup[distinct] = [classify(chr(code)) for code in distinct.tolist()]
        classes[non_ascii] = np.repeat(
            lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    def run_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of where each text or same-class byte run starts, plus an end sentinel."""
        starts = np.empty(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=starts[1:-1])
        starts[self.offsets] = True
        return starts

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, mask: np.ndarray) -> TokenizedTexts:
        """Tokenize each text into the contiguous runs of bytes selected by ``mask``."""
        bounds = np.flatnonzero(self.run_starts(mask))
        selected = np.flatnonzero(mask[bounds[:-1]])
        starts = bounds[selected]
        runs = to_binary_array(
            self.data[mask], lengths_to_offsets(bounds[selected + 1] - starts)
        )
        encoded = runs.dictionary_encode()
        distinct = encoded.dictionary.view(pa.large_string())
        return TokenizedTexts(
            distinct, encoded.indices.to_numpy(), np.searchsorted(starts, self.offsets)
        )

    def words(self) -> TokenizedTexts:
        """Tokenize each text into lowercased runs of Unicode letters, marks and numbers.

        Lowercasing happens after dictionary encoding, so ``distinct`` may contain duplicates.
        """
        tokens = self.runs(self.classes(_is_word_character).view(bool))
        return TokenizedTexts(
            pc.utf8_lower(tokens.distinct), tokens.codes, tokens.offsets
        )


def iter_text_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield consecutive row slices and their texts, in batches of about ``limit`` bytes."""
    data, offsets = flatten_bytes(texts)
    for row_slice in iter_batch_slices(np.diff(offsets) + _BYTES_PER_TEXT, limit):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield row_slice, TextBatch(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    text: Column | str,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of whole texts, returning a column of type ``return_type``."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch) for _, batch in iter_text_batches(texts, limit)]
        )

    return make_nondeterministic_udf(apply_in_batches, return_type)(sanitize_text(text))


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], dict],
    result_schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning ``doc_id`` and the ``result_schema`` columns.

    ``func`` returns a dict keyed by column name. Unlike ``apply_text_udf``, this yields each
    batch's results immediately, which matters when they are large.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"], limit):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], **func(texts)}
                )

    distribute_package(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {result_schema}"
    return docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        map_batches, schema
    )


def make_nondeterministic_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimizer will not inline into each expression that uses it."""
    distribute_package(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


@cache
def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"
