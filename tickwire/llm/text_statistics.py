"""Language-agnostic document statistics for separating prose from low-quality text."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickwire.llm import arrays
from tickwire.llm.texts import TextBatch, TokenizedTexts, apply_text_udf

STATISTICS = (
    "words",
    "mean_word_length",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "doubled_word_share",
    "lines",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

_LINE_BREAK, _SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(7)
_MAX_SHORT_WORD_LENGTH = 3

# Sentence-ending punctuation, and the other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?。！？"
_PROSE_PUNCTUATION = _SENTENCE_TERMINATORS + ",;:'\"()-‘’“”«»、，"


def compute_text_statistics(text: Column | str = "text") -> Column:
    """Return a struct column of the ``STATISTICS``, which are all 0 for a null or empty text.

    Words are split on whitespace and empty lines are ignored. Character class shares are
    fractions of the text's length in bytes.
    """
    fields = ", ".join(f"{name} double" for name in STATISTICS)
    return apply_text_udf(text, _compute_batch_statistics, f"struct<{fields}>")


def _compute_batch_statistics(texts: TextBatch) -> pa.Array:
    classes = texts.classes(_classify_character)
    words = texts.runs(classes > _SPACE)
    lines = texts.runs(classes != _LINE_BREAK)
    byte_counts, word_counts, line_counts = (
        np.diff(part.offsets) for part in (texts, words, lines)
    )
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    distinct_word_counts, top_word_counts = _count_distinct_and_most_common(words)
    is_doubled = ~(
        arrays.run_starts(words.codes)
        | arrays.run_starts(arrays.offsets_to_row_indices(words.offsets))
    )
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.distinct), -1)
    has_terminator = np.asarray(pc.is_in(last_chars, pa.array(_SENTENCE_TERMINATORS)))[
        lines.codes
    ]
    ratios_by_name = {
        "words": (word_counts, 1),
        "mean_word_length": (_sum_per_text(words, word_lengths), word_counts),
        "short_word_share": (
            _sum_per_text(words, word_lengths <= _MAX_SHORT_WORD_LENGTH),
            word_counts,
        ),
        "repeated_word_share": (word_counts - distinct_word_counts, word_counts),
        "top_word_share": (top_word_counts, word_counts),
        "doubled_word_share": (_sum_per_text(words, is_doubled), word_counts),
        "lines": (line_counts, 1),
        "words_per_line": (word_counts, line_counts),
        "repeated_line_share": (
            line_counts - _count_distinct_and_most_common(lines)[0],
            line_counts,
        ),
        "finished_line_share": (_sum_per_text(lines, has_terminator), line_counts),
        "lower_case_share": (texts.count(classes == _LOWER), byte_counts),
        "upper_case_share": (texts.count(classes == _UPPER), byte_counts),
        "digit_share": (texts.count(classes == _DIGIT), byte_counts),
        "punctuation_share": (texts.count(classes == _PUNCTUATION), byte_counts),
        "symbol_share": (texts.count(classes == _SYMBOL), byte_counts),
    }
    ratios = (ratios_by_name[name] for name in STATISTICS)
    return pa.StructArray.from_arrays(
        [num / np.maximum(denom, 1) for num, denom in ratios], STATISTICS
    )


def _sum_per_text(tokens: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    return np.diff(arrays.lengths_to_offsets(values)[tokens.offsets])


def _count_distinct_and_most_common(
    tokens: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct tokens and the count of its most common token."""
    pairs = np.sort(arrays.offsets_to_row_indices(tokens.offsets) << 32 | tokens.codes)
    starts = np.flatnonzero(arrays.run_starts(pairs))
    max_counts = np.zeros(len(tokens.offsets) - 1, np.int64)
    np.maximum.at(max_counts, pairs[starts] >> 32, np.diff(starts, append=len(pairs)))
    return np.diff(np.searchsorted(starts, tokens.offsets)), max_counts


@cache
def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character in "\n\r" else _SPACE
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )
