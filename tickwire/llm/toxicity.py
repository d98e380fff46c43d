"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Abusive text often names groups of people, so a plain classifier learns to flag the names
themselves. Here the identity terms in labelled sentences are swapped for others, and the squared
change in the logit is added to the loss (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).

The model is a logistic regression on the presence of terms: words and their stems. Weights are
non-negative, so padding abusive text with harmless text cannot lower its score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.evaluation import constant_array
from tickwire.llm import arrays
from tickwire.llm.logistic import fit_logistic, sigmoid
from tickwire.llm.sampling import (
    filter_binary_labels,
    sample_by_hash,
    join_labelled_texts,
)
from tickwire.llm.texts import TextBatch, TokenizedTexts, apply_text_udf
from tickwire.sources.scratch import checkpoint_dataframe

THRESHOLD = 0.5
MAX_EXAMPLES_PER_LABEL = 10_000
MAX_TERMS = 10_000
COUNTERFACTUAL_WEIGHT = 1.0

# Neutral English identity terms covering gender and orientation, religion, origin, age and ability.
IDENTITY_TERMS = tuple("""
    women men female male transgender nonbinary gay lesbian bisexual queer heterosexual
    christian catholic protestant jewish muslim hindu buddhist sikh atheist
    african american arab asian european hispanic latino black white indigenous immigrant refugee
    young elderly blind deaf disabled autistic
    """.split())

_STEM_LENGTHS = (3, 5)
_SWAPS_PER_MENTION = 4
_LASSO, _RIDGE = 0.5, 0.1

# Critical value of the G-test at p = 0.001 (chi-squared with one degree of freedom).
_MIN_CHI_SQUARED = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose terms raise the logit from ``intercept``. Stems end in a hyphen."""

    terms: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores lowest."""
        vocabulary = pa.array(self.terms, pa.large_string())

        def score_batch(texts: TextBatch) -> pa.Array:
            term_ids, offsets = _extract_known_terms(texts, vocabulary)
            logits = np.bincount(
                arrays.offsets_to_row_indices(offsets),
                self.weights[term_ids],
                len(texts),
            )
            return pa.array(sigmoid(self.intercept + logits))

        return apply_text_udf(text, score_batch, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 1 (toxic) or 0 in ``labels``.

    Samples at most ``max_examples_per_label`` per class and gives both classes equal total weight.
    Spark selects the ``max_terms`` terms most strongly associated with toxicity, and only term ids
    are collected to the driver for the fit. Rows with a null id or label are ignored, and duplicate
    texts count once. If there are no toxic examples, every score is 0.
    """
    toxic_labels, clean_labels = (
        sample_by_hash(
            filter_binary_labels(labels).filter(condition),
            "doc_id",
            max_examples_per_label,
        )
        for condition in ("label = 1", "label = 0")
    )
    examples = checkpoint_dataframe(
        join_labelled_texts(docs, toxic_labels.union(clean_labels)).distinct()
    )
    identities = [term.lower() for term in identity_terms]
    terms = list(
        dict.fromkeys([*_select_toxic_terms(examples, max_terms), *identities])
    )

    table = examples.select(
        "label", _encode_term_ids("text", terms).alias("terms")
    ).toArrow()
    is_toxic = table["label"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel([], np.empty(0), -np.inf)
    positive_weight = max(len(is_toxic) - is_toxic.sum(), 1) / is_toxic.sum()
    class_weight = F.when(F.col("label") == 1, float(positive_weight)).otherwise(1.0)
    weighted_examples = examples.select(
        "text", (counterfactual_weight * class_weight).alias("weight")
    )
    weights, intercept = fit_logistic(
        _build_inverted_index(table["terms"], len(terms)),
        is_toxic,
        lasso=_LASSO,
        ridge=_RIDGE,
        importance=np.where(is_toxic, positive_weight, 1.0),
        coupling=(
            _compute_counterfactual_penalty(weighted_examples, identities, terms)
            if counterfactual_weight
            else None
        ),
        lowest_weight=0.0,
    )
    nonzero_ids = np.flatnonzero(weights)
    return ToxicityModel(
        [terms[term_id] for term_id in nonzero_ids], weights[nonzero_ids], intercept
    )


def generate_counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    """Pair each ``sentence`` containing an identity term with ``swapped`` versions using others.

    These two columns replace the ``text`` column.
    """
    candidates = constant_array(identity_terms, "string")
    mention_pattern = rf"\b({'|'.join(map(re.escape, identity_terms))})\b"
    sentences = F.split(F.lower("text"), r"[.!?\n]+")
    mentioned_terms = F.array_distinct(
        F.regexp_extract_all("sentence", F.lit(mention_pattern))
    )
    swap_index = F.pmod(
        F.xxhash64("sentence", "term", "swap"), F.lit(max(len(identity_terms) - 1, 1))
    )
    replacement = F.get(
        F.array_remove(candidates, F.col("term")), swap_index.cast("int")
    )
    term_pattern = F.concat(F.lit(r"\b\Q"), "term", F.lit(r"\E\b"))
    return (
        examples.withColumn("sentence", F.explode(sentences))
        .withColumn("term", F.explode(mentioned_terms))
        .withColumn("swap", F.explode(F.sequence(F.lit(1), F.lit(_SWAPS_PER_MENTION))))
        .withColumn("swapped", F.regexp_replace("sentence", term_pattern, replacement))
        .drop("text", "term", "swap")
    )


def _compute_counterfactual_penalty(
    examples: DataFrame, identities: Sequence[str], terms: Sequence[str]
) -> dict[int, Counter]:
    """Return the weighted sum of squared logit changes over all swaps, as a quadratic form.

    A swap changes only the terms of two identities, so the number of identities bounds the number
    of distinct changes collected to the driver.
    """
    penalty: dict[int, Counter] = defaultdict(Counter)
    if len(identities) < 2:
        return penalty
    pairs = generate_counterfactual_pairs(examples, identities).select(
        "weight",
        _encode_term_ids("sentence", terms).alias("before"),
        _encode_term_ids("swapped", terms).alias("after"),
    )
    changes = pairs.groupBy(
        F.array_except("before", "after"), F.array_except("after", "before")
    )
    for removed_ids, added_ids, weight in changes.sum("weight").collect():
        delta = dict.fromkeys(removed_ids, -1) | dict.fromkeys(added_ids, 1)
        for term_id, sign in delta.items():
            for other_id, other_sign in delta.items():
                penalty[term_id][other_id] += (
                    2 * weight / _SWAPS_PER_MENTION * sign * other_sign
                )
    return penalty


def _select_toxic_terms(examples: DataFrame, limit: int) -> list[str]:
    """Return the terms significantly overrepresented in toxic examples, ranked by G statistic."""
    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < num_toxic < num_examples:
        return []
    doc_freq = F.col("held")
    toxic_freq = F.col("hits")
    toxic_rate = num_toxic / num_examples
    observed_and_expected = [
        (toxic_freq, doc_freq * toxic_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)),
        (num_toxic - toxic_freq, (num_examples - doc_freq) * toxic_rate),
        (
            num_examples - num_toxic - doc_freq + toxic_freq,
            (num_examples - doc_freq) * (1 - toxic_rate),
        ),
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        for observed, expected in observed_and_expected
    )
    ranked_terms = (
        examples.select(
            "label",
            apply_text_udf("text", _extract_all_terms, "array<string>").alias("terms"),
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("held"), F.sum("label").alias("hits"))
        .filter(
            (toxic_freq > doc_freq * toxic_rate) & (g_statistic >= _MIN_CHI_SQUARED)
        )
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in ranked_terms.limit(limit).collect()]


def _encode_term_ids(text: str, terms: Sequence[str]) -> Column:
    vocabulary = pa.array(terms, pa.large_string())

    def encode_batch(texts: TextBatch) -> pa.Array:
        return arrays.to_list_array(*_extract_known_terms(texts, vocabulary))

    return apply_text_udf(text, encode_batch, "array<int>")


def _build_inverted_index(
    term_lists: pa.ChunkedArray, num_terms: int
) -> list[np.ndarray]:
    """Return, for each term, the indices of the examples that contain it."""
    term_ids, offsets = arrays.flatten_lists(term_lists)
    example_indices = arrays.offsets_to_row_indices(offsets)[
        np.argsort(term_ids, kind="stable")
    ]
    return np.split(
        example_indices, np.cumsum(np.bincount(term_ids, minlength=num_terms))
    )[:-1]


def _extract_all_terms(texts: TextBatch) -> pa.Array:
    words = texts.words()
    terms = _expand_with_stems(words).dictionary_encode()
    term_ids, offsets = _collect_distinct_term_ids(words, terms.indices)
    return arrays.to_list_array(
        terms.dictionary.take(term_ids).cast(pa.string()), offsets
    )


def _extract_known_terms(
    texts: TextBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return _collect_distinct_term_ids(
        words, pc.index_in(_expand_with_stems(words), vocabulary)
    )


def _expand_with_stems(words: TokenizedTexts) -> pa.Array:
    """Return the distinct words, then their stems of each length (null if a word is too short)."""
    word_lengths = pc.utf8_length(words.distinct)
    terms = [words.distinct]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words.distinct, stem_length, 2**31 - 1, "-")
        terms.append(pc.if_else(pc.greater(word_lengths, stem_length), stems, None))
    return pa.concat_arrays(terms)


def _collect_distinct_term_ids(
    words: TokenizedTexts, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term ids and their offsets, given the ids of words and stems."""
    text_indices = arrays.offsets_to_row_indices(words.offsets)
    pair_chunks = []
    for id_lookup in np.split(
        term_ids.fill_null(-1).to_numpy(), 1 + len(_STEM_LENGTHS)
    ):
        token_term_ids = id_lookup[words.codes]
        positions = np.flatnonzero(token_term_ids >= 0)
        pair_chunks.append(text_indices[positions] << 32 | token_term_ids[positions])
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[arrays.run_starts(pairs)]
    return pairs.astype(np.int32), np.searchsorted(
        pairs, np.arange(len(words.offsets)) << 32
    )
