"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs). A classifier for two similar
languages is trained on only those two, so its weights focus on the features that distinguish them.
Each classifier is trained in its own task, on hashed character n-grams of length one to three.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.llm import arrays
from tickwire.llm.logistic import sigmoid
from tickwire.llm.texts import (
    TextBatch,
    iter_text_batches,
    apply_text_udf,
    sanitize_text,
)
from tickwire.llm.tiles import repartition_and_group
from tickwire.operators.frames import from_values
from tickwire.operators.ranking import top_n_per_key
from tickwire.schemas import INT, LONG, TEXT, columns

UNDETERMINED = "und"
MAX_EXAMPLES_PER_CLASS = 500

# These limits cap the broadcast model at 128 MB.
MAX_LANGUAGES = 1000
MAX_CLASSIFIERS = 4096

# A prediction that is tied at either stage scores at most this value.
MIN_SCORE = 0.5

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 3
_BATCH_BYTES = 1 << 17
_PASSAGE_CHARACTERS = 60
_SVM_C = 10.0
_MAX_EPOCHS = 50
_LOGIT_PER_MARGIN = 4.0

# Knuth's constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one row of weights per pairwise classifier.

    ``machines`` holds the between-family classifiers first, then those within each family.
    """

    families: list[list[str]]
    machines: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the whole text's language ``lang_pred`` and a ``score`` from 0 to 1.

        The score increases with the smallest pairwise margins of the predicted family and language.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return_type = "struct<lang_pred string, score double>"
        return apply_text_udf(
            text,
            lambda texts: broadcast_model.value._identify(texts),
            return_type,
            _BATCH_BYTES,
        )

    def _identify(self, texts: TextBatch) -> pa.Array:
        features = _extract_features(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            family_weights, *language_weights, _ = np.split(
                self.machines, np.cumsum(_count_classifiers(self.families))
            )
            family_ids, family_scores = _vote_one_vs_one(
                features @ family_weights.T, len(self.families)
            )
            family_ids[~features.any(axis=1)] = -1
            for family_id, (languages, weights) in enumerate(
                zip(self.families, language_weights, strict=True)
            ):
                in_family = family_ids == family_id
                language_ids, language_scores = _vote_one_vs_one(
                    features[in_family] @ weights.T, len(languages)
                )
                labels[in_family] = np.array(languages, object)[language_ids]
                scores[in_family] = family_scores[in_family] * language_scores
        predictions = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples_per_side: int = MAX_EXAMPLES_PER_CLASS,
) -> LanguageModel:
    """Train a model on documents with a non-null ``lang`` and at least one letter in ``text``.

    Each classifier uses at most ``max_examples_per_side`` documents per class, sampled by a hash of
    ``doc_id``. A family's quota is split evenly among its languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang", F.xxhash64("doc_id").alias("lot"), sanitize_text("text").alias("text")
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    language_groups = _group_by_family(sorted(doc_counts), families)
    if (
        len(doc_counts) > MAX_LANGUAGES
        or sum(_count_classifiers(language_groups)) > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"{len(doc_counts)} languages in {len(language_groups)} families are too many"
        )

    doc_counts_df = from_values(
        spark, doc_counts.items(), columns(lang=TEXT, total=LONG)
    )
    is_sampled = F.pmod("lot", "total") < 2 * max_examples_per_side
    sampled_df = labelled_df.join(F.broadcast(doc_counts_df), "lang").filter(is_sampled)
    assignments = _assign_classifiers(language_groups, max_examples_per_side)
    assignments = from_values(
        spark, assignments, columns(lang=TEXT, contest=INT, side=INT, quota=INT)
    )
    examples_df = (
        top_n_per_key(
            sampled_df, ["lang"], [F.col("lot")], max_examples_per_side, "place"
        )
        .join(F.broadcast(assignments), "lang")
        .filter(F.col("place") <= F.col("quota"))
    )
    weights_df = repartition_and_group(examples_df, ["contest"]).applyInArrow(
        _train_classifier, "contest int, w array<float>"
    )
    weights, _ = arrays.flatten_lists(weights_df.toArrow().sort_by("contest")["w"])
    return LanguageModel(language_groups, weights.reshape(-1, 1 << _FEATURE_BITS))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for language in languages:
        languages_by_family[family_by_language.get(language, language)].append(language)
    return list(languages_by_family.values())


def _assign_classifiers(
    families: list[list[str]], max_examples_per_side: int
) -> Iterator[tuple[str, int, int, int]]:
    """Yield (language, classifier id, class label, example quota) for each classifier's languages."""
    language_pairs = (
        ([a], [b]) for languages in families for a, b in combinations(languages, 2)
    )
    for classifier_id, class_pair in enumerate(
        [*combinations(families, 2), *language_pairs]
    ):
        for label, languages in zip((1, -1), class_pair, strict=True):
            for language in languages:
                yield language, classifier_id, label, max(
                    1, max_examples_per_side // len(languages)
                )


def _train_classifier(examples: pa.Table) -> pa.Table:
    """Train one pairwise SVM, adding a short passage of each text so short inputs score fairly."""
    examples = examples.sort_by([("lot", "ascending"), ("text", "ascending")])
    texts = examples["text"].to_pylist()
    passages = [text[len(text) // 2 :][:_PASSAGE_CHARACTERS] for text in texts]
    training_texts = pa.array(texts + passages, pa.large_string())
    features = np.vstack(
        [
            _extract_features(batch)
            for _, batch in iter_text_batches(training_texts, _BATCH_BYTES)
        ]
    )
    weights = fit_linear_svm(features, np.tile(examples["side"].to_numpy(), 2))
    return pa.table({"contest": examples["contest"][:1], "w": [weights]})


def fit_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a soft-margin linear SVM without an intercept and return its weights.

    Feature rows must have an L2 norm of 1 or 0, and labels must be +1 or -1. Uses dual coordinate
    descent on the hinge loss (Hsieh et al., 2008).
    """
    gram_matrix = features @ features.T
    alphas = np.zeros(len(labels))
    margins = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        target_alphas = np.clip(alphas + 1 - labels * margins, 0, _SVM_C)
        for row in rng.permutation(
            np.flatnonzero(np.abs(target_alphas - alphas) > 0.01)
        ):
            new_alpha = min(
                max(alphas[row] + 1 - labels[row] * margins[row], 0), _SVM_C
            )
            margins += (new_alpha - alphas[row]) * labels[row] * gram_matrix[row]
            alphas[row] = new_alpha
    return (alphas * labels).astype(np.float32) @ features


def _count_classifiers(families: list[list[str]]) -> list[int]:
    """Return the number of between-family classifiers, followed by the number within each family."""
    return [math.comb(len(classes), 2) for classes in (families, *families)]


def _vote_one_vs_one(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class with the most votes and its minimum-margin score, which breaks ties."""
    pairwise_margins = np.full((len(margins), num_classes, num_classes), np.inf)
    first, second = np.triu_indices(num_classes, 1)
    pairwise_margins[:, first, second], pairwise_margins[:, second, first] = (
        margins,
        -margins,
    )
    scores = sigmoid(_LOGIT_PER_MARGIN * pairwise_margins.min(axis=2))
    predictions = ((pairwise_margins > 0).sum(axis=2) + scores).argmax(axis=1)
    return predictions, scores[np.arange(len(margins)), predictions]


def _extract_features(texts: TextBatch) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed n-grams, or zeros for letterless texts."""
    code_points, offsets = texts.code_points()
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lowercase_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lowercase_lookup[unique_code_points] = [
        ord(c.lower()[0]) * c.isalpha() for c in map(chr, unique_code_points.tolist())
    ]
    # Pad each text with zeros so that n-grams do not span adjacent texts.
    padding = _MAX_NGRAM_LENGTH - 1
    letters = np.insert(
        lowercase_lookup.take(code_points), np.repeat(offsets, padding), 0
    )
    row_offsets = np.repeat(
        np.arange(len(texts)) << _FEATURE_BITS, np.diff(offsets) + padding
    )
    ngram_hashes = np.zeros(len(row_offsets), np.uint32)
    feature_indices = np.empty((_MAX_NGRAM_LENGTH, len(ngram_hashes)), np.int64)
    for lag in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes + letters[padding - lag : len(letters) - lag]
        ) * _HASH_MULTIPLIER
        np.add(
            row_offsets, ngram_hashes >> (32 - _FEATURE_BITS), out=feature_indices[lag]
        )
    counts = np.bincount(feature_indices.ravel(), minlength=len(texts) << _FEATURE_BITS)
    counts = counts.astype(np.float32).reshape(len(texts), -1)
    # Ignore bucket 0, which collects every n-gram that contains no letters.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
