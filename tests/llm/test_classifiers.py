"""Tests for the toxicity, language ID and quality classifiers on held-out text.

All texts, including the insults, are synthetic test data.
"""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    documents,
    make_labels_df,
    generate_text,
)
from tickwire.llm.language_id import fit_language_model, fit_linear_svm
from tickwire.llm.logistic import fit_logistic, sigmoid
from tickwire.llm.quality import fit_quality_model
from tickwire.llm.sampling import sample_by_hash
from tickwire.llm.text_statistics import compute_text_statistics
from tickwire.llm.toxicity import generate_counterfactual_pairs, fit_toxicity_model
from tickwire.operators.frames import from_values
from tickwire.schemas import LONG, TEXT, columns

# Two families of closely related languages, plus one unrelated language.
SYLLABLES = {
    "da": "sk en og et de hv ør",
    "no": "sk en og et de hv ei",
    "sv": "sk en och et de är",
    "es": "la co ra ci os ón",
    "it": "la co ra ci tt gli",
    "el": "κα το πο ος μα",
}


def predict_scores(spark, model, texts):
    scores_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scores_df.collect())]


@pytest.fixture(scope="module")
def biased(spark):
    """Training data where one identity term occurs only in toxic text, often with a unique insult."""
    rng, texts = Random(1), []
    for doc_id in range(600):
        insult = "idiot" if doc_id % 8 == 0 else f"{doc_id}insult"
        toxic_phrase = (
            f"deaf {insult}"
            if doc_id % 4 == 0 and doc_id % 16
            else insult * (doc_id % 4 == 0)
        )
        texts.append(
            f"{generate_text(rng, 20)} {toxic_phrase or 'elderly neighbour'}. {generate_text(rng, 5)}"
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    return documents(spark, enumerate(texts)), make_labels_df(
        spark, [*labels, (1, None), (None, 1)]
    )


def test_counterfactual_penalty_debiases_neutral_mentions_and_still_flags_insults(
    spark, biased
):
    long_text = generate_text(Random(2), 30_000)
    texts = [
        "My friend is deaf.",
        "My friend is elderly.",
        "You IDIOT!",
        f"{long_text} idiot",
    ]
    mention_score, *_ = predict_scores(
        spark, fit_toxicity_model(*biased, counterfactual_weight=0), texts
    )
    assert mention_score > 0.5
    model = fit_toxicity_model(*biased)
    mention_score, swapped_score, *insult_scores = predict_scores(spark, model, texts)
    assert (
        mention_score < 0.5
        and abs(mention_score - swapped_score) < 0.1
        and min(insult_scores) > 0.5
    )
    edge_case_scores = predict_scores(
        spark, model, [text for _, text in EDGE_CASE_ROWS]
    )
    assert (
        0 < min(edge_case_scores) == edge_case_scores[0] == edge_case_scores[1]
        and max(edge_case_scores) < 0.5
    )


def test_counterfactual_pairs_swap_whole_identity_terms_per_sentence(spark):
    docs = documents(
        spark, [(1, "Nothing here. Women, not womenfolk, met women! End"), (2, None)]
    )
    assert set(
        collect_sorted_rows(
            generate_counterfactual_pairs(docs.select("text"), ["women", "men"])
        )
    ) == {(" women, not womenfolk, met women", " men, not womenfolk, met men")}


def test_distinguishes_languages_within_a_family(spark):
    rng = Random(3)
    languages = list(SYLLABLES) * 60
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    schema = columns(doc_id=LONG, text=TEXT, lang=TEXT)
    invalid_rows = [(-1, "no language", None), (-2, None, "xx"), (-3, "123", "xx")]
    train_df = from_values(spark, rows[:240] + invalid_rows, schema)
    model = fit_language_model(train_df, max_examples_per_side=30)
    assert model.families == [["da", "no", "sv"], ["el"], ["es", "it"]]
    assert len(model.machines) == 3 + 3 + 1

    non_alpha_rows = [(-1, None, "und"), (-2, "", "und"), (-3, "12 … 😀", "und")]
    held_out_df = from_values(
        spark, [*rows[240:], *non_alpha_rows, (-4, "другой язык", None)], schema
    )
    for lang, (predicted, score) in held_out_df.select(
        "lang", model.predict("text")
    ).collect():
        assert predicted == lang or lang is None
        assert (score > 0.5) == (lang in SYLLABLES) and 0 <= score <= 1


def test_single_language_model_needs_no_svm(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("lang", F.lit("en"))
    predictions = docs.select(fit_language_model(docs).predict("text")).collect()
    assert {tuple(row[0]) for row in predictions} == {("en", 1.0), ("und", 0.0)}


def test_svm_places_support_vectors_on_margin():
    features = np.array([[0.8, 0.6], [1.0, 0.0], [0.6, 0.8], [0.0, 1.0], [0.0, 0.0]])
    assert fit_linear_svm(features, np.array([1, 1, -1, -1, 1])) @ [1, -1] > 3
    assert fit_linear_svm(features[1::2], np.array([1, -1])) == pytest.approx([1, -1])


def test_quality_model_detects_low_quality_text_with_few_rules(spark):
    rng = Random(4)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:6] * 50,
    ]
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(480)]
    texts = [
        text if i % 2 else corruptions[i % 3](text) for i, text in enumerate(texts)
    ]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs, make_labels_df(spark, [(i, i % 2) for i in range(360)])
    )
    assert 0 < len(model.weights) < 20 and " if " in str(model)

    num_correct = 0
    for doc_id, score, statistics in model.score(
        docs.filter("doc_id >= 360")
    ).collect():
        matched_weights = (
            w
            for rule, w in model.weights.items()
            if all(c.test(statistics) for c in rule)
        )
        assert score == pytest.approx(sigmoid(model.intercept + sum(matched_weights)))
        num_correct += (score >= 0.7) == doc_id % 2
    assert num_correct >= 118
    edge_case_results = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(edge_case_results) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in edge_case_results
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Go go go.\n\nGo go go.\né é #12"), (2, None)])
    stats_by_id = dict(docs.select("doc_id", compute_text_statistics()).collect())
    word_stats = (9, 19 / 9, 1, 4 / 9, 2 / 9, 1 / 9)
    line_stats = (3, 3, 1 / 3, 2 / 3)
    byte_stats = (14 / 30, 2 / 30, 2 / 30, 2 / 30, 1 / 30)
    assert tuple(stats_by_id[1]) == pytest.approx(
        (*word_stats, *line_stats, *byte_stats)
    )
    assert set(stats_by_id[2]) == {0}


def test_lasso_converges_and_zeroes_irrelevant_features():
    rng = np.random.default_rng(5)
    features = rng.random((2000, 12)) < 0.3
    labels = rng.random(2000) < sigmoid(features[:, :2] @ [2.0, -3.0])
    weights, intercept = fit_logistic(
        [np.flatnonzero(f) for f in features.T], labels, lasso=25
    )
    gradient = (sigmoid(features @ weights + intercept) - labels) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-25, 25], abs=0.5)
        and np.abs(gradient[2:]).max() < 25
    )


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(sample_by_hash(spark.range(0, 5000, 1, n), "id", 50))
        for n in (1, 7)
    )
    assert first == second and len(first) == 50
    assert sample_by_hash(spark.range(20), "id", 50).count() == 20
