"""Test ML models for held-out accuracy, optimality against brute-force search, and degenerate inputs."""

import math
import statistics
from datetime import datetime

import numpy as np
import pytest

from tests.support.by_hand import omit_keys
from tests.support.compare import (
    assert_same_rows,
    parametrize_queries,
    collect_dicts,
    run_reference_sql,
    collect_sorted_values,
)
from tests.support.rows import make_article, make_df, read_snapshot_rows, write_snapshot
from tickwire.learning import queries
from tickwire.learning.robust_fit import RobustLine, fit_robust_line
from tickwire.learning.segments import segment_symbols
from tickwire.schemas import DOUBLE, columns

LABELS = ("positive", "negative", "neutral")
CUTOFF = datetime(2025, 5, 24)


@parametrize_queries("headline_sentiment_model")
def test_scores_each_article_once_and_trains_on_labelled_articles_before_cutoff(
    snapshot, result
):
    labels = {
        row["news_id"]: row["label"]
        for row in read_snapshot_rows(snapshot, "headline_labels")
    }

    def nulls_first_key(row):
        return [
            (row[n] is not None, row[n]) for n in ("process_at", "pub_date", "title")
        ]

    latest_by_id = {
        r["news_id"]: r
        for r in sorted(
            run_reference_sql(snapshot, "enriched_news"), key=nulls_first_key
        )
    }
    expected = [
        {
            "news_id": news_id,
            "is_training": labels.get(news_id) in LABELS
            and (row["pub_date"] or CUTOFF) < CUTOFF,
            "keyword_sentiment": row["sentiment"],
        }
        for news_id, row in latest_by_id.items()
    ]
    assert_same_rows(
        [omit_keys(r, "predicted_sentiment", "confidence") for r in result], expected
    )
    assert all(
        r["predicted_sentiment"] in LABELS and 0 <= r["confidence"] <= 1 for r in result
    )


def test_headline_model_beats_keyword_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    predictions = collect_dicts(queries.headline_sentiment_model(spark, sample))
    labels = {
        row["news_id"]: row["label"]
        for row in read_snapshot_rows(sample, "headline_labels")
    }
    held_out = [
        row
        for row in predictions
        if not row["is_training"] and labels.get(row["news_id"])
    ]

    def accuracy(column):
        return statistics.mean(
            row[column] == labels[row["news_id"]] for row in held_out
        )

    assert accuracy("predicted_sentiment") >= 0.85
    assert accuracy("predicted_sentiment") > accuracy("keyword_sentiment")

    corrupted_labels = labels | {row["news_id"]: "negative" for row in held_out}
    corrupted_snapshot = write_snapshot(
        tmp_path,
        articles=read_snapshot_rows(sample, "articles"),
        headline_labels=[
            {"news_id": news_id, "label": label}
            for news_id, label in corrupted_labels.items()
        ],
    )
    assert_same_rows(
        queries.headline_sentiment_model(spark, corrupted_snapshot), predictions
    )


def test_predicts_neutral_without_training_data(spark, tmp_path):
    snapshot = write_snapshot(
        tmp_path, articles=[make_article("Tokens rally"), make_article(None)]
    )
    for _ in range(2):
        predictions_df = queries.headline_sentiment_model(
            spark, snapshot, model_location=f"{tmp_path}/m"
        )
        assert collect_sorted_values(predictions_df, "predicted_sentiment") == [
            "neutral",
            "neutral",
        ]
    assert len(list(tmp_path.glob("m/*/metadata"))) == 2


def mean_huber_loss(x, y, slope, intercept):
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * (abs_residuals - 1)
    ).mean()


def minimize_convex(objective, bound):
    """Return the minimum of a univariate convex function on [-bound, bound] using ternary search."""
    low, high = -bound, bound
    for _ in range(150):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def assert_minimizes_huber_loss(line, x, y):
    bound = 10 * np.abs(y).max() * (1 + np.abs(x).max())
    min_loss = minimize_convex(
        lambda b: minimize_convex(lambda a: mean_huber_loss(x, y, b, a), bound), bound
    )
    assert line.mean_loss == pytest.approx(min_loss, rel=1e-9, abs=1e-12)
    assert mean_huber_loss(x, y, line.slope, line.intercept) == pytest.approx(
        min_loss, 1e-9, 1e-12
    )


@parametrize_queries("robust_sentiment_fit")
def test_robust_fit_minimizes_huber_loss(snapshot, result):
    mart_rows = [
        row
        for row in run_reference_sql(snapshot, "news_impact")
        if row["price_change_pct"] is not None
    ]
    (line,) = (RobustLine(**row) for row in result)
    assert line.point_count == len(mart_rows)
    if mart_rows:
        points = [
            (row["sentiment_score"], row["price_change_pct"]) for row in mart_rows
        ]
        assert_minimizes_huber_loss(line, *np.array(points, dtype=float).T)
    else:
        assert tuple(line) == (0, None, None, None)


def make_points_df(spark, x, y):
    rows = ({"x": float(a), "y": float(b)} for a, b in zip(x, y, strict=True))
    return make_df(spark, columns(x=DOUBLE, y=DOUBLE), rows)


@pytest.mark.parametrize("noise", [0, 1000], ids=["exact line", "nearly all outliers"])
def test_robust_fit_converges_with_zero_and_extreme_noise(spark, noise):
    rng = np.random.default_rng(4)
    x = rng.integers(500, 520, 41).astype(float)
    y = 3 * x - 7 + noise * rng.standard_cauchy(41)
    assert_minimizes_huber_loss(
        fit_robust_line(make_points_df(spark, x, y), "x", "y"), x, y
    )


def test_robust_fit_is_undefined_for_constant_predictor(spark):
    assert fit_robust_line(make_points_df(spark, [1, 1], [2, 3]), "x", "y") == (
        2,
        None,
        None,
        None,
    )


def assert_clusters_converged(rows):
    points = [(row["volatility_z"], row["turnover_z"]) for row in rows]
    centroids = {
        r["segment"]: (r["centre_volatility"], r["centre_turnover"]) for r in rows
    }
    assert sorted(centroids, key=centroids.get) == list(range(min(3, len(set(points)))))
    for segment, centroid in centroids.items():
        members = [
            p for p, row in zip(points, rows, strict=True) if row["segment"] == segment
        ]
        assert centroid == pytest.approx(np.mean(members, axis=0), abs=1e-9)
        for point in members:
            min_distance = min(math.dist(point, other) for other in centroids.values())
            assert math.dist(point, centroid) <= min_distance + 0.01


@parametrize_queries("symbol_risk_segments")
def test_segments_are_converged_clusters_of_standardised_features(snapshot, result):
    bars_by_symbol = {}
    for bar in run_reference_sql(snapshot, "daily_bars"):
        bars_by_symbol.setdefault(bar["symbol"], []).append(bar)
    features = {}
    for symbol, bars in bars_by_symbol.items():
        price_changes = [
            bar["price_change_pct"]
            for bar in bars
            if bar["price_change_pct"] is not None
        ]
        turnover = statistics.fmean(
            max(bar["daily_quote_volume"] or 0, 0) for bar in bars
        )
        if len(price_changes) > 1:
            features[symbol] = np.log1p(
                [float(statistics.stdev(price_changes)), turnover]
            )

    assert sorted(row["symbol"] for row in result) == sorted(features)
    feature_matrix = np.array(list(features.values()))
    for row in result:
        expected = (
            features[row["symbol"]] - feature_matrix.mean(axis=0)
        ) / feature_matrix.std(axis=0)
        assert (row["volatility_z"], row["turnover_z"]) == pytest.approx(expected)
    assert_clusters_converged(result)


@pytest.mark.parametrize(
    "points",
    [
        [(0, 0)] * 3,
        [(-1, 0), (1, 0), (1, 0)],
        [(5, 5), (5, 5.0001), (5, 5.0002), (5, 5)],
    ],
    ids=["one point", "two points", "three close points"],
)
def test_few_distinct_points_each_get_a_segment(spark, points):
    features_df = make_points_df(spark, *zip(*points, strict=True)).toDF(
        "volatility_z", "turnover_z"
    )
    assert_clusters_converged(collect_dicts(segment_symbols(features_df)))


def test_segments_do_not_depend_on_partitioning(spark):
    points_df = make_points_df(spark, *np.random.default_rng(6).normal(size=(2, 60)))
    features_df = points_df.toDF("volatility_z", "turnover_z")
    single_partition_df, multi_partition_df = (
        segment_symbols(features_df.repartition(count)) for count in (1, 7)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
