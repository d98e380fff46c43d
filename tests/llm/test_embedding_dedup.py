"""Tests for embedding deduplication, checked against brute force, and its proximity graph."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.support import collect_sorted_rows, with_conflicting_columns
from tickwire.llm.clusters import Clusters
from tickwire.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from tickwire.llm.proximity_graph import RangeSearch, build_graph, robust_prune
from tickwire.operators.components import merge_links
from tickwire.operators.frames import from_values
from tickwire.schemas import DOUBLE, INT, LONG, columns

SCHEMA = columns(vec_id=LONG, embedding=ArrayType(DOUBLE), label=INT)


def make_vectors_df(spark, rows):
    return with_conflicting_columns(from_values(spark, rows, SCHEMA))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_with_duplicates(singles, pairs, crowd):
    """Generate random unit vectors with near-duplicate pairs and one dense cluster.

    Of the ``singles`` base vectors, the first ``pairs`` each get a near-duplicate just within the
    similarity threshold. Another ``crowd`` vectors form a dense cluster around the last one.
    """
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(singles, 64)))
    near_duplicates = base_vectors[:pairs] + 0.33 * l2_normalize(
        rng.normal(size=(pairs, 64))
    )
    dense_cluster = base_vectors[-1] + 0.15 * l2_normalize(rng.normal(size=(crowd, 64)))
    return l2_normalize(np.vstack([base_vectors, near_duplicates, dense_cluster]))


def vector_with_cosine(cosine):
    return [cosine, math.sqrt(1 - cosine**2)]


def assert_exact_and_get_recall(spark, vectors, settings, labels=0):
    """Assert that link counts and components match brute force, and return the audited recall."""
    labels = np.broadcast_to(labels, len(vectors))
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), settings=settings
    )
    _, link_counts, components, _, recalls = np.array(
        result.orderBy("vec_id").collect()
    ).T
    is_linked = (vectors @ vectors.T >= 0.93) & (labels == labels[:, None])
    assert (link_counts == is_linked.sum(axis=1) - 1).all()
    assert (
        components == merge_links(np.arange(len(rows)), np.array(np.nonzero(is_linked)))
    ).all()
    return recalls[0]


def test_links_for_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, vector_with_cosine(0.930000001), 0),
        (3, vector_with_cosine(0.8), 0),
        (4, [1e300, 0.0], 1),
        (5, vector_with_cosine(0.929999999), 1),
        (6, [0.0, -1e-300], 1),
        (6, [0.0, -1e-300], 1),
        (None, [0.0, -2.0], 1),
        (7, [1.0, 0.0, 0.0], 0),
        *((n, [1.0, 0.0], None) for n in (8, 9)),
        *(
            (10, invalid, 0)
            for invalid in (None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan])
        ),
        *((n, [math.inf, 0.0], 0) for n in (11, 12)),
    ]
    linked = [(1, 1, 1), (2, 2, 1), (3, 1, 1), (6, 2, 6), (6, 2, 6), (None, 2, 6)]
    singletons = [(n, 0, n) for n in (4, 5, 7, 8, 9, *[10] * 5, 11, 12)]
    result = find_near_duplicate_vectors(make_vectors_df(spark, rows))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        (*row, row[0] == row[2], 1.0) for row in linked + singletons
    )


def test_recall_with_many_shards_and_oversized_cluster(spark):
    vectors = generate_vectors_with_duplicates(singles=1200, pairs=400, crowd=700)
    is_linked = vectors @ vectors.T >= 0.93
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), settings=GraphSettings(shard_size=150)
    )
    _, link_counts, components, _, recalls = np.array(
        result.orderBy("vec_id").collect()
    ).T

    true_counts = is_linked.sum(axis=1) - 1
    true_components = merge_links(np.arange(len(rows)), np.array(np.nonzero(is_linked)))
    assert (link_counts <= true_counts).all()
    assert (true_components[components.astype(int)] == true_components).all()
    assert (
        link_counts[:400].mean() >= 0.9
        and link_counts.sum() >= 0.99 * true_counts.sum()
    )
    assert recalls[0] == pytest.approx(
        np.mean(link_counts[true_counts > 0] / true_counts[true_counts > 0])
    )


def test_audit_recovers_rare_links_outside_initial_sample(spark):
    settings = GraphSettings(shard_size=400, overlap=1, audit_sample=8, min_recall=0)
    recall = assert_exact_and_get_recall(
        spark,
        generate_vectors_with_duplicates(singles=740, pairs=60, crowd=0),
        settings,
    )
    assert 0.5 < recall < 1


def test_dense_clusters_do_not_mask_missed_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = generate_vectors_with_duplicates(singles=300, pairs=40, crowd=0)
    dense_clusters = [
        sign * vectors[50] + 0.05 * l2_normalize(rng.normal(size=(400, 64)))
        for sign in (1, -1)
    ]
    settings = GraphSettings(shard_size=600, overlap=1, min_recall=0.98)
    assert (
        assert_exact_and_get_recall(
            spark, l2_normalize(np.vstack([vectors, *dense_clusters])), settings
        )
        > 0.999
    )


def test_small_labels_do_not_mask_missed_pairs_in_sharded_label(spark):
    small_group = generate_vectors_with_duplicates(singles=150, pairs=150, crowd=0)
    vectors = np.vstack(
        [
            generate_vectors_with_duplicates(singles=740, pairs=60, crowd=0),
            small_group,
            small_group,
            small_group,
        ]
    )
    labels = np.repeat(range(4), [800, 300, 300, 300])
    settings = GraphSettings(shard_size=400, overlap=1, min_recall=0.99)
    assert assert_exact_and_get_recall(spark, vectors, settings, labels) > 0.999


def test_initial_search_width_scales_with_cluster_count(spark):
    vectors = generate_vectors_with_duplicates(singles=1500, pairs=200, crowd=0)
    settings = GraphSettings(shard_size=20, cluster_sample=500, min_recall=0)
    assert assert_exact_and_get_recall(spark, vectors, settings) >= 0.98


def test_raises_when_recall_audit_exhausts_retries(spark):
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            generate_vectors_with_duplicates(150, 150, 0).tolist()
        )
    ]
    settings = GraphSettings(
        shard_size=30, overlap=1, beam=1, min_recall=1.01, retries=0
    )
    with pytest.raises(RuntimeError, match="audited links"):
        find_near_duplicate_vectors(make_vectors_df(spark, rows), settings=settings)


def test_robust_prune_keeps_one_neighbour_per_direction():
    angles = np.radians([0, 10, 12, 14, -30])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    (neighbours,) = robust_prune(
        vectors, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, -1]])
    )
    assert neighbours[neighbours >= 0].tolist() == [1, 4]


def test_range_search_expands_beyond_beam_width():
    vectors = generate_vectors_with_duplicates(
        singles=600, pairs=200, crowd=400
    ).astype(np.float32)
    candidates = RangeSearch(vectors, build_graph(vectors, 24)).candidates(
        vectors, 0.9, 24
    )
    expected = vectors @ vectors.T >= 0.9
    assert candidates[800:].sum(axis=1).min() == 401
    assert (candidates >= expected).all(axis=1).mean() >= 0.98


@pytest.mark.parametrize("spread", [0, 0.05, 0.275, 0.45])
def test_range_search_recall_with_many_clusters_larger_than_beam(spread):
    rng = np.random.default_rng(2)
    centres, offsets = (
        l2_normalize(rng.normal(size=(30, size, 64))) for size in (1, 50)
    )
    dense_clusters = l2_normalize(centres + spread * offsets).reshape(-1, 64)
    vectors = np.vstack(
        [
            generate_vectors_with_duplicates(singles=500, pairs=200, crowd=0),
            dense_clusters,
        ]
    ).astype(np.float32)
    candidates = RangeSearch(vectors, build_graph(vectors, 24)).candidates(
        vectors, 0.9, 24
    )
    missed = (vectors @ vectors.T >= 0.93) & ~(candidates | candidates.T)
    assert missed.any(axis=1).mean() <= 0.01


def test_small_codebooks_index_many_clusters():
    vectors = generate_vectors_with_duplicates(singles=3000, pairs=0, crowd=0)
    clusters = Clusters.fit(vectors, 400)
    assert [len(codebook) for codebook in clusters.codebooks] == [20, 20]
    assert len(np.unique(clusters.nearest(vectors, 2))) > 380
