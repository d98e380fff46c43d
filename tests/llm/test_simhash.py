"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    documents,
    reference_component_ids,
    generate_text,
)
from tickwire.llm import simhash
from tickwire.llm.vantage_tree import VantageTree, find_spanning_links
from tickwire.operators.components import merge_links
from tickwire.operators.frames import from_values
from tickwire.schemas import LONG, columns


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_fingerprints(count):
    """Generate random fingerprints, half of them at Hamming distance 3 to 5 from an earlier one."""
    rng, fingerprints = Random(1), []
    for _ in range(count // 2):
        fingerprints.append(rng.getrandbits(64))
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def assert_components_match_brute_force(fingerprints, links):
    close_pairs = np.array(
        np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    )
    components = merge_links(
        np.arange(len(fingerprints)), np.searchsorted(fingerprints, links)
    )
    assert (
        components.tolist()
        == merge_links(np.arange(len(fingerprints)), close_pairs).tolist()
    )


def test_groups_match_reference_for_edge_cases_and_edit_chains(spark):
    rng = Random(2)
    rows = [*EDGE_CASE_ROWS, (8, "SAME\x0btext"), (9, "same\xa0text")]
    for start_id in range(100, 400, 30):
        words = generate_text(rng, 300).split()
        for doc_id in rng.sample(range(start_id, start_id + 30), 12):
            words[rng.randrange(300)] = "edited"
            rows.append((doc_id, " ".join(words)))
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    component_ids = reference_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (i, f"{fp:016x}", c, i == c)
        for i, fp, c in zip(ids, fingerprints, component_ids, strict=True)
    ]
    assert len(set(component_ids)) < len(set(fingerprints)) - 20
    assert collect_sorted_rows(
        simhash.near_duplicates(documents(spark, rows), shard_size=16)
    ) == collect_sorted_rows(expected)


def test_vantage_tree_connects_all_close_pairs():
    fingerprints = generate_fingerprints(4000)
    assert_components_match_brute_force(
        fingerprints, find_spanning_links(fingerprints, fingerprints[:0], 4)
    )


def test_triangle_inequality_prunes_most_comparisons():
    fingerprints = generate_fingerprints(20_000)
    leaves = list(
        VantageTree.fit(fingerprints, 8).leaves(fingerprints, fingerprints[:0], 4)
    )
    assert sum(len(members) for _, members, _ in leaves) == len(fingerprints)
    num_comparisons = sum(len(members) * len(probes) for _, members, probes in leaves)
    assert num_comparisons < 0.3 * len(fingerprints) ** 2 / 2


def test_dense_cluster_links_form_spanning_tree():
    fingerprints = np.arange(2048, dtype=np.uint64)
    assert find_spanning_links(fingerprints, fingerprints[:0], 4).shape == (2, 2047)


@pytest.mark.parametrize(
    "max_sample", [simhash.MAX_SAMPLE, 128], ids=["even", "crowded"]
)
def test_finds_links_across_shards_and_shard_splits(spark, monkeypatch, max_sample):
    monkeypatch.setattr(simhash, "MAX_SAMPLE", max_sample)
    fingerprints = generate_fingerprints(1500)
    nodes_df = from_values(
        spark, zip(fingerprints.view(np.int64).tolist()), columns(node=LONG)
    )
    links = simhash.find_near_duplicate_links(nodes_df, 4, shard_size=24).collect()
    assert_components_match_brute_force(
        fingerprints, np.array(links, np.int64).T.view(np.uint64)
    )
