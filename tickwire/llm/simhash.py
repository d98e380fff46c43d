"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact search for close pairs.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. The upper levels
of a vantage-point tree, fitted on a bounded sample, partition them into shards that overlap at
their boundaries. Each task builds and queries the lower levels for its shard. The sample affects
only load balancing, never the result.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickwire.llm import arrays
from tickwire.llm.linking import with_component_ids
from tickwire.llm.texts import TextBatch, apply_text_udf
from tickwire.llm.tiles import repartition_and_group, explode_split_ids, count_splits
from tickwire.llm.vantage_tree import (
    VantageTree,
    compute_tree_depth,
    find_spanning_links,
)
from tickwire.operators.groups import SaltedGroups, with_group_aggregates
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.shipping import distribute_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

SHARD_SIZE = 1 << 15
MAX_SAMPLE = 1 << 21

_SAMPLE_PER_SHARD = 64
_SHINGLE_BATCH_SIZE = 1 << 15

# Index and probe points per task, in multiples of the shard size. A batch is a fraction of a shard.
_INDEX_SHARDS_PER_TASK = 4
_PROBE_SHARDS_PER_TASK = 32
_BATCHES_PER_SHARD = 32


def fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: TextBatch) -> pa.Array:
        contents = arrays.to_binary_array(texts.data, texts.offsets).to_pylist()
        bits = [
            _compute_majority_bits(_hash_shingles(text, shingle_words, seed))
            for text in contents
        ]
        return pa.array(np.packbits(bits).view("<i8"))

    return apply_text_udf(text, compute_fingerprints, "bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (the minimum id in the component) and ``kept`` (whether the row has that id). Null and empty
    texts are linked like any others. ``component_id`` is null only if every member's id is null.
    Duplicate rows get the same result, and empty input gives empty output.
    """
    fingerprints = checkpoint_dataframe(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    groups = SaltedGroups(fingerprints, ["node"], "doc_id")
    nodes = checkpoint_dataframe(groups.summary(F.min("doc_id").alias("least_id")))
    links = find_near_duplicate_links(nodes.select("node"), max_distance, shard_size)
    return groups.attach(with_component_ids(nodes, links)).select(
        "doc_id",
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return links between the distinct fingerprints in ``node``.

    The links form the same connected components as the full set of pairs within ``max_distance``.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        is_index = tile["is_resident"].to_numpy()
        index_points, probe_points = (
            arrays.flatten_lists(tile["points"].filter(mask))[0].view(np.uint64)
            for mask in (is_index, ~is_index)
        )
        links = find_spanning_links(index_points, probe_points, max_distance).view(
            np.int64
        )
        return pa.table(list(links), ["node", "other"])

    tiles = _split_skewed_shards(
        checkpoint_dataframe(_route_to_shards(nodes, max_distance, shard_size)),
        shard_size,
    )
    grouped_tiles = repartition_and_group(
        tiles, ["shard", "resident_part", "visitor_part"]
    )
    return grouped_tiles.applyInArrow(search_tile, "node bigint, other bigint")


def _route_to_shards(nodes: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Route each fingerprint to the shard that indexes it and to the shards it must probe.

    Each output row holds a batch of fingerprints. ``is_resident`` is true for index points.
    """
    distribute_package(nodes.sparkSession)
    tree = nodes.sparkSession.sparkContext.broadcast(
        _fit_partition_tree(nodes, shard_size)
    )
    batch_size = max(1, shard_size // _BATCHES_PER_SHARD)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["node"].to_numpy().view(np.uint64)
            rows = [
                (shard, is_index, members[start : start + batch_size].view(np.int64))
                for shard, *groups in tree.value.leaves(
                    points, points[:0], max_distance
                )
                for is_index, members in zip((True, False), groups, strict=True)
                for start in range(0, len(members), batch_size)
            ]
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.record_batch(columns, ["shard", "is_resident", "points"])

    return nodes.mapInArrow(
        route_batches, "shard bigint, is_resident boolean, points array<bigint>"
    )


def _fit_partition_tree(nodes: DataFrame, shard_size: int) -> VantageTree:
    """Fit the tree levels that define the shards, using at most ``MAX_SAMPLE`` fingerprints."""
    num_nodes = nodes.count()
    depth = min(
        compute_tree_depth(num_nodes, shard_size),
        compute_tree_depth(MAX_SAMPLE, _SAMPLE_PER_SHARD),
    )
    sample_size = _SAMPLE_PER_SHARD << depth if depth else 0
    is_sampled = F.pmod(F.xxhash64("node"), F.lit(max(num_nodes, 1))) < sample_size
    sample = nodes.filter(is_sampled).limit(MAX_SAMPLE).toArrow()["node"].to_numpy()
    return VantageTree.fit(sample.view(np.uint64), depth)


def _split_skewed_shards(point_batches: DataFrame, shard_size: int) -> DataFrame:
    """Split each skewed shard into tiles, one for every pair of index split and probe split.

    When a shard has several index splits, its index points also probe the splits other than
    their own.
    """
    batch_size = F.array_size("points")
    is_index = F.col("is_resident")
    num_index_points = F.sum(F.when(is_index, batch_size))
    with_split_counts = with_group_aggregates(
        point_batches,
        ["shard"],
        "points",
        count_splits(num_index_points, _INDEX_SHARDS_PER_TASK * shard_size).alias(
            "resident_parts"
        ),
        count_splits(F.sum(batch_size), _PROBE_SHARDS_PER_TASK * shard_size).alias(
            "visitor_parts"
        ),
    )
    salt = F.xxhash64("points")
    is_indexed_in_split = is_index & (
        F.pmod(salt, "resident_parts") == F.col("resident_part")
    )
    probe_splits = F.when(is_index, F.sequence(F.lit(0), F.col("visitor_parts") - 1))
    return (
        with_split_counts.withColumn(
            "resident_part", explode_split_ids("resident_parts")
        )
        .withColumn("is_resident", is_indexed_in_split)
        .withColumn(
            "visitor_part",
            F.explode(probe_splits.otherwise(F.array(F.pmod(salt, "visitor_parts")))),
        )
        .drop("resident_parts", "visitor_parts")
    )


def _hash_shingles(text: bytes, shingle_words: int, seed: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")


def _compute_majority_bits(hashes: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
