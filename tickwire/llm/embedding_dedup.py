"""Near-duplicate embedding detection using a robust-pruned graph and float64 verification.

1. Collapse exact duplicates into one node and assign each node to its nearest clusters' shards.
2. Build a proximity graph per shard, then merge each node's adjacency lists across shards.
3. In each of a node's shards, run a range search on the merged graph, starting from the medoids
   and expanding while it finds new candidates. Link those whose exact cosine meets the threshold.
4. Audit recall by comparing blocks of nodes against all nodes, until enough links are sampled or
   no nodes remain. If recall is too low, rebuild the graph with a larger overlap and beam width.
   Backfill any audited links that are still missing.

Each task emits one count and one edge per linked node, so pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwire.llm import arrays
from tickwire.llm.clusters import Clusters
from tickwire.llm.linking import with_component_ids
from tickwire.llm.proximity_graph import (
    QUERY_BATCH_SIZE,
    RangeSearch,
    build_graph,
    compute_pair_cosines,
)
from tickwire.llm.sampling import sample_by_hash
from tickwire.llm.texts import make_nondeterministic_udf
from tickwire.llm.tiles import repartition_and_group, explode_split_ids, count_splits
from tickwire.operators.components import merge_links
from tickwire.operators.frames import create_empty_df
from tickwire.operators.groups import SaltedGroups, with_group_aggregates
from tickwire.sources.scratch import checkpoint_dataframe
from tickwire.sources.shipping import distribute_package

SIMILARITY_THRESHOLD = 0.93

# The range search also traverses nodes that fall below the threshold by up to this margin.
_RANGE_MARGIN = 0.03
_VECTOR_BATCH_SIZE = 1024
_MAX_AUDIT_BLOCK_SIZE = 1 << 14

# Nodes with at most this many linked neighbours are harder to reach through the graph.
_LOW_DEGREE_THRESHOLD = 4


@dataclass(frozen=True)
class GraphSettings:
    """Graph search and recall audit settings.

    A failed audit doubles the overlap and ``beam``, up to ``retries`` times. Each node is initially
    assigned to ``overlap`` clusters, or more if there are many clusters. The audit starts with
    about ``audit_sample`` nodes and continues until it has seen ``audit_linked`` low-degree nodes.
    """

    shard_size: int = 2048
    overlap: int = 2
    beam: int = 24
    cluster_sample: int = 8192
    audit_sample: int = 4096
    min_recall: float = 0.95
    retries: int = 3
    audit_linked: int = 400


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (minimum id in the connected component), ``kept`` (whether the row has that id)
    and the run's ``audited_recall``. There are no false positives, and an error is raised if recall
    stays too low. The reported recall covers the graph search only; the result also includes links
    found by the audit. When links are rare, the audit compares all pairs with the same label and
    the result is exact.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different lengths are not compared. Duplicate rows link
    to each other, ``component_id`` is null only if every id in the component is null, and empty
    input produces empty output.
    """
    vector = F.col("embedding")
    is_valid = F.coalesce(
        F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0),
        F.lit(False),
    )
    space_key = F.concat_ws(":", F.array_size(vector), F.col("label").cast("string"))
    node_id = F.unhex(F.md5(F.concat(space_key, vector.cast("string"))))
    valid_df = vectors_df.filter(is_valid).select(
        "vec_id",
        node_id.alias("node"),
        space_key.alias("space"),
        vector.alias("vector"),
    )
    duplicate_groups = SaltedGroups(valid_df, ["node"], "vec_id")
    shared_cols = (F.any_value(name).alias(name) for name in ("space", "vector"))
    nodes_df = checkpoint_dataframe(
        duplicate_groups.summary(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            *shared_cols,
        )
    )
    search_df = nodes_df.select("node", "space", "vector", "copies")
    links_df, recall = _find_links_with_audit(search_df, threshold, settings)

    link_counts_df = nodes_df.drop("space", "vector").join(
        _count_links(links_df), "node", "left"
    )
    linked_df = duplicate_groups.attach(
        with_component_ids(link_counts_df, links_df.select("node", "least"))
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    invalid_df = vectors_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    return (
        linked_df.select("vec_id", n_links.alias("n_links"), "component_id")
        .union(invalid_df)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
        .withColumn("audited_recall", F.lit(recall))
    )


def _find_links_with_audit(
    nodes_df: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    space_sizes_df = checkpoint_dataframe(
        nodes_df.groupBy("space").agg(F.count("*").alias("size"))
    )
    max_space_size = space_sizes_df.agg(F.max("size")).first()[0] or 0
    expected_df = _compute_expected_links(nodes_df, space_sizes_df, threshold, settings)
    settings = replace(
        settings, overlap=_compute_initial_overlap(max_space_size, settings)
    )
    for _ in range(settings.retries + 1):
        sharded_df = nodes_df.join(
            _assign_shards(nodes_df, max_space_size, settings), "node"
        )
        graph_df = nodes_df.join(_build_merged_graph(sharded_df, settings.beam), "node")
        links_df = checkpoint_dataframe(
            _search_graph(graph_df, threshold, settings.beam)
        )
        recall, worst_recall = _compute_recall_metrics(links_df, expected_df)
        if worst_recall >= settings.min_recall:
            return (
                links_df
                if recall == 1
                else _backfill_missed_links(links_df, expected_df, nodes_df, threshold)
            ), recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RuntimeError(f"the graph found only {worst_recall:.1%} of the audited links")


def _compute_initial_overlap(num_nodes: int, settings: GraphSettings) -> int:
    """Return the number of clusters per node, which grows by one each time ``num_nodes`` doubles.

    With more clusters, a near-duplicate pair is more likely to be split by a cluster boundary.
    """
    return max(
        settings.overlap, math.ceil(math.log2(max(num_nodes / settings.shard_size, 1)))
    )


def _assign_shards(
    nodes_df: DataFrame, max_space_size: int, settings: GraphSettings
) -> DataFrame:
    """Return one row per node and assigned ``cluster``, splitting oversized clusters by ``part``."""
    nearest_clusters = single_cluster = F.array(F.lit(0).cast("bigint"))
    if max_space_size > settings.shard_size:
        num_clusters = math.ceil(
            max_space_size * settings.overlap / settings.shard_size
        )
        nearest_clusters = _nearest_clusters(nodes_df, num_clusters, settings)
    assigned_df = checkpoint_dataframe(
        nodes_df.select("node", "space", nearest_clusters.alias("nearest"))
    )
    sized_df = with_group_aggregates(
        assigned_df, ["space"], "node", F.count("*").alias("size")
    )
    clusters = F.when(F.col("size") > settings.shard_size, F.col("nearest")).otherwise(
        single_cluster
    )
    members_df = checkpoint_dataframe(
        sized_df.select("node", "space", F.explode(clusters).alias("cluster"))
    )
    num_parts = count_splits(F.count("*"), 2 * settings.shard_size).alias("parts")
    part_id = F.pmod(F.xxhash64("node", "cluster"), "parts").cast("int").alias("part")
    part_counts_df = with_group_aggregates(
        members_df, ["space", "cluster"], "node", num_parts
    )
    return part_counts_df.select(
        "node", F.struct("cluster", part_id, "parts").alias("shard")
    )


def _nearest_clusters(
    nodes_df: DataFrame, num_clusters: int, settings: GraphSettings
) -> Column:
    sample = sample_by_hash(nodes_df, "node", settings.cluster_sample).toArrow()[
        "vector"
    ]
    model = Clusters.fit(_to_unit_vectors(sample).astype(np.float32), num_clusters)

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        batches = (
            _to_unit_vectors(vectors.slice(start, _VECTOR_BATCH_SIZE), model.width)
            for start in starts
        )
        cluster_ids = np.vstack(
            [model.nearest(batch, settings.overlap) for batch in batches]
        )
        return arrays.to_list_array(
            cluster_ids.ravel(), np.arange(len(cluster_ids) + 1) * cluster_ids.shape[1]
        )

    return make_nondeterministic_udf(assign_clusters, "array<bigint>")("vector")


def _build_merged_graph(sharded_df: DataFrame, beam_width: int) -> DataFrame:
    """Build a graph per shard and return each node's ``shards`` and merged ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = build_graph(
            _to_unit_vectors(shard["vector"]).astype(np.float32), beam_width
        )
        node_ids = shard["node"].combine_chunks()
        offsets = arrays.lengths_to_offsets((graph >= 0).sum(axis=1))
        neighbours = arrays.to_list_array(node_ids.take(graph[graph >= 0]), offsets)
        return pa.table(
            {"node": node_ids, "shard": shard["shard"], "neighbours": neighbours}
        )

    schema = sharded_df.select(
        "node", "shard", F.array("node").alias("neighbours")
    ).schema
    adjacency_df = repartition_and_group(sharded_df, ["space", "shard"]).applyInArrow(
        build_shard_graph, schema
    )
    merged_neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
        "neighbours"
    )
    return adjacency_df.groupBy("node").agg(
        F.collect_list("shard").alias("shards"), merged_neighbours
    )


def _search_graph(graph_df: DataFrame, threshold: float, beam_width: int) -> DataFrame:
    """Return the link count (``links``) and minimum connected node (``least``) per node and task.

    Each part of a cluster searches itself and all earlier parts, so splitting loses no pairs.
    """

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, cluster_id, index_part, query_part = (value.as_py() for value in key)
        tile = tile.sort_by("node")
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for pairs in _find_verified_pairs(
            tile, index_part, query_part, threshold, beam_width
        ):
            pairs = _deduplicate_pairs_across_shards(
                pairs, tile["clusters"], cluster_id
            )
            np.add.at(link_counts, pairs.ravel(), copy_counts[pairs[::-1]].ravel())
            roots = merge_links(roots, pairs)
        result = {
            "node": tile["node"],
            "least": tile["node"].take(roots),
            "links": link_counts,
        }
        return pa.table(result).filter(link_counts > 0)

    tiles_df = (
        graph_df.select(
            "*", F.col("shards.cluster").alias("clusters"), F.inline("shards")
        )
        .withColumn("other", explode_split_ids("parts"))
        .withColumns(
            {
                "searched": F.least("part", "other"),
                "asking": F.greatest("part", "other"),
            }
        )
        .drop("shards")
    )
    grouped_tiles = repartition_and_group(
        tiles_df, ["space", "cluster", "searched", "asking"]
    )
    links_df = grouped_tiles.applyInArrow(
        search_tile, "node binary, least binary, links bigint"
    )
    return links_df.withColumn("role", F.lit("searching"))


def _find_verified_pairs(
    tile: pa.Table, index_part: int, query_part: int, threshold: float, beam_width: int
) -> Iterator[np.ndarray]:
    """Yield the distinct links between two parts of a tile as 2 x N arrays of row indices."""
    vectors = _to_unit_vectors(tile["vector"])
    index_rows, query_rows = (
        np.flatnonzero(tile["part"].to_numpy() == part)
        for part in (index_part, query_part)
    )
    index_vectors = vectors[index_rows]
    index = RangeSearch(
        index_vectors.astype(np.float32), _extract_subgraph(tile.take(index_rows))
    )
    is_linked = np.zeros((len(query_rows), len(index_rows)), bool)
    batch_starts = range(0, len(query_rows), QUERY_BATCH_SIZE)
    for start in batch_starts:
        batch = vectors[query_rows[start : start + QUERY_BATCH_SIZE]]
        is_candidate = index.candidates(
            batch.astype(np.float32), threshold - _RANGE_MARGIN, beam_width
        )
        rows, columns = np.nonzero(is_candidate)
        is_linked[start + rows, columns] = (
            compute_pair_cosines(batch, index_vectors, rows, columns) >= threshold
        )
    if index_part == query_part:
        is_linked = np.triu(is_linked | is_linked.T, 1)
    for start in batch_starts:
        rows, columns = np.nonzero(is_linked[start : start + QUERY_BATCH_SIZE])
        yield np.stack([query_rows[start + rows], index_rows[columns]])


def _extract_subgraph(part: pa.Table) -> np.ndarray:
    """Restrict the merged adjacency lists to the nodes in this part."""
    adjacency_lists = part["neighbours"].combine_chunks()
    offsets = arrays.lengths_to_offsets(adjacency_lists.value_lengths().to_numpy())
    source_indices = arrays.offsets_to_row_indices(offsets)
    graph = np.full((len(part), np.diff(offsets).max()), -1)
    neighbour_indices = pc.index_in(
        adjacency_lists.flatten(), part["node"].combine_chunks()
    ).fill_null(-1)
    graph[source_indices, np.arange(len(source_indices)) - offsets[source_indices]] = (
        neighbour_indices.to_numpy()
    )
    return graph


def _deduplicate_pairs_across_shards(
    pairs: np.ndarray, clusters: pa.ChunkedArray, cluster_id: int
) -> np.ndarray:
    """Drop pairs that share a lower cluster id, so overlapping shards count each link once."""
    cluster_ids = arrays.flatten_lists(clusters)[0].reshape(len(clusters), -1)
    left_ids, right_ids = cluster_ids[pairs]
    is_duplicate = np.zeros(pairs.shape[1], bool)
    for left_id in left_ids.T:
        is_duplicate |= (left_id < cluster_id) & (right_ids == left_id[:, None]).any(
            axis=1
        )
    return pairs[:, ~is_duplicate]


def _compute_expected_links(
    nodes_df: DataFrame,
    space_sizes_df: DataFrame,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return ground-truth link counts for the audited nodes that have links.

    Spaces large enough to be split into clusters are audited separately from the rest.
    """
    large_spaces_df = F.broadcast(
        space_sizes_df.filter(F.col("size") > settings.shard_size)
    )
    block_dfs = (
        block_df.withColumn("is_divided", F.lit(join_type == "semi"))
        for join_type in ("semi", "anti")
        for block_df in _iter_audit_blocks(
            nodes_df.join(large_spaces_df, "space", join_type), threshold, settings
        )
    )
    schema = StructType.fromDDL(
        "node binary, expected bigint, has_few boolean, is_divided boolean"
    )
    return reduce(
        DataFrame.union, block_dfs, create_empty_df(nodes_df.sparkSession, schema)
    )


def _iter_audit_blocks(
    nodes_df: DataFrame, threshold: float, settings: GraphSettings
) -> Iterator[DataFrame]:
    """Yield ``expected`` link counts per block, stopping once enough low-degree nodes are seen."""
    agg_exprs = F.sum("links").alias("expected"), (
        F.sum("partners") <= _LOW_DEGREE_THRESHOLD
    ).alias("has_few")
    num_low_degree = 0
    for block_df in _iter_random_blocks(nodes_df, settings.audit_sample):
        with _brute_force_links(block_df, nodes_df, threshold) as links_df:
            counts_df = checkpoint_dataframe(
                links_df.filter("role = 'asking'").groupBy("node").agg(*agg_exprs)
            )
        yield counts_df
        num_low_degree += counts_df.filter("has_few").count()
        if num_low_degree >= settings.audit_linked:
            return


def _backfill_missed_links(
    links_df: DataFrame, expected_df: DataFrame, nodes_df: DataFrame, threshold: float
) -> DataFrame:
    """Append all brute-force links of the audited nodes for which the graph search missed any."""
    audited_df = expected_df.join(_count_links(links_df), "node", "left")
    incomplete_df = audited_df.filter(F.zeroifnull("links") < F.col("expected"))
    for block_df in _iter_random_blocks(
        checkpoint_dataframe(nodes_df.join(incomplete_df, "node", "semi")),
        _MAX_AUDIT_BLOCK_SIZE,
    ):
        with _brute_force_links(block_df, nodes_df, threshold) as exact_links_df:
            links_df = links_df.unionByName(
                checkpoint_dataframe(exact_links_df.drop("partners"))
            )
    return links_df


def _iter_random_blocks(nodes_df: DataFrame, block_size: int) -> Iterator[DataFrame]:
    """Yield all nodes in disjoint random blocks, doubling from about ``block_size`` up to a cap."""
    start, num_nodes = 0, nodes_df.count()
    # Salt the hash, otherwise the first blocks would repeat the sample used to fit the clusters.
    bucket = F.pmod(F.xxhash64("node", F.lit("audit")), F.lit(num_nodes))
    while start < num_nodes:
        yield nodes_df.filter(bucket.between(start, start + block_size - 1))
        start = start + block_size
        block_size = min(2 * block_size, _MAX_AUDIT_BLOCK_SIZE)


@contextmanager
def _brute_force_links(
    block_df: DataFrame, nodes_df: DataFrame, threshold: float
) -> Iterator[DataFrame]:
    """Broadcast a bounded block and find its links with all nodes by brute force.

    Materialize the result inside the context, because the broadcast is destroyed on exit.
    """
    broadcast_block = nodes_df.sparkSession.sparkContext.broadcast(
        block_df.toArrow().combine_chunks()
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_block.value
        query_indices_by_space = _group_indices_by_space(queries)
        for batch in batches:
            for space, indices in _group_indices_by_space(batch).items():
                if space in query_indices_by_space:
                    tables = queries.take(query_indices_by_space[space]), pa.table(
                        batch.take(indices)
                    )
                    yield from _find_links_between(*tables, threshold).to_batches()

    distribute_package(nodes_df.sparkSession)
    schema = "node binary, least binary, links bigint, partners bigint, role string"
    try:
        yield nodes_df.mapInArrow(compare_batches, schema)
    finally:
        broadcast_block.destroy()


def _group_indices_by_space(rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    indexed = pa.table({"space": rows["space"], "place": np.arange(len(rows))})
    groups = indexed.group_by("space", use_threads=False).aggregate([("place", "list")])
    return dict(
        zip(groups["space"].to_pylist(), groups["place_list"].to_numpy(), strict=True)
    )


def _find_links_between(
    queries: pa.Table, targets: pa.Table, threshold: float
) -> pa.Table:
    """Count each linked node's matching rows (``links``) and nodes (``partners``) across tables."""
    combined = pa.concat_tables(
        [table.select(["node", "copies"]) for table in (queries, targets)],
        promote_options="permissive",
    )
    target_vectors = _to_unit_vectors(targets["vector"])
    copy_counts = combined["copies"].to_numpy()
    self_indices = np.asarray(
        pc.index_in(targets["node"], queries["node"]).fill_null(-1)
    )
    roots, (link_counts, degrees) = np.arange(len(combined)), np.zeros(
        (2, len(combined)), np.int64
    )
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = _to_unit_vectors(queries["vector"].slice(start, QUERY_BATCH_SIZE))
        rows, columns = np.nonzero(batch @ target_vectors.T >= threshold)
        pairs = np.stack([start + rows, len(queries) + columns])[
            :, self_indices[columns] != start + rows
        ]
        np.add.at(link_counts, pairs.ravel(), copy_counts[pairs[::-1]].ravel())
        np.add.at(degrees, pairs.ravel(), 1)
        roots = merge_links(roots, pairs)
    result = {
        "node": combined["node"],
        "least": combined["node"].take(roots),
        "links": link_counts,
    }
    roles = pa.array(["asking", "asked"]).take(
        np.repeat([0, 1], [len(queries), len(targets)])
    )
    return pa.table(result | {"partners": degrees, "role": roles}).filter(
        link_counts > 0
    )


def _count_links(links_df: DataFrame) -> DataFrame:
    """Count links per node, taking the maximum across roles since a link can appear in several."""
    role_counts_df = links_df.groupBy("node", "role").agg(F.sum("links").alias("links"))
    return role_counts_df.groupBy("node").agg(F.max("links").alias("links"))


def _compute_recall_metrics(
    links_df: DataFrame, expected_df: DataFrame
) -> tuple[float, float]:
    """Return the audited recall and the worst-case recall that must meet ``min_recall``.

    Recall is the lower of the overall recall and the mean per-node recall. The worst case also
    scores low-degree nodes separately, so dense groups cannot mask missed pairs. ``expected_df`` is
    empty only if every node was audited and none has a link.
    """
    found_links = F.least(F.zeroifnull("links"), "expected")
    node_recall = found_links / F.col("expected")
    recall = F.least(F.sum(found_links) / F.sum("expected"), F.avg(node_recall))
    worst_recall = F.least(recall, F.avg(F.when(F.col("has_few"), node_recall)))
    audited_df = expected_df.join(_count_links(links_df), "node", "left")
    metrics_df = audited_df.groupBy("is_divided").agg(
        recall.alias("recall"), worst_recall.alias("lowest")
    )
    min_exprs = (F.coalesce(F.min(name), F.lit(1.0)) for name in ("recall", "lowest"))
    return tuple(metrics_df.agg(*min_exprs).first())


def _to_unit_vectors(
    list_array: pa.Array | pa.ChunkedArray, width: int = 0
) -> np.ndarray:
    """Return L2-normalized float64 rows, then truncated or zero-padded to ``width`` if given."""
    values, offsets = arrays.flatten_lists(list_array)
    lengths = np.diff(offsets)
    vectors = np.zeros((len(list_array), max(width, lengths.max(initial=1))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors[:, : width or None]
