"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations
grows with the logarithm of a component's size rather than with its diameter. Each star's edges
are salted across partitions, so a single component can safely contain most of the nodes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.operators.groups import with_group_aggregates
from tickwire.sources.scratch import checkpoint_dataframe


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the minimum node of its ``component``.

    ``input_edges_df`` is an undirected edge list with two endpoint columns, in either order.
    """
    endpoint_cols = input_edges_df.columns
    edges_df = checkpoint_dataframe(
        input_edges_df.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("other"),
        )
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(edges_df)))
        )
    roots_df = edges_df.select("other", "other").distinct()
    return edges_df.union(roots_df).toDF("node", "component")


def merge_links(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find within a task, labelling each node with the minimum index in its component.

    ``labels`` holds the current labels, initially ``arange(num_nodes)``; ``edges`` is a
    ``(2, num_edges)`` array of node indices. A task that emits only these labels outputs one edge
    per node, regardless of how many edges it found.
    """
    labels = labels.copy()
    while not np.array_equal(*labels[edges]):
        endpoint_labels = labels[edges]
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour = F.least("node", F.min("other")).alias("least")
    return with_group_aggregates(edges_df, ["node"], "other", min_neighbour)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours_df.select("other", "least").toDF("node", "other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges_df)
        .select(source_node, "least")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges_df).groupBy("node")
    return (
        edges_by_node.agg(F.min("other").alias("least"), F.count("*").alias("degree"))
        .filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )
