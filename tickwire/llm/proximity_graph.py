"""A flat proximity graph for approximate nearest neighbor search over one shard's unit vectors.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single
Node", 2019. Searches are vectorized across batches of queries. A graph is stored as a matrix with
one row of neighbors per node, padded with -1.
"""

import numpy as np

from tickwire.llm import arrays
from tickwire.llm.clusters import k_means, squared_distances

MAX_DEGREE = 16
ALPHA = 1.2
NODES_PER_MEDOID = 24
QUERY_BATCH_SIZE = 256

# Distances within a cluster are similar, so nothing is pruned, no edge would leave the cluster and
# searches entering it would get stuck. After this many nearest edges, a node therefore prefers
# candidates that are at least ``ALPHA`` times farther away.
NEAR_EDGES = 10

# Edges to the nearest previously inserted nodes. Never pruned, so dense clusters stay connected.
PROTECTED_EDGES = 2

_EXPANSIONS_PER_STEP = 4
_FALLBACK_PRIORITY = 4.0
_REVERSE_EDGE_BATCH_SIZE = 12
_PAIR_BATCH_SIZE = 1 << 12

# A full matrix product is faster than pairwise dot products once this fraction of cells is needed.
_DENSITY_THRESHOLD = 0.25


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the node nearest to each k-means centroid."""
    centroids = k_means(vectors, len(vectors) // NODES_PER_MEDOID + 1)
    return np.unique(squared_distances(centroids, vectors).argmin(axis=1))


def build_graph(vectors: np.ndarray, beam_width: int) -> np.ndarray:
    """Insert nodes in growing batches: search, prune the candidates, then add reverse edges."""
    graph, protected_edges = (
        np.full((len(vectors), width), -1) for width in (MAX_DEGREE, PROTECTED_EDGES)
    )
    entry_points = find_medoids(vectors)
    graph[entry_points] = robust_prune(
        vectors, entry_points, np.tile(entry_points, (len(entry_points), 1))
    )
    protected_edges[entry_points[1:], 0] = entry_points[
        _find_nearest_predecessors(vectors[entry_points])
    ]
    pending = np.random.default_rng(0).permutation(
        np.setdiff1d(np.arange(len(vectors)), entry_points)
    )
    while len(pending):
        batch_size = min(len(vectors) - len(pending), QUERY_BATCH_SIZE)
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        nearest, _ = greedy_search(
            vectors, graph, entry_points, vectors[batch], beam_width
        )
        graph[batch] = robust_prune(
            vectors, batch, np.hstack([nearest, graph[nearest[:, 0]]])
        )
        protected_edges[batch] = nearest[:, :PROTECTED_EDGES]
        _add_reverse_edges(vectors, graph, batch)
    return np.hstack([graph, protected_edges])


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select each node's neighbors from its candidates, nearest first.

    A candidate is pruned if an already selected neighbor is ``ALPHA`` times closer to it than the
    node is, since a search can reach it through that neighbor. This keeps edge directions diverse.
    """
    rows = np.arange(len(nodes))
    points = vectors[candidates]
    distances = 1 - np.einsum("ncd,nd->nc", points, vectors[nodes])
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    scaled_pairwise = ALPHA**2 * (1 - points @ points.transpose(0, 2, 1))
    neighbors = np.empty((len(nodes), MAX_DEGREE), np.int64)
    far_threshold = -np.inf
    for slot in range(MAX_DEGREE):
        best = (distances + _FALLBACK_PRIORITY * (distances < far_threshold)).argmin(
            axis=1
        )
        if slot == NEAR_EDGES - 1:
            far_threshold = ALPHA**2 * distances[rows, best, None]
        neighbors[:, slot] = np.where(
            distances[rows, best] < np.inf, candidates[rows, best], -1
        )
        is_pruned = (scaled_pairwise[rows, best] <= distances) | (
            candidates == neighbors[:, [slot]]
        )
        distances[is_pruned] = np.inf
    return neighbors


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found for each query and their cosine similarities.

    Each search expands its nearest unexpanded nodes until every node in the beam is expanded.
    """
    nearest = np.full((len(queries), beam_width), -1)
    cosines = np.full((len(queries), beam_width), -np.inf)
    is_unexpanded = np.zeros(nearest.shape, bool)
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    frontier = np.tile(entry_points, (len(queries), 1))
    while len(active):
        is_new = ~visited[active[:, None], frontier]
        is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        query_ids = active[np.nonzero(is_new)[0]]
        nodes = frontier[is_new]
        visited[query_ids, nodes] = True
        frontier_cosines = np.full(frontier.shape, -np.inf)
        frontier_cosines[is_new] = compute_pair_cosines(
            queries, vectors, query_ids, nodes
        )
        top_k = np.argsort(-np.hstack([cosines[active], frontier_cosines]), axis=1)[
            :, :beam_width
        ]
        updates = (np.where(is_new, frontier, -1), frontier_cosines, is_new)
        for state, update in zip(
            (nearest, cosines, is_unexpanded), updates, strict=True
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), top_k, axis=1
            )

        active = np.flatnonzero(is_unexpanded.any(axis=1))
        slots = np.argsort(~is_unexpanded[active], axis=1, kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        to_expand = active[:, None], slots
        frontier = np.where(
            is_unexpanded[to_expand][:, :, None], graph[nearest[to_expand]], -1
        )
        frontier = np.sort(
            frontier.reshape(len(active), slots.shape[1] * graph.shape[1]), axis=1
        )
        is_unexpanded[to_expand] = False
    return nearest, cosines


class RangeSearch:
    """Finds any number of nodes near a query by greedy search, then breadth-first expansion."""

    def __init__(self, vectors: np.ndarray, graph: np.ndarray) -> None:
        self._vectors = vectors
        self._graph = graph
        self._entries = find_medoids(vectors)
        src = np.nonzero(graph >= 0)[0]
        node_ids = np.arange(len(vectors))
        dst = graph[graph >= 0]
        edges = np.unique(np.r_[src, dst, node_ids] << 32 | np.r_[dst, src, node_ids])
        self._adjacent = edges & 0xFFFFFFFF
        self._starts = np.searchsorted(edges, node_ids << 32)

    def candidates(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Return a boolean query-by-node mask of candidate matches.

        Candidates are the few nearest nodes plus all nodes found with a similarity of at least
        ``min_cosine``. Their edges are followed in both directions until no new node is in range.
        """
        nearest, cosines = greedy_search(
            self._vectors, self._graph, self._entries, queries, beam_width
        )
        found = np.zeros((len(self._vectors), len(queries)), bool)
        is_seed = cosines >= min_cosine
        is_seed[:, :_EXPANSIONS_PER_STEP] = nearest[:, :_EXPANSIONS_PER_STEP] >= 0
        found[nearest[is_seed], np.nonzero(is_seed)[0]] = True
        visited = np.packbits(found, axis=1)
        while True:
            adjacent = np.packbits(found, axis=1)[self._adjacent]
            reached = np.bitwise_or.reduceat(adjacent, self._starts)
            nodes, query_ids = np.nonzero(
                np.unpackbits(reached & ~visited, axis=1).view(bool)
            )
            if not len(nodes):
                return found.T
            found[nodes, query_ids] = (
                compute_pair_cosines(queries, self._vectors, query_ids, nodes)
                >= min_cosine
            )
            visited |= reached


def compute_pair_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine of each ``left[rows[i]]`` and ``right[columns[i]]``, in the input dtype."""
    if len(rows) >= _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    cosines = np.empty(len(rows), left.dtype)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        pairs = left.take(rows[batch], axis=0), right.take(columns[batch], axis=0)
        cosines[batch] = np.einsum("nd,nd->n", *pairs)
    return cosines


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, inserted: np.ndarray
) -> None:
    """Add each inserted node as a candidate of its neighbors and re-prune their adjacency lists."""
    rows, slots = np.nonzero(graph[inserted] >= 0)
    reverse_edges = np.sort(graph[inserted[rows], slots] << 32 | inserted[rows])
    while len(reverse_edges):
        starts = np.flatnonzero(arrays.run_starts(reverse_edges >> 32))
        group_ids = arrays.offsets_to_row_indices(np.append(starts, len(reverse_edges)))
        ranks = np.arange(len(reverse_edges)) - starts[group_ids]
        nodes = reverse_edges[starts] >> 32
        in_batch = ranks < _REVERSE_EDGE_BATCH_SIZE
        candidates = np.full((len(nodes), _REVERSE_EDGE_BATCH_SIZE), -1)
        candidates[group_ids[in_batch], ranks[in_batch]] = (
            reverse_edges[in_batch] & 0xFFFFFFFF
        )
        graph[nodes] = robust_prune(
            vectors, nodes, np.hstack([graph[nodes], candidates])
        )
        reverse_edges = reverse_edges[~in_batch]


def _find_nearest_predecessors(vectors: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding vector for every vector except the first."""
    is_earlier = np.tri(len(vectors), k=-1, dtype=bool)
    return np.where(is_earlier, vectors @ vectors.T, -np.inf).argmax(axis=1)[1:]
