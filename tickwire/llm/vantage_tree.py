"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

Each node splits its fingerprints into those inside and outside a radius around its vantage point.
By the triangle inequality, a query at distance ``d`` from that point can have neighbours within
``max_distance`` on the inside only if ``d - max_distance <= radius``, and on the outside only if
``d + max_distance > radius``. See Yianilos, "Data Structures and Algorithms for Nearest Neighbor
Search in General Metric Spaces", 1993.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickwire.operators.components import merge_links

# Below this many fingerprints, brute-force comparison is faster than descending further.
LEAF_SIZE = 128

_NUM_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree: node 1 is the root, ``2n`` the inner child of ``n``."""

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "VantageTree":
        """Build a tree whose ``2 ** depth`` leaves partition the fingerprints about evenly."""
        tree = cls(np.zeros(1 << depth, np.uint64), np.full(1 << depth, 64, np.int8))
        stack = [(1, np.random.default_rng(0).permutation(np.sort(points)))]
        while stack:
            node, members = stack.pop()
            if node < len(tree.radii) and len(members) > 1:
                tree.vantages[node], tree.radii[node] = _find_balanced_split(
                    members[:_SPLIT_SAMPLE_SIZE]
                )
                is_inside = tree._beyond(node, members) <= 0
                stack += [
                    (2 * node, members[is_inside]),
                    (2 * node + 1, members[~is_inside]),
                ]
        return tree

    def leaves(
        self, index_points: np.ndarray, probe_points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each non-empty leaf's id with the index points and probe points routed to it.

        A probe point goes to every leaf that the triangle inequality cannot prune. An index point
        just inside a boundary also probes the outside. The reverse is unnecessary: of two close
        index points in different leaves, exactly one probes the other's leaf.
        """
        stack = [(1, index_points, probe_points)]
        while stack:
            node, index_points, probe_points = stack.pop()
            if not len(index_points) and not len(probe_points):
                continue
            if node >= len(self.radii):
                yield node - len(self.radii), index_points, probe_points
                continue
            index_margin = self._beyond(node, index_points)
            probe_margin = self._beyond(node, probe_points)
            outer_probes = [
                probe_points[probe_margin > -max_distance],
                index_points[(index_margin <= 0) & (index_margin > -max_distance)],
            ]
            stack.append(
                (
                    2 * node,
                    index_points[index_margin <= 0],
                    probe_points[probe_margin <= max_distance],
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    index_points[index_margin > 0],
                    np.concatenate(outer_probes),
                )
            )

    def _beyond(self, node: int, points: np.ndarray) -> np.ndarray:
        """Return each point's distance from the node's vantage point minus the node's radius."""
        return (
            np.bitwise_count(points ^ self.vantages[node]).view(np.int8)
            - self.radii[node]
        )


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which a balanced tree has at most ``leaf_size`` points per leaf."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


def find_spanning_links(
    index_points: np.ndarray, probe_points: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return links that connect each index point with all points within ``max_distance`` of it.

    The result is a ``(2, n)`` array of fingerprints. Every close pair is found. Pairs are merged
    incrementally, so even a dense cluster needs at most one link per fingerprint, both in memory
    and in the output.
    """
    points = np.union1d(index_points, probe_points)
    roots = np.arange(len(points))
    buffer = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for pairs in _iter_close_pairs(index_points, probe_points, max_distance):
        buffer.append(np.searchsorted(points, pairs))
        num_buffered += pairs.shape[1]
        if num_buffered > len(points):
            roots = merge_links(roots, np.hstack(buffer))
            buffer = buffer[:1]
            num_buffered = 0
    roots = merge_links(roots, np.hstack(buffer))
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return np.stack([points[non_roots], points[roots[non_roots]]])


def _iter_close_pairs(
    index_points: np.ndarray, probe_points: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    tree = VantageTree.fit(
        index_points, compute_tree_depth(len(index_points), LEAF_SIZE)
    )
    for _, leaf_points, leaf_probes in tree.leaves(
        index_points, probe_points, max_distance
    ):
        if not len(leaf_points):
            continue
        queries = np.concatenate([leaf_points, leaf_probes])
        block_size = max(1, _COMPARISON_BATCH_SIZE // len(leaf_points))
        for block in np.split(queries, range(block_size, len(queries), block_size)):
            matches = np.flatnonzero(
                np.bitwise_count(leaf_points[:, None] ^ block) <= max_distance
            )
            if len(matches):
                yield np.stack(
                    [leaf_points[matches // len(block)], block[matches % len(block)]]
                )


def _find_balanced_split(points: np.ndarray) -> tuple[int, int]:
    """Return the vantage point (among the first few) and radius that split points most evenly."""
    distances = np.bitwise_count(points[:_NUM_VANTAGE_CANDIDATES, None] ^ points)
    inside_counts = np.cumsum(
        [np.bincount(row, minlength=65) for row in distances], axis=1
    )
    candidate, radius = np.unravel_index(
        np.abs(2 * inside_counts - len(points)).argmin(), inside_counts.shape
    )
    return points[candidate], radius
