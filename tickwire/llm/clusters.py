"""Vector clustering: k-means, and residual quantisation to index many clusters with few centroids."""

import math
from dataclasses import dataclass

import numpy as np

MAX_CENTROIDS = 128

_ITERATIONS = 8


@dataclass(frozen=True)
class Clusters:
    """A residual quantiser: each cluster centre is the sum of one centroid from every codebook."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "Clusters":
        """Fit about ``num_clusters`` clusters, training each codebook on the previous residuals."""
        num_levels = max(1, math.ceil(math.log(num_clusters, MAX_CENTROIDS)))
        codebooks = []
        for _ in range(num_levels):
            codebooks.append(
                k_means(sample, math.ceil(num_clusters ** (1 / num_levels)))
            )
            sample = (
                sample
                - codebooks[-1][squared_distances(sample, codebooks[-1]).argmin(axis=1)]
            )
        return cls(codebooks)

    @property
    def width(self) -> int:
        """The dimensionality of the centroids."""
        return self.codebooks[0].shape[1]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of up to ``k`` approximate nearest clusters per vector, by beam search."""
        row_indices = np.arange(len(vectors))[:, None]
        cluster_ids = np.zeros_like(row_indices)
        residuals = vectors[:, None, :]
        for codebook in self.codebooks:
            distances = squared_distances(residuals, codebook).reshape(len(vectors), -1)
            parent, code = np.divmod(np.argsort(distances)[:, :k], len(codebook))
            cluster_ids = cluster_ids[row_indices, parent] * len(codebook) + code
            residuals = residuals[row_indices, parent] - codebook[code]
        return cluster_ids


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids, seeded with k-means++ to avoid crowding one dense region."""
    rng = np.random.default_rng(0)
    seeds = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(seeds) < min(k, len(points)) and min_sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_ITERATIONS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        membership = (assignments == np.unique(assignments)[:, None]).astype(
            points.dtype
        )
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with the centroids along the last axis."""
    sq_norms = np.square(points).sum(axis=-1, keepdims=True) + np.square(centroids).sum(
        axis=1
    )
    return sq_norms - 2 * points @ centroids.T
