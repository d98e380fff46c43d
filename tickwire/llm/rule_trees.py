"""Generate candidate rules from the decision paths of shallow gradient-boosted trees."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tickwire.llm.logistic import sigmoid

NUM_TREES = 60
MAX_DEPTH = 3

_NUM_BINS = 64
_LEARNING_RATE = 0.2
_ROW_SAMPLE_FRACTION = 0.5
_FEATURE_SAMPLE_FRACTION = 0.5
_MIN_LEAF_ROWS = 3
_L2_PENALTY = 1.0


class Condition(NamedTuple):
    """A threshold predicate (``>`` or ``<=``) on one statistic."""

    statistic: str
    is_above: bool
    threshold: float

    def test(self, statistics):
        """Evaluate the condition on a mapping of names to arrays, or on a Spark struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def generate_candidate_rules(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Rule]:
    """Return the distinct decision paths to all non-root tree nodes, shortest first.

    Each tree is fitted on a random subsample of rows and features to diversify the rules.
    """
    rng = np.random.default_rng(0)
    bins = {name: _bin_by_quantile(values) for name, values in statistics.items()}
    logits = np.zeros(len(labels))
    paths: list[Rule] = []
    for _ in range(NUM_TREES):
        probs = sigmoid(logits)
        is_sampled = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        features = rng.permutation(list(bins))[
            : max(1, round(_FEATURE_SAMPLE_FRACTION * len(bins)))
        ]
        grad_stats = (
            np.stack([labels - probs, probs * (1 - probs), np.ones(len(labels))])
            * is_sampled
        )
        builder = _TreeBuilder(
            statistics, {name: bins[name] for name in features.tolist()}, grad_stats
        )
        for path, rows in builder.leaves((), np.arange(len(labels))):
            residual, hessian, _ = grad_stats[:, rows].sum(axis=1)
            logits[rows] += _LEARNING_RATE * residual / (hessian + _L2_PENALTY)
            paths += [tuple(sorted(path[:depth])) for depth in range(1, len(path) + 1)]
    return sorted(dict.fromkeys(paths), key=len)


class _TreeBuilder(NamedTuple):
    """Builds one tree. ``sums`` holds (residual, Hessian, 1) per row, or zeros if not sampled."""

    statistics: Mapping[str, np.ndarray]
    bins: Mapping[str, np.ndarray]
    sums: np.ndarray

    def leaves(self, path: Rule, rows: np.ndarray) -> Iterator[tuple[Rule, np.ndarray]]:
        split = self._best_split(rows) if len(path) < MAX_DEPTH else None
        if split is None:
            yield path, rows
            return
        name, is_above = split
        values = self.statistics[name][rows]
        threshold = float(values[~is_above].max() + values[is_above].min()) / 2
        for branch in (False, True):
            condition = Condition(name, branch, threshold)
            yield from self.leaves((*path, condition), rows[is_above == branch])

    def _best_split(self, rows: np.ndarray) -> tuple[str, np.ndarray] | None:
        best_split = None
        best_gain = 1e-6
        grad_stats = self.sums[:, rows]
        for name, bins in self.bins.items():
            bins = bins[rows]
            left = np.cumsum(
                [np.bincount(bins, stat, _NUM_BINS) for stat in grad_stats], axis=1
            )
            right = left[:, -1:] - left
            gains = (
                _compute_gain(left) + _compute_gain(right) - _compute_gain(left[:, -1])
            )
            gains[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
            if gains.max() > best_gain:
                best_split = (name, bins > gains.argmax())
                best_gain = gains.max()
        return best_split


def _compute_gain(grad_stats: np.ndarray) -> np.ndarray:
    """Compute the loss reduction of a Newton step from the summed residuals and Hessians."""
    return grad_stats[0] ** 2 / (grad_stats[1] + _L2_PENALTY)


def _bin_by_quantile(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.sort(values), values) * _NUM_BINS // max(len(values), 1)
