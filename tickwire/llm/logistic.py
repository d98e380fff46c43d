"""Sparse logistic regression on binary features.

Fitted by coordinate descent with Newton steps; see Friedman, Hastie and Tibshirani, "Regularization
Paths for Generalized Linear Models via Coordinate Descent", 2010.
"""

from collections.abc import Mapping, Sequence

import numpy as np

MAX_SWEEPS = 200

_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 1.0
_SWEEPS_PER_FULL_SWEEP = 10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    feature_rows: Sequence[np.ndarray],
    labels: np.ndarray,
    lasso: float,
    ridge: float = 0.0,
    importance: np.ndarray | None = None,
    coupling: Mapping[int, Mapping[int, float]] | None = None,
    lowest_weight: float = -np.inf,
) -> tuple[np.ndarray, float]:
    """Fit the model and return the feature weights and the intercept.

    ``feature_rows`` holds, for each feature, the indices of the examples that have it.

    Minimizes the log loss, weighted by ``importance``, plus ``lasso * |w|``, ``ridge * w**2 / 2``
    and ``w' coupling w / 2``. A pseudocount of 0.5 is added to each class, which keeps the
    intercept finite when all labels are the same, and 0 when there are no labels.
    """
    labels = np.append(labels, 0.5)
    importance = (
        np.ones(len(labels)) if importance is None else np.append(importance, 1.0)
    )
    weights, intercept, logits = np.zeros(len(feature_rows)), 0.0, np.zeros(len(labels))

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        gradient = np.sum(importance[rows] * (probs - labels[rows]))
        return gradient, np.sum(importance[rows] * probs * (1 - probs)) + 1e-9

    def update_weight(feature: int) -> float:
        weight = weights[feature]
        coupled = (coupling or {}).get(feature, {})
        gradient, hessian = compute_derivatives(feature_rows[feature])
        gradient += ridge * weight + sum(
            strength * weights[other] for other, strength in coupled.items()
        )
        hessian += ridge + coupled.get(feature, 0.0)
        newton_weight = weight - gradient / hessian
        target = max(
            np.sign(newton_weight) * max(abs(newton_weight) - lasso / hessian, 0.0),
            lowest_weight,
        )
        step = min(max(target - weight, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)
        weights[feature] += step
        logits[feature_rows[feature]] += step
        return abs(step)

    converged = True
    for sweep in range(MAX_SWEEPS):
        gradient, hessian = compute_derivatives(slice(None))
        intercept_step = min(max(-gradient / hessian, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)
        intercept += intercept_step
        logits += intercept_step
        is_full_sweep = converged or sweep % _SWEEPS_PER_FULL_SWEEP == 0
        features = (
            range(len(weights)) if is_full_sweep else np.flatnonzero(weights).tolist()
        )
        converged = (
            max([abs(intercept_step), *map(update_weight, features)]) < _TOLERANCE
        )
        if converged and is_full_sweep:
            break
    return weights, float(intercept)
