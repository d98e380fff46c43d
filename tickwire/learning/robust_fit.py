"""Robust linear regression with the Huber loss, which limits the influence of outliers.

MLlib's Huber regression also estimates a scale, which shifts the threshold; here it is fixed. Each
iteration evaluates several damped Newton steps in one pass over the data and keeps the best. The
most damped step is iteratively reweighted least squares (IRLS), which always reduces the loss; the
least damped step converges in a few iterations because the loss is piecewise quadratic.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.evaluation import constant_array
from tickwire.functions.statistics import has_multiple_values
from tickwire.operators.frames import where_present
from tickwire.sources.scratch import checkpoint_dataframe

# Residuals beyond this many percentage points are penalised linearly instead of quadratically.
HUBER_THRESHOLD = 2.0

_DAMPING_FACTORS = (1.0, 0.5, 0.2, 0.1, 3e-2, 1e-2, 1e-3, 1e-4, 1e-6, 1e-9)
_RELATIVE_TOLERANCE = 1e-13
_MAX_ITERATIONS = 500


class RobustLine(NamedTuple):
    """A fitted line. Only ``point_count`` is set if x has fewer than two distinct values."""

    point_count: int
    slope: float | None = None
    intercept: float | None = None
    mean_loss: float | None = None


class _CandidateFit(NamedTuple):
    """A candidate (intercept, slope) with its total loss, negative gradient and Hessian terms."""

    loss: float
    line: np.ndarray
    downhill: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the line after one Newton step, with outlier weights scaled by ``damping``."""
        hessian = self.inlier_curvature + damping * self.outlier_curvature
        return self.line + np.linalg.lstsq(hessian, self.downhill)[0]


def fit_robust_line(
    df: DataFrame, x_col: str, y_col: str, threshold: float = HUBER_THRESHOLD
) -> RobustLine:
    """Regress ``y_col`` on ``x_col`` by minimising mean Huber loss, skipping nulls in either."""
    points_df = checkpoint_dataframe(
        where_present(df, x_col, y_col)
        .groupBy(
            F.col(x_col).cast("double").alias("x"),
            F.col(y_col).cast("double").alias("y"),
        )
        .agg(F.count("*").alias("weight"))
    )
    count, has_x_variance, x_mean, x_stddev, intercept = points_df.agg(
        F.sum("weight"),
        has_multiple_values(F.col("x")),
        F.avg("x"),
        F.stddev_pop("x"),
        F.percentile_approx("y", 0.5),
    ).first()
    if not has_x_variance:
        return RobustLine(count or 0)

    points_df = points_df.withColumn("x", (F.col("x") - x_mean) / x_stddev)
    best = _select_best_candidate(points_df, [np.array([intercept, 0.0])], threshold)
    for _ in range(_MAX_ITERATIONS):
        candidate = _select_best_candidate(
            points_df, [best.step(damping) for damping in _DAMPING_FACTORS], threshold
        )
        if candidate.loss >= best.loss * (1 - _RELATIVE_TOLERANCE):
            intercept = float(best.line[0])
            slope = float(best.line[1]) / x_stddev
            return RobustLine(
                count, slope, intercept - slope * x_mean, best.loss / count
            )
        best = candidate
    raise RuntimeError(f"the robust fit did not converge in {_MAX_ITERATIONS} passes")


def _select_best_candidate(
    points_df: DataFrame, lines: list[np.ndarray], threshold: float
) -> _CandidateFit:
    """Evaluate the candidate lines in a single pass and return the one with the lowest loss."""
    x = F.col("x")
    weight = F.col("weight")
    residual = F.col("residual")
    abs_error = F.abs(residual)
    is_inlier = abs_error <= threshold
    loss = F.when(is_inlier, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )
    influence = weight * F.signum(residual) * F.least(abs_error, F.lit(threshold))

    def build_hessian(point_weight: Column) -> Column:
        moments = [
            F.sum(point_weight),
            F.sum(point_weight * x),
            F.sum(point_weight * x * x),
        ]
        return F.array(F.array(*moments[:2]), F.array(*moments[1:]))

    candidates = constant_array([line.tolist() for line in lines], "array<double>")
    trials_df = (
        points_df.select("*", F.posexplode(candidates).alias("trial", "line"))
        .withColumn("residual", F.col("y") - F.col("line")[0] - F.col("line")[1] * x)
        .groupBy("trial")
        .agg(
            F.sum(weight * loss).alias("loss"),
            F.array(F.sum(influence), F.sum(influence * x)),
            build_hessian(F.when(is_inlier, weight).otherwise(0.0)),
            build_hessian(
                F.when(is_inlier, 0.0).otherwise(weight * threshold / abs_error)
            ),
        )
    )
    best_index, min_loss, *derivatives = trials_df.orderBy("loss", "trial").first()
    return _CandidateFit(min_loss, lines[best_index], *map(np.array, derivatives))
