"""Segment symbols by volatility and turnover with k-means.

MLlib's k-means initialisation depends on partitioning and may leave a cluster empty. This version
starts from fixed centroids, reseeds empty clusters and sums in decimals, so the result is
deterministic regardless of partitioning. Each iteration is one aggregation with a row per cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions.evaluation import constant_array
from tickwire.functions.statistics import has_multiple_values, integer_stddev
from tickwire.market.trends import get_change_bps
from tickwire.sources.scratch import checkpoint_dataframe

Point = tuple[float, float]

# Z-scores of (volatility, turnover): low volatility, volatile and illiquid, volatile and liquid.
INITIAL_CENTROIDS: list[Point] = [(-1.0, 0.0), (0.5, -0.9), (0.5, 0.9)]

# The fit has converged when no centroid moves more than this many standard deviations.
TOLERANCE = 0.002

_MAX_ITERATIONS = 1000


def build_risk_features(bars_df: DataFrame) -> DataFrame:
    """Compute standardised log volatility and log turnover per symbol.

    Symbols with fewer than two non-null price changes are dropped.
    """
    turnover = F.greatest("daily_quote_volume", F.lit(0))
    features_df = checkpoint_dataframe(
        bars_df.groupBy("symbol")
        .agg(
            F.log1p(integer_stddev(get_change_bps()) / 100).alias("volatility_z"),
            F.log1p(F.avg(turnover)).alias("turnover_z"),
        )
        .filter(F.col("volatility_z").isNotNull())
    )
    feature_cols = features_df.columns[1:]
    feature_stats = features_df.agg(
        *(
            F.when(
                has_multiple_values(F.col(name)),
                F.array(F.avg(name), F.stddev_pop(name)),
            )
            for name in feature_cols
        )
    ).first()
    return features_df.withColumns(
        {
            name: (F.col(name) - stats[0]) / stats[1] if stats else F.lit(0.0)
            for name, stats in zip(feature_cols, feature_stats, strict=True)
        }
    )


def segment_symbols(features_df: DataFrame) -> DataFrame:
    """Add each symbol's ``segment``, numbered by ascending volatility, and its centroid."""
    centroids, means = _fit_centroids(features_df)
    segments = [
        F.struct(
            F.lit(sorted(means.values()).index(mean)).alias("segment"),
            F.lit(mean[0]).alias("centre_volatility"),
            F.lit(mean[1]).alias("centre_turnover"),
        )
        for mean in means.values()
    ]
    segment_by_cluster = F.map_from_arrays(F.lit(list(means)), F.array(*segments))
    return features_df.withColumn(
        "found", segment_by_cluster[_nearest_centroid(centroids)["cluster"]]
    ).select(*features_df.columns, "found.*")


def _fit_centroids(features_df: DataFrame) -> tuple[list[Point], dict[int, Point]]:
    """Run k-means and return the final centroids and the mean of each non-empty cluster."""
    centroids = INITIAL_CENTROIDS
    for _ in range(_MAX_ITERATIONS):
        means, farthest_points = _compute_cluster_stats(features_df, centroids)
        if not means:
            return centroids, dict(enumerate(centroids))
        can_reseed = len(means) < len(INITIAL_CENTROIDS) and farthest_points
        max_shift = max(
            math.dist(centroids[cluster], mean) for cluster, mean in means.items()
        )
        if max_shift <= TOLERANCE and not can_reseed:
            return centroids, means
        centroids = [*means.values(), *farthest_points][: len(INITIAL_CENTROIDS)]
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} passes")


def _compute_cluster_stats(
    features_df: DataFrame, centroids: list[Point]
) -> tuple[dict[int, Point], list[Point]]:
    """Return each cluster's mean, and each splittable cluster's farthest point from its centroid."""
    x, y = F.col("x"), F.col("y")
    cluster_rows = (
        features_df.select(
            _nearest_centroid(centroids).alias("nearest"), *_feature_columns()
        )
        .groupBy("nearest.cluster")
        .agg(
            F.array(F.avg(x), F.avg(y)).cast("array<double>").alias("mean"),
            F.max(F.array("nearest.distance", x, y)).alias("outermost"),
            (has_multiple_values(x) | has_multiple_values(y)).alias("can_split"),
        )
        .collect()
    )
    farthest_points = sorted(
        (row.outermost for row in cluster_rows if row.can_split), reverse=True
    )
    means = dict(sorted((row.cluster, tuple(row.mean)) for row in cluster_rows))
    return means, [tuple(point) for _, *point in farthest_points]


def _feature_columns() -> tuple[Column, Column]:
    return (
        F.col("volatility_z").cast("decimal(18,12)").alias("x"),
        F.col("turnover_z").cast("decimal(18,12)").alias("y"),
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    x, y = _feature_columns()
    distances = F.transform(
        constant_array(centroids, "array<double>"),
        lambda centroid, cluster: F.struct(
            F.hypot(x - centroid[0], y - centroid[1]).alias("distance"),
            cluster.alias("cluster"),
        ),
    )
    return F.array_min(distances)
