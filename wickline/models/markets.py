"""Cluster symbols into market types by trading activity and price range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wickline.operators.candles import is_valid_candle
from wickline.operators.ordering import add_row_numbers

# K-means has converged when another iteration would reassign at most this fraction of symbols.
SETTLED_SHARE = 0.01
# Every iteration lowers the inertia, so k-means converges; this limit only guards against bugs.
MAX_STEPS = 1000

_FEATURES = {"x": "activity", "y": "mean_range"}

Centroid = tuple[float, float]


def cluster_markets(
    candles: DataFrame, num_clusters: int = 4, min_candles: int = 5
) -> DataFrame:
    """Return each symbol's activity, mean range and k-means ``cluster_id``.

    Both features are standardized for clustering. K-means is initialized with equal-sized groups
    by activity instead of random centroids, so it is deterministic and can only improve on that
    baseline. Each iteration is one aggregation, and only the cluster summaries are collected.
    """
    profiles = add_row_numbers(
        _build_symbol_profiles(candles, min_candles), ["activity", "symbol"]
    )
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in _FEATURES.values()
    ]
    num_symbols, *scales = profiles.agg(F.count("*"), *stddevs).first()
    points = profiles.withColumns(
        {
            axis: F.col(feature) / scale if scale else F.lit(0.0)
            for (axis, feature), scale in zip(_FEATURES.items(), scales)
        }
    )
    cluster = (
        _run_kmeans(
            points, _assign_equal_groups(num_symbols, num_clusters), num_clusters
        )
        if num_symbols
        else F.lit(0)
    )
    return points.select(
        "symbol", *_FEATURES.values(), cluster.cast("int").alias("cluster_id")
    )


def _build_symbol_profiles(candles: DataFrame, min_candles: int) -> DataFrame:
    profiles = (
        candles.filter(is_valid_candle() & (F.col("trade_count") > 0))
        .groupBy("symbol")
        .agg(
            F.log(F.avg("trade_count")).alias("activity"),
            F.avg((F.col("high") - F.col("low")) / F.col("close")).alias("mean_range"),
            F.count("*").alias("candles"),
        )
    )
    return profiles.filter(F.col("candles") >= min_candles)


def _assign_equal_groups(num_rows: int, num_groups: int) -> Column:
    """Bucket by ``row_no`` into consecutive groups, larger first, differing by at most one row."""
    base_size, remainder = divmod(num_rows, num_groups)
    ends = [group * base_size + min(group, remainder) for group in range(1, num_groups)]
    return sum(((F.col("row_no") > end).cast("int") for end in ends), F.lit(0))


def _run_kmeans(points: DataFrame, assignment: Column, num_clusters: int) -> Column:
    """Run k-means until the assignments converge and all possible clusters are non-empty."""
    target_clusters = points.select(*_FEATURES).distinct().limit(num_clusters).count()
    clusters = _summarize_clusters(points, assignment, assignment)
    num_points = sum(cluster.size for cluster in clusters)
    for _ in range(MAX_STEPS):
        next_assignment = _nearest_centroid(
            _compute_centroids(clusters, target_clusters)
        )
        next_clusters = _summarize_clusters(points, next_assignment, assignment)
        num_reassigned = sum(cluster.moved for cluster in next_clusters)
        if (
            len(clusters) >= target_clusters
            and num_reassigned <= SETTLED_SHARE * num_points
        ):
            return assignment
        assignment, clusters = next_assignment, next_clusters
    raise RuntimeError(f"the clusters have not settled after {MAX_STEPS} steps")


def _summarize_clusters(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    """Collect one summary row per non-empty cluster."""
    point = F.struct(*_FEATURES)
    summaries = points.groupBy(assignment.alias("cluster")).agg(
        F.count("*").alias("size"),
        F.count_if(assignment != previous_assignment).alias("moved"),
        F.struct(*map(F.avg, _FEATURES)).alias("centre"),
        F.min(point).alias("lowest"),
        F.max(point).alias("highest"),
    )
    return sorted(summaries.collect())


def _compute_centroids(clusters: Sequence[Row], target_clusters: int) -> list[Centroid]:
    """Return the cluster means. If one is empty, split the largest splittable cluster in two."""
    centroids = [tuple(cluster.centre) for cluster in clusters]
    if len(clusters) < target_clusters:
        cluster_to_split = max(
            clusters,
            key=lambda cluster: (cluster.lowest != cluster.highest, cluster.size),
        )
        centroids[clusters.index(cluster_to_split)] = tuple(cluster_to_split.lowest)
        centroids.append(tuple(cluster_to_split.highest))
    return centroids


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids)
    )
    return F.array_position(distances, F.array_min(distances)) - 1
