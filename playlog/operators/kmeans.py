"""k-means with a custom initial assignment, which MLlib's DataFrame API does not support."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    desc,
    expr,
    from_json,
    lit,
    map_values,
    struct,
    transform_values,
    zip_with,
)

Means = dict[int, list[float]]

# Squared distances below this are treated as rounding error in a centroid.
_SAME_POINT_TOLERANCE = 1e-24


def kmeans(
    points: DataFrame,
    initial_cluster: Column,
    k: int,
    min_stable_fraction: float = 0.99,
    max_passes: int = 1000,
) -> DataFrame:
    """Cluster `point` arrays, adding a zero-based `segment` and squared `distance` to its centroid.

    Runs Lloyd's algorithm from `initial_cluster` until at least `min_stable_fraction` of the points
    have no closer centroid. Each iteration aggregates `points`, which should be materialized, into
    at most k * k rows. An empty cluster is reseeded at the point farthest from its nearest
    centroid. Raises RuntimeError if the clusters have not converged after `max_passes` iterations.
    """
    first_row = points.select("point").first()
    if first_row is None:
        return points.withColumns({"segment": lit(0), "distance": lit(0.0)})
    aggregates = [
        count("*"),
        *(expr(f"sum(point[{axis}])") for axis in range(len(first_row.point))),
    ]

    cluster, centroids = initial_cluster, {}
    for _ in range(max_passes):
        next_cluster = _nearest_centroid(centroids)["segment"] if centroids else cluster
        transitions = points.select(
            cluster.alias("old"), next_cluster.alias("new"), "point"
        )
        stats = np.array(
            transitions.groupBy("old", "new").agg(*aggregates).collect(), dtype=float
        )
        old, new, counts = stats[:, :3].T
        converged = counts[
            old == new
        ].sum() >= min_stable_fraction * counts.sum() and set(new) <= set(old)
        if centroids and converged:
            break
        cluster = next_cluster
        centroids = _reseed_empty_clusters(points, _compute_means(new, stats), k)
    else:
        raise RuntimeError(f"k-means has not settled after {max_passes} passes")

    centroid = _as_map(_compute_means(old, stats))[col("segment").cast("string")]
    assigned = points.withColumn("segment", cluster.cast("int"))
    return assigned.withColumn("distance", _squared_distance(centroid))


def _compute_means(labels: np.ndarray, stats: np.ndarray) -> Means:
    totals = {
        int(label): stats[labels == label, 2:].sum(axis=0) for label in set(labels)
    }
    return {label: (total[1:] / total[0]).tolist() for label, total in totals.items()}


def _reseed_empty_clusters(points: DataFrame, centroids: Means, k: int) -> Means:
    for label in sorted(set(range(k)) - set(centroids)):
        distances = points.select(
            _nearest_centroid(centroids)["distance"].alias("gap"), "point"
        )
        farthest = distances.orderBy(desc("gap"), "point").first()
        if farthest.gap < _SAME_POINT_TOLERANCE:
            break
        centroids = {**centroids, label: farthest.point}
    return centroids


def _nearest_centroid(centroids: Means) -> Column:
    def build_candidate(label: Column, centroid: Column) -> Column:
        return struct(
            _squared_distance(centroid).alias("distance"),
            label.cast("int").alias("segment"),
        )

    return array_min(map_values(transform_values(_as_map(centroids), build_candidate)))


def _as_map(centroids: Means) -> Column:
    return from_json(lit(json.dumps(centroids)), "map<string, array<double>>")


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("point", centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
