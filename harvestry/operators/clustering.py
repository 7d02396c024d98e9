"""k-means clustering with no empty clusters and centroids equal to the cluster means.

A single k-means run often converges to a poor local optimum, and each restart costs many passes
over the data. Spark therefore first summarizes the points into a fixed number of micro-clusters.
Multiple trials run on that summary, and only the best result is refined on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from harvestry.storage.scratch import checkpoint

Centroids = list[list[float]]

# Clustering has converged once at most this fraction of rows would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 200

_SUMMARY_POINTS_PER_CLUSTER = 30
_SUMMARY_ITERATIONS = 2
_TRIAL_RUNS = 60
_TRIAL_ITERATIONS = 12


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster_id`` and the Euclidean ``distance`` to the cluster mean.

    Identical points share a cluster, and all ``k`` clusters are non-empty if there are at least
    ``k`` distinct points. Only centroids are collected to the driver.
    """
    points = checkpoint(df)
    feature_array = F.array(*features)
    # Spark's KMeans fails with fewer than two distinct points.
    if not points.agg(F.min(feature_array) != F.max(feature_array)).first()[0]:
        return points.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    vectors = points.select(array_to_vector(feature_array).alias("features"))
    summary_size = k * _SUMMARY_POINTS_PER_CLUSTER
    model = KMeans(k=summary_size, seed=seed, maxIter=_SUMMARY_ITERATIONS).fit(vectors)
    initial_centroids = _select_initial_centroids(
        model.clusterCenters(), model.summary.clusterSizes, k, seed
    )
    centroids, means = refine_centroids(points, features, initial_centroids, k)
    squared_distance = F.get(_squared_distances(features, means), "cluster_id")
    assigned = points.withColumn("cluster_id", _nearest_centroid(features, centroids))
    return assigned.withColumn("distance", F.sqrt(squared_distance))


def refine_centroids(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm to convergence and return the centroids and their cluster means.

    Iteration stops once the fraction of rows that would be reassigned is within tolerance. An empty
    or missing cluster is replaced by splitting another.
    """
    for _ in range(_MAX_ITERATIONS):
        clusters = _compute_cluster_stats(points, features, centroids)
        centroids = [centroids[cluster.cluster_id] for cluster in clusters]
        means = [cluster.mean for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        if len(clusters) < k and splittable:
            largest = max(splittable, key=lambda cluster: cluster.size)
            other_means = [
                cluster.mean for cluster in clusters if cluster is not largest
            ]
            centroids = [*other_means, largest.lowest, largest.highest]
            continue
        n_reassigned = points.filter(
            _nearest_centroid(features, centroids) != _nearest_centroid(features, means)
        ).count()
        if n_reassigned <= _CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return centroids, means
        centroids = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _select_initial_centroids(
    means: list[np.ndarray], sizes: list[int], k: int, seed: int
) -> Centroids:
    """Return the centroids of the lowest-cost k-means trial on the micro-cluster means."""
    points, weights = map(
        np.array, zip(*((mean, size) for mean, size in zip(means, sizes) if size))
    )
    if len(points) <= k:
        return points.tolist()
    rng = np.random.default_rng(seed)
    trials = (_run_weighted_kmeans(points, weights, k, rng) for _ in range(_TRIAL_RUNS))
    return min(trials)[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run weighted k-means with k-means++ initialization.

    Returns the weighted sum of squared distances and the centroids.
    """

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_TRIAL_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return weights @ squared_distances(centroids).min(axis=1), centroids.tolist()


def _compute_cluster_stats(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> list[Row]:
    clusters = points.groupBy(
        _nearest_centroid(features, centroids).alias("cluster_id")
    ).agg(
        F.count("*").alias("size"),
        F.array(*(F.avg(name) for name in features)).alias("mean"),
        F.min(F.array(*features)).alias("lowest"),
        F.max(F.array(*features)).alias("highest"),
    )
    return sorted(clusters.collect())


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    columns = [F.col(name) for name in features]
    return F.array(
        *(
            sum((column - coord) ** 2 for column, coord in zip(columns, centroid))
            for centroid in centroids
        )
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
