"""Cluster URLs by their score distribution using k-means."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.operators.scores import filter_valid_reviews
from siftwell.session import materialize

Centroid = tuple[float, float, float]

# Shares of low, middle and high scores for a negative, a neutral, a positive and a polarized URL.
INITIAL_CENTROIDS: tuple[Centroid, ...] = (
    (1.0, 0.0, 0.0),
    (0.0, 1.0, 0.0),
    (0.0, 0.0, 1.0),
    (0.5, 0.0, 0.5),
)

LOW_SCORE = 2
HIGH_SCORE = 4

_AXES = ("low", "middle", "high")

# Distances this close to the minimum count as ties, so that floating-point summation order cannot change the result.
_TIE_TOLERANCE = 1e-12


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return F.lit([list(centroid) for centroid in centroids])


def _nearest_centroid(centroids_col: str, num_clusters: int) -> Column:
    """Return the 1-based index of the nearest centroid in an array column. Ties go to the lowest index."""

    def squared_distance(index: int) -> Column:
        diffs = [
            F.col(axis) - F.col(centroids_col)[index][dimension]
            for dimension, axis in enumerate(_AXES)
        ]
        return reduce(add, (diff * diff for diff in diffs))

    distances = [squared_distance(index) for index in range(num_clusters)]
    threshold = F.array_min(F.array(*distances)) + _TIE_TOLERANCE
    return F.coalesce(
        *(
            F.when(distance <= threshold, cluster_id)
            for cluster_id, distance in enumerate(distances, 1)
        )
    )


def cluster_urls(
    reviews: DataFrame,
    min_reviews: int = 5,
    start: Sequence[Centroid] = INITIAL_CENTROIDS,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign each URL with enough reviews to a cluster, by its shares of low, middle and high scores.

    Fixed initial centroids, which Spark ML's k-means does not support, give each cluster id a stable
    meaning. Each iteration runs one aggregation over the URLs and collects one row per cluster.
    """
    score = F.col("score")
    buckets = (
        score <= LOW_SCORE,
        (score > LOW_SCORE) & (score < HIGH_SCORE),
        score >= HIGH_SCORE,
    )
    shares = [
        (F.count_if(bucket) / F.count("*")).alias(axis)
        for axis, bucket in zip(_AXES, buckets, strict=True)
    ]
    per_url = (
        filter_valid_reviews(reviews)
        .groupBy("url")
        .agg(F.count("*").alias("num_reviews"), *shares)
    )
    points = materialize(per_url.filter(F.col("num_reviews") >= min_reviews))

    cluster = _nearest_centroid("centres", len(start))
    prev_cluster = _nearest_centroid("centres_before", len(start))
    aggregates = [
        F.count_if(F.col("cluster") != prev_cluster).alias("switched"),
        *(F.avg(axis) for axis in _AXES),
    ]
    centroids = prev_centroids = list(start)
    for iteration in range(max_iterations):
        cluster_stats = (
            points.withColumns(
                {
                    "centres": _centroids_literal(centroids),
                    "centres_before": _centroids_literal(prev_centroids),
                }
            )
            .withColumn("cluster", cluster)
            .groupBy("cluster")
            .agg(*aggregates)
            .collect()
        )
        means = {cluster_id: tuple(mean) for cluster_id, _, *mean in cluster_stats}
        prev_centroids, centroids = centroids, [
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, 1)
        ]
        if iteration > 0 and not any(row.switched for row in cluster_stats):
            break

    centroid = F.element_at(_centroids_literal(centroids), F.col("cluster"))
    return (
        points.withColumn("centres", _centroids_literal(prev_centroids))
        .select("url", "num_reviews", cluster.alias("cluster"))
        .withColumns(
            {
                f"centre_{axis}": centroid[dimension]
                for dimension, axis in enumerate(_AXES)
            }
        )
    )
