"""Behavioural user segmentation with k-means on event counts by type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, avg, count, log1p

from footfall.functions.measures import count_type
from footfall.schema import AD_CLICK, ADD_TO_CART, PAGE_VIEW, PURCHASE, SEARCH
from footfall.session import materialize, materialize_with_metrics, run_concurrently

ACTIVITY_COUNTS = {
    "page_views": PAGE_VIEW,
    "searches": SEARCH,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
    "ad_clicks": AD_CLICK,
}

# K-means converges to a local optimum, so keep the best of several initializations. Retry with new
# seeds, up to MAX_STARTS, while every model has an empty cluster.
STARTS = 3
MAX_STARTS = 30


def _log_features() -> list[Column]:
    """Log-transform the activity counts so that bots do not form their own clusters."""
    return [log1p(name) for name in ACTIVITY_COUNTS]


def _fit_centroids(users: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids to the distinct feature vectors, weighted by user count."""
    points, metrics = materialize_with_metrics(
        users.groupBy(*ACTIVITY_COUNTS)
        .count()
        .select(array_to_vector(array(*_log_features())).alias("features"), "count")
    )
    if metrics["rows"] <= k:
        return [point.features.toArray().tolist() for point in points.collect()]

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="count", maxIter=100, tol=1e-3).fit(
            points
        )

    def count_empty_clusters(model: KMeansModel) -> int:
        return k - sum(map(bool, model.summary.clusterSizes))

    models = []
    while len(models) < MAX_STARTS and all(map(count_empty_clusters, models)):
        models += run_concurrently(
            users.sparkSession, fit, range(len(models), len(models) + STARTS)
        )
    best_model = min(
        models,
        key=lambda model: (count_empty_clusters(model), model.summary.trainingCost),
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def cluster_users(events: DataFrame, k: int = 4) -> DataFrame:
    """Return each user's activity counts and `cluster`, numbered from least to most active."""
    counts = [
        count_type(event_type).alias(name)
        for name, event_type in ACTIVITY_COUNTS.items()
    ]
    users = materialize(events.dropna(subset="user_id").groupBy("user_id").agg(*counts))
    squared_distances = [
        sum(
            F.pow(feature - coordinate, 2)
            for feature, coordinate in zip(_log_features(), centroid)
        )
        for centroid in sorted(
            _fit_centroids(users, k), key=lambda centroid: (sum(centroid), centroid)
        )
    ]
    distance_array = array(*squared_distances).cast("array<double>")
    nearest_cluster = array_position(distance_array, array_min(distance_array)) - 1
    return users.withColumn("cluster", nearest_cluster.cast("int"))


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's user count and its centroid in log space."""
    centroid = [
        avg(feature).alias(name)
        for name, feature in zip(ACTIVITY_COUNTS, _log_features())
    ]
    return clustered.groupBy("cluster").agg(count("*").alias("users"), *centroid)
