"""Customer segmentation for marketing, by recency, frequency and monetary value (RFM)."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import total_amount
from strata.plans.orders import current_orders
from strata.session import cached, map_concurrently, materialize

_FEATURES = ("recency_days", "total_orders", "total_spent")
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITS = 4


class Segmentation(NamedTuple):
    """Customers with their `segment`, plus the centroid and scaling per segment and feature."""

    customers: DataFrame
    centres: list[dict]


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(points)
        return model.summary.trainingCost, [c.tolist() for c in model.clusterCenters()]

    with cached(points):
        return min(
            map_concurrently(points.sparkSession, fit_kmeans, range(_NUM_INITS))
        )[1]


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    squared_distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(point, centroid))
            for centroid in centroids
        )
    )
    return F.array_position(squared_distances, F.array_min(squared_distances)).cast(
        "int"
    )


def segment_customers(
    history: DataFrame, as_of_date: date, num_segments: int = 4
) -> Segmentation:
    """Cluster customers with an order up to `as_of_date`, numbering segments by ascending spend.

    Features are log1p-transformed and standardized so that a few very large accounts do not
    dominate the clustering.
    """
    customers = materialize(
        current_orders(history)
        .where(F.col("order_date") <= as_of_date)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            total_amount(F.col("earned")).alias("total_spent"),
        )
    )
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURES]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if means[0] is None:
        return Segmentation(customers.withColumn("segment", F.lit(1)), [])

    zero_variance = not any(stddevs)
    stddevs = [stddev or 1.0 for stddev in stddevs]
    scaled = [
        (x - mean) / stddev for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = customers.select(array_to_vector(F.array(*scaled)).alias("features"))
    # Spark's k-means fails unless there are at least two distinct points.
    centroids = (
        [[0.0] * len(scaled)] if zero_variance else _fit_centroids(points, num_segments)
    )
    centroids.sort(key=lambda centroid: centroid[::-1])
    stats = [
        {
            "segment": segment,
            "feature": name,
            "centre": coord,
            "mean": mean,
            "deviation": stddev,
        }
        for segment, centroid in enumerate(centroids, 1)
        for name, coord, mean, stddev in zip(_FEATURES, centroid, means, stddevs)
    ]
    return Segmentation(
        customers.withColumn("segment", _nearest_centroid(scaled, centroids)), stats
    )
