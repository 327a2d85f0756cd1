"""Cluster stored flights into types, such as ground stays, local flights and long-haul legs."""

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite
from skyledger.runtime import cached

# Duration must come first because it determines the order of cluster IDs.
FEATURE_COLUMNS = ("duration_min", "traveled_distance", "avg_altitude", "avg_speed")


def cluster_profiles(
    flights: DataFrame,
    num_clusters: int = 5,
    max_unexplained_ratio: float = 0.25,
    max_attempts: int = 5,
) -> DataFrame:
    """Assign a ``cluster_id`` to each flight with four finite features, using k-means on z-scores.

    K-means can converge to a poor local optimum, so it runs up to ``max_attempts`` times, until no
    cluster is empty and at most ``max_unexplained_ratio`` of the variance is unexplained. Cluster
    IDs are ordered by ascending mean flight duration.
    """
    valid_flights = flights.filter(reduce(and_, map(is_finite, FEATURE_COLUMNS)))
    count, means, stddevs = valid_flights.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
    ).first()
    if not any(stddevs):
        return valid_flights.select("flight_id", F.lit(0).alias("cluster_id"))
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs, strict=True)
    )
    points = valid_flights.withColumn("features", array_to_vector(F.array(*z_scores)))
    total_variance = count * sum(map(bool, stddevs))
    with cached(points.select("features")) as features:
        model = _fit_best_kmeans(
            features, num_clusters, max_unexplained_ratio * total_variance, max_attempts
        )

    predictions = model.transform(points)
    clusters = (
        predictions.groupBy("prediction")
        .agg(F.avg(FEATURE_COLUMNS[0]).alias("minutes"))
        .collect()
    )
    ranked_clusters = [
        row.prediction for row in sorted(clusters, key=lambda row: row[::-1])
    ]
    cluster_id = F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    return predictions.select("flight_id", cluster_id.cast("int").alias("cluster_id"))


def _fit_best_kmeans(
    features: DataFrame, num_clusters: int, max_cost: float, max_attempts: int
) -> KMeansModel:
    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        return (
            num_clusters - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(k=num_clusters, seed=seed, initSteps=2 + seed, tol=0.01).fit(
                features
            )
        )
        empty_clusters, cost = evaluate_fit(models[-1])
        if not empty_clusters and cost <= max_cost:
            break
    return min(models, key=evaluate_fit)
