"""Cluster symbols by their hour-of-day trading activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklane.operators.concurrency import map_concurrently
from ticklane.operators.partitioning import repartition_deterministically
from ticklane.operators.sampling import SEED
from ticklane.plans.dashboard.drilldowns import HOURS_PER_DAY, trades_by_hour
from ticklane.sources.scratch import materialize

_MAX_ITERATIONS = 500


def cluster_by_hours(
    history: DataFrame,
    clusters: int = 3,
    min_trades: int = 20,
    restarts: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on each symbol's distribution of trades by hour of day, weighting all symbols equally.

    Uses the best of ``restarts`` converged runs. Cluster IDs are ordered by each cluster's smallest
    symbol, and ``squared_distance`` is the squared Euclidean distance from a symbol to its centroid.
    """
    hourly_counts = trades_by_hour(history).filter(F.col("trade_count") >= min_trades)
    profile = F.transform("by_hour", lambda count: count / F.col("trade_count")).alias(
        "profile"
    )
    assignments = _assign_clusters(
        materialize(hourly_counts.select("symbol", "trade_count", profile)),
        clusters,
        restarts,
        seed,
    )

    centroid = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("prediction").agg(
        F.min("symbol").alias("first_symbol"), centroid.alias("centre")
    )
    # There is only one row per cluster, so an unpartitioned window and a broadcast join are safe.
    numbered_centroids = centroids.withColumn(
        "cluster_id", F.row_number().over(Window.orderBy("first_symbol")) - 1
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return assignments.join(F.broadcast(numbered_centroids), "prediction").select(
        "symbol",
        "trade_count",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )


def _assign_clusters(
    profiles: DataFrame, clusters: int, restarts: int, seed: int
) -> DataFrame:
    """Add a ``prediction`` column with each profile's cluster from the best k-means run."""
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    training_data = repartition_deterministically(profiles, "symbol").withColumn(
        "features", array_to_vector(F.col("profile"))
    )

    def fit_kmeans(run_index: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=clusters, seed=seed + run_index, tol=0.0, maxIter=_MAX_ITERATIONS
        ).fit(training_data)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return clusters - num_non_empty, model.summary.trainingCost, model

    training_data.persist()
    try:
        runs = map_concurrently(
            profiles.sparkSession, fit_kmeans, range(restarts), at_once=restarts
        )
        _, _, best_model = min(runs, key=lambda run: run[:2])
        return materialize(best_model.transform(training_data).drop("features"))
    finally:
        training_data.unpersist()
