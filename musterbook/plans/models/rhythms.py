"""Clustering of servers by hourly voice activity profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import join_dimension
from musterbook.operators.presence import build_poll_bitmaps, polls_in_hour, total_polls
from musterbook.scratch import materialize_counted
from musterbook.session import execute_concurrently
from musterbook.sources.tables import Tables

HOURS = range(24)
RESTARTS = 3
MAX_STEPS = 300
TRAINING_PARTITIONS = 4


def build_hourly_profiles(voice: DataFrame) -> DataFrame:
    """Return each server's `user_polls` and their distribution by hour of day as `profile`."""
    hourly_counts = F.array(*(F.sum(polls_in_hour(hour)) for hour in HOURS))
    hourly_shares = F.transform(
        "by_hour", lambda poll_count: poll_count / F.col("user_polls")
    )
    return (
        build_poll_bitmaps(voice.filter(F.isnotnull("user_id")), "server_id", "user_id")
        .groupBy("server_id")
        .agg(total_polls().alias("user_polls"), hourly_counts.alias("by_hour"))
        .select("server_id", "user_polls", hourly_shares.alias("profile"))
    )


def _distance_to(centroid: Column | str) -> Column:
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, num_partitions: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost model."""
    # K-means samples its initial centroids per partition, so partitioning must be deterministic.
    vectors = (
        profiles.repartition(num_partitions, "server_id")
        .sortWithinPartitions("server_id")
        .select(array_to_vector(F.col("profile")).alias("features"))
    )
    # The default block solver fails when there are fewer distinct profiles than clusters.
    fit_jobs = {
        seed: partial(
            KMeans(k=num_clusters, maxIter=MAX_STEPS, seed=seed, solver="row").fit,
            vectors,
        )
        for seed in range(RESTARTS)
    }
    models = execute_concurrently(profiles.sparkSession, fit_jobs).values()
    if any(model.summary.numIter >= MAX_STEPS for model in models):
        raise RuntimeError(f"K-means did not converge in {MAX_STEPS} steps.")
    # Round off floating-point noise so that runs with the same clusters tie and the first is used.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def cluster_server_rhythms(
    voice: DataFrame, num_clusters: int = 4, num_partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Return each server's k-means cluster by hourly profile and its distance to the cluster mean.

    Profiles are normalised, so small and large servers with the same peak hours cluster together.
    Training uses `num_partitions` partitions regardless of data size. Like a seed, that number
    determines the initial centroids.
    """
    profiles, server_count = materialize_counted(build_hourly_profiles(voice))
    centroids = (
        _fit_centroids(profiles, num_clusters, num_partitions)
        if server_count
        else [[0.0] * len(HOURS)]
    )
    distances = F.array(*(_distance_to(F.lit(centroid)) for centroid in centroids))
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    assignments = profiles.withColumn("cluster_id", nearest_cluster.cast("int"))
    cluster_means = assignments.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias(
            "mean_profile"
        )
    )
    return join_dimension(assignments, cluster_means, "cluster_id").select(
        "server_id",
        "user_polls",
        "cluster_id",
        _distance_to("mean_profile").alias("distance"),
    )


def run_cluster_server_rhythms(
    spark: SparkSession,
    table_dir: str,
    clusters: int = 4,
    tasks: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Cluster servers by their hourly voice activity."""
    return cluster_server_rhythms(Tables(spark, table_dir).voice, clusters, tasks)
