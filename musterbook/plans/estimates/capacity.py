"""Concurrent voice user estimates for server capacity planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.plans.voice.online import count_online_per_poll
from musterbook.sources.tables import Tables

# The rank error of an approximate percentile is at most the poll count divided by this value.
RANK_ACCURACY = 10_000


def approx_online_quantiles(
    voice: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of concurrent voice users per server, excluding polls with no users."""
    quantiles = F.percentile_approx(
        "online_users", [p / 100 for p in percentiles], RANK_ACCURACY
    )
    return (
        count_online_per_poll(voice)
        .groupBy("server_id")
        .agg(
            F.count("*").alias("poll_count"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def run_approx_online_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate median and near-peak concurrent voice users per server."""
    return approx_online_quantiles(Tables(spark, table_dir).voice)
