"""Graph analyses of users linked by co-occurrence in voice channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.graph.components import connected_components
from musterbook.operators.graph.cores import compute_core_numbers
from musterbook.operators.graph.meetings import build_co_occurrence_network
from musterbook.operators.graph.network import Network
from musterbook.operators.graph.pagerank import pagerank
from musterbook.sources.tables import Tables

# Minimum shared polls for two users to count as connected; fewer may be coincidental.
MIN_SHARED_POLLS = 6


def build_voice_network(voice: DataFrame) -> Network:
    """Build the user graph, weighted by polls in which a pair shared a channel on any server."""
    return build_co_occurrence_network(
        voice, "user_id", occasion=["datetime"], place=["server_id", "voice_id"]
    )


def voice_companions(voice: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's top neighbours by shared polls, with their latest co-occurrence time."""
    return (
        build_voice_network(voice)
        .strongest(top_n)
        .select("node", "place", "peer", "weight", "last_met")
        .toDF("user_id", "place", "companion_id", "shared_polls", "last_together")
    )


def voice_circles(voice: DataFrame, min_polls: int = MIN_SHARED_POLLS) -> DataFrame:
    """Find the connected components of users linked by at least `min_polls` shared polls.

    An isolated user forms a component of size 1.
    """
    users = voice.select(F.col("user_id").alias("node")).distinct()
    edges = build_voice_network(voice).at_least(min_polls).skeleton()
    return connected_components(users, edges).toDF(
        "user_id", "circle_id", "circle_size"
    )


def member_influence(voice: DataFrame) -> DataFrame:
    """Return each user's degree and PageRank, weighted by shared polls. The mean score is 1."""
    return pagerank(build_voice_network(voice)).toDF(
        "user_id", "companion_count", "influence"
    )


def voice_core(voice: DataFrame, min_polls: int = MIN_SHARED_POLLS) -> DataFrame:
    """Return each user's k-core number, using edges with at least `min_polls` shared polls.

    Isolated users are omitted.
    """
    cores = compute_core_numbers(build_voice_network(voice).at_least(min_polls))
    return cores.toDF("user_id", "link_count", "core_number")


def run_voice_companions(
    spark: SparkSession, table_dir: str, count: int = 5
) -> DataFrame:
    """List the users with whom each user most often shares a voice channel."""
    return voice_companions(Tables(spark, table_dir).voice, count)


def run_voice_circles(
    spark: SparkSession, table_dir: str, min_polls: int = MIN_SHARED_POLLS
) -> DataFrame:
    """Find the connected components of users who regularly share a voice channel."""
    return voice_circles(Tables(spark, table_dir).voice, min_polls)


def run_member_influence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each user's PageRank centrality in the voice network."""
    return member_influence(Tables(spark, table_dir).voice)


def run_voice_core(
    spark: SparkSession, table_dir: str, min_polls: int = MIN_SHARED_POLLS
) -> DataFrame:
    """Compute each user's k-core number in the voice network."""
    return voice_core(Tables(spark, table_dir).voice, min_polls)
