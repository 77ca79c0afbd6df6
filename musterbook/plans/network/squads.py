"""Frequent itemset mining for squads: small groups of users who often share a voice channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import join_sorted
from musterbook.functions.times import truncate_to_week
from musterbook.operators.graph.meetings import build_co_occurrence_network
from musterbook.operators.itemsets import find_frequent_itemsets
from musterbook.operators.joins import repartition_by_keys
from musterbook.operators.presence import build_poll_bitmaps, sightings, pack_timestamps
from musterbook.sources.tables import Tables

_CHANNEL_POLL_KEYS = ["server_id", "voice_id", "datetime"]


def regular_squads(
    voice: DataFrame, min_support: int = 20, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Find sets of users who shared a channel on one server in at least `min_support` polls.

    Other users may also have been in the channel. Subsets of a squad are returned as well.
    """
    frequent_pairs = build_co_occurrence_network(
        voice, "user_id", _CHANNEL_POLL_KEYS
    ).at_least(min_support)
    presence_keys = ["server_id", "voice_id", "user_id"]
    packed = repartition_by_keys(
        pack_timestamps(voice, *presence_keys, truncate_to_week()),
        "server_id",
        "user_id",
    )
    bitmaps = build_poll_bitmaps(sightings(packed), *presence_keys)
    squads = find_frequent_itemsets(
        bitmaps.withColumnsRenamed({"user_id": "item", "polls": "baskets"}),
        partners=frequent_pairs.links().select("node", "peer").toDF("item", "partner"),
        scope=["server_id"],
        page=["voice_id", "page"],
        min_support=min_support,
        max_size=max_size,
    )
    return squads.filter(F.size("items") >= min_size).select(
        "server_id",
        join_sorted("items", ",").alias("member_ids"),
        F.size("items").alias("squad_size"),
        F.col("support").alias("gatherings"),
    )


def run_regular_squads(
    spark: SparkSession, table_dir: str, min_gatherings: int = 20
) -> DataFrame:
    """Find groups of three to five users who regularly share a voice channel."""
    return regular_squads(Tables(spark, table_dir).voice, min_gatherings)
