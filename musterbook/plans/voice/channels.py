"""Voice channel catalog, occupancy, user sessions and transitions between channels."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.defaults import MAX_POLL_GAP
from musterbook.functions.polls import voice_channels
from musterbook.functions.times import further_apart
from musterbook.operators.timelines import assign_run_ids
from musterbook.plans.voice.online import count_online_per_poll
from musterbook.sources.polls import parse_poll_timestamps
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables

CHANNEL_KEYS = ["server_id", "voice_id"]


def _latest_channel_name() -> Column:
    """Build an aggregate for the latest non-null channel name, taking the smallest name on ties."""
    sort_key = F.when(
        F.isnotnull("voice_name"), F.struct(-F.unix_micros("datetime"), "voice_name")
    )
    return F.min(sort_key)["voice_name"].alias("voice_name")


def channel_load(voice: DataFrame) -> DataFrame:
    """Compute each channel's peak and mean occupancy, excluding polls where it was empty."""
    channel_names = (
        voice.groupBy(*CHANNEL_KEYS, "voice_name")
        .agg(F.max("datetime").alias("datetime"))
        .groupBy(*CHANNEL_KEYS)
        .agg(_latest_channel_name())
    )
    occupancy = (
        count_online_per_poll(voice, "voice_id")
        .groupBy(*CHANNEL_KEYS)
        .agg(
            F.count("*").alias("occupied_polls"),
            F.max("online_users").alias("peak_occupants"),
            F.avg("online_users").alias("mean_occupants"),
        )
    )
    return channel_names.join(occupancy, CHANNEL_KEYS)


def voice_channel_catalog(polls: DataFrame) -> DataFrame:
    """Return every voice channel in the raw polls, with its listed and occupied poll counts.

    Uses the polls' channel lists because empty channels do not appear in the voice table.
    """
    occupied_ids = F.filter(
        "voice_states", lambda state: F.size(state["member_ids"]) > 0
    )["channel_id"]
    listed_channels = (
        parse_poll_timestamps(polls)
        .withColumn("in_use", occupied_ids)
        .select(
            "server_id",
            "datetime",
            "in_use",
            F.inline(voice_channels(F.col("channels_json"))),
        )
        .filter(F.isnotnull("id"))
    )
    return (
        listed_channels.groupBy("server_id", F.col("id").alias("voice_id"), "datetime")
        .agg(
            F.min("name").alias("voice_name"),
            F.bool_or(F.array_contains("in_use", F.col("id"))).alias("is_occupied"),
        )
        .groupBy(*CHANNEL_KEYS)
        .agg(
            _latest_channel_name(),
            F.max("datetime").alias("last_listed"),
            F.count("*").alias("listed_polls"),
            F.count_if("is_occupied").alias("occupied_polls"),
        )
    )


def voice_sessions(voice: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Sessionize activity per user and channel. A gap over `max_gap` starts a new session."""
    session_keys = ["user_id", *CHANNEL_KEYS]
    observations = voice.select(*session_keys, "datetime").distinct()
    return (
        assign_run_ids(
            observations,
            session_keys,
            "datetime",
            partial(further_apart, limit=max_gap),
        )
        .groupBy(*session_keys, "run")
        .agg(
            F.min("datetime").alias("first_poll"),
            F.max("datetime").alias("last_poll"),
            F.count("*").alias("poll_count"),
        )
        .drop("run")
    )


def channel_transitions(
    voice: DataFrame, max_gap: timedelta = MAX_POLL_GAP
) -> DataFrame:
    """Count user transitions between channels of the same server across consecutive polls.

    A user in several channels in the same poll is assigned to the one with the smallest ID.
    """
    member_window = Window.partitionBy("server_id", "user_id").orderBy("datetime")
    return (
        voice.groupBy("server_id", "user_id", "datetime")
        .agg(F.min("voice_id").alias("to_voice_id"))
        .withColumn("from_voice_id", F.lag("to_voice_id").over(member_window))
        .withColumn("previous_poll", F.lag("datetime").over(member_window))
        .filter(F.col("from_voice_id") != F.col("to_voice_id"))
        .filter(~further_apart("previous_poll", "datetime", max_gap))
        .groupBy("server_id", "from_voice_id", "to_voice_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_id").alias("mover_count"),
        )
    )


def run_channel_load(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Compute peak and mean occupancy for each voice channel."""
    return channel_load(Tables(spark, table_dir, only).voice)


def run_voice_channel_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return all listed voice channels, including unused ones."""
    return voice_channel_catalog(Tables(spark, table_dir).polls)


def run_voice_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return voice sessions per user and channel."""
    return voice_sessions(Tables(spark, table_dir).voice)


def run_channel_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count user transitions between channels within each server."""
    return channel_transitions(Tables(spark, table_dir).voice)
