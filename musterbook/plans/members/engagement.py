"""Engagement reports from roster and voice data: inactivity, new member activation and guests."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.times import day_of, start_of_day, today, truncate_to_week
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_before_date, get_latest_date
from musterbook.plans.members.roles import (
    get_latest_roster,
    filter_valid_members,
    filter_role_holders,
)
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

MEMBER_KEYS = ["server_id", "user_id"]


def inactive_role_holders(
    roster: DataFrame, voice: DataFrame, as_of: date, inactive_days: int = 14
) -> DataFrame:
    """Return current role holders with no recent voice activity on their server.

    Activity is recent if it falls in the `inactive_days` days before `as_of`. Servers with no
    voice data are excluded, because their channels are probably not tracked.
    """
    last_activity = (
        filter_before_date(voice, as_of)
        .groupBy(*MEMBER_KEYS)
        .agg(F.max("datetime").alias("last_voice"))
    )
    last_activity = materialize(last_activity)
    is_recent = F.col("last_voice") >= start_of_day(
        as_of - timedelta(days=inactive_days)
    )
    # The result only has members inactive on this server, so any recent activity is elsewhere.
    active_users = last_activity.filter(is_recent).select(
        "user_id", F.lit(True).alias("active_elsewhere")
    )

    holders = (
        filter_role_holders(get_latest_roster(roster, day_of()))
        .select(*MEMBER_KEYS)
        .distinct()
    )
    tracked_holders = join_dimension(
        holders, last_activity.select("server_id").distinct(), "server_id", "left_semi"
    )
    inactive = tracked_holders.join(last_activity, MEMBER_KEYS, "left").filter(
        F.isnull("last_voice") | ~is_recent
    )
    return join_dimension(inactive, active_users.distinct(), "user_id", "left").fillna(
        False
    )


def newcomer_activation(
    roster: DataFrame, voice: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute new member activation per server and join week.

    A member is activated if they use voice in their first `window_days` days. A join event counts
    only if that entire window lies within the server's recorded voice history.
    """
    voice_days = materialize(
        voice.groupBy(*MEMBER_KEYS).agg(F.collect_set(day_of()).alias("days"))
    )
    voice_coverage = voice_days.groupBy("server_id").agg(
        F.min(F.array_min("days")).alias("first_day"),
        F.max(F.array_max("days")).alias("last_day"),
    )
    join_date = F.col("joined")
    window_end = F.date_add("joined", window_days - 1)
    join_events = (
        roster.select(*MEMBER_KEYS, day_of("joined_at").alias("joined"))
        .dropna()
        .distinct()
    )
    first_voice_date = F.array_min(
        F.filter("days", lambda day: day.between(join_date, window_end))
    )
    return (
        join_dimension(join_events, voice_coverage, "server_id")
        .filter((join_date >= F.col("first_day")) & (window_end <= F.col("last_day")))
        .join(voice_days, MEMBER_KEYS, "left")
        .withColumn("days_to_voice", F.datediff(first_voice_date, join_date))
        .groupBy("server_id", truncate_to_week(join_date).alias("week_start"))
        .agg(
            F.count("*").alias("joinings"),
            F.count("days_to_voice").alias("activated"),
            F.avg("days_to_voice").alias("mean_days_to_voice"),
        )
    )


def _load_validity_intervals(snapshots: DataFrame, last_date: date) -> DataFrame:
    """Return each server load's validity interval [`load_at`, `until`), once per date covered.

    Voice records can then be equi-joined on date and compared with only that date's few loads.
    """
    next_load = F.lead("load_at").over(
        Window.partitionBy("server_id").orderBy("load_at")
    )
    start_date = day_of("load_at")
    end_date = F.coalesce(day_of("until"), F.greatest(start_date, F.lit(last_date)))
    return (
        snapshots.select("server_id", "load_at")
        .distinct()
        .withColumn("until", next_load)
        .withColumn("voice_date", F.explode(F.sequence(start_date, end_date)))
    )


def voice_guests(voice: DataFrame, roster: DataFrame) -> DataFrame:
    """Count voice users and guests per server and day.

    A guest is a user missing from the roster snapshot valid at the time of the poll. Voice
    activity before a server's first snapshot is excluded.
    """
    snapshots = roster.select(*MEMBER_KEYS, F.col("datetime").alias("load_at"))
    validity_intervals = _load_validity_intervals(snapshots, get_latest_date(voice))

    def is_in_interval(poll_time: Column) -> Column:
        return (poll_time >= F.col("load_at")) & (
            F.isnull("until") | (poll_time < F.col("until"))
        )

    daily_polls = voice.groupBy(*MEMBER_KEYS, day_of().alias("voice_date")).agg(
        F.collect_set("datetime").alias("polls")
    )
    polls_with_loads = join_dimension(
        daily_polls, validity_intervals, ["server_id", "voice_date"]
    )
    members = (
        filter_valid_members(snapshots).distinct().withColumn("is_member", F.lit(True))
    )
    return (
        polls_with_loads.filter(F.exists("polls", is_in_interval))
        .join(members, [*MEMBER_KEYS, "load_at"], "left")
        .groupBy(*MEMBER_KEYS, "voice_date")
        .agg(F.bool_or(F.isnull("is_member")).alias("is_guest"))
        .groupBy("server_id", "voice_date")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("is_guest").alias("guest_count"),
        )
    )


@configurable
def run_inactive_role_holders(
    spark: SparkSession, table_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report role holders with no voice activity on their server for two weeks."""
    tables = Tables(spark, table_dir)
    return inactive_role_holders(tables.roster, tables.voice, as_of or today())


def run_newcomer_activation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how many new members use voice in their first week."""
    tables = Tables(spark, table_dir)
    return newcomer_activation(tables.roster, tables.voice)


def run_voice_guests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how many voice users were not on the server's roster at the time."""
    tables = Tables(spark, table_dir)
    return voice_guests(tables.voice, tables.roster)
