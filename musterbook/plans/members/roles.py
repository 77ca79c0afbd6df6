"""Current and historical role assignments."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.text import list_items
from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_latest_date
from musterbook.operators.timelines import assign_run_ids
from musterbook.plans.servers.seasons import filter_current_season
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.tables import Tables


def filter_valid_members(
    roster: DataFrame, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Keep roster rows whose `user_id` is non-null and not in `excluded_ids`."""
    return roster.filter(
        F.isnotnull("user_id") & ~F.col("user_id").isin(list(excluded_ids))
    )


def filter_role_holders(
    roster: DataFrame, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Keep valid members with a non-default role. The default role is removed at ingestion."""
    return filter_valid_members(roster, excluded_ids).filter(
        F.col("user_role_name") != ""
    )


def get_latest_roster(roster: DataFrame, period: Column) -> DataFrame:
    """Return distinct users and roles for each server's latest `period` (date or load time)."""
    last_seen = materialize(
        roster.groupBy("server_id", "user_id", "user_role_name").agg(
            F.max(period).alias("period")
        )
    )
    latest = last_seen.groupBy("server_id").agg(F.max("period").alias("period"))
    return join_dimension(last_seen, latest, ["server_id", "period"], "left_semi").drop(
        "period"
    )


def home_role_holders(
    roster: DataFrame, servers: DataFrame, home_id: str, excluded_ids: Sequence[str]
) -> DataFrame:
    """Return role holders on the home server's latest roster date, with the current server name.

    Rows are not deduplicated: duplicates in the roster or server list appear in the output.
    """
    is_home = F.col("server_id") == home_id
    holders = filter_role_holders(
        filter_latest_date(roster.filter(is_home)), excluded_ids
    )
    server_names = (
        filter_current_season(servers)
        .filter(is_home)
        .select("server_id", "server_name")
    )
    return join_dimension(holders, server_names, "server_id", "left").select(
        day_of().alias("roster_date"),
        "user_id",
        "user_role_name",
        "server_id",
        "server_name",
        "joined_at",
    )


def role_headcounts(roster: DataFrame) -> DataFrame:
    """Return each role's holder count and share of members in each server's latest load."""
    members = filter_valid_members(get_latest_roster(roster, F.col("datetime")))
    member_counts = members.groupBy("server_id").agg(
        F.count_distinct("user_id").alias("members")
    )
    holder_counts = (
        members.withColumn("role_name", F.explode(list_items("user_role_name")))
        .filter(F.trim("role_name") != "")
        .groupBy("server_id", "role_name")
        .agg(F.count_distinct("user_id").alias("holder_count"))
    )
    return (
        join_dimension(holder_counts, member_counts, "server_id")
        .withColumn("member_share", F.col("holder_count") / F.col("members"))
        .drop("members")
    )


def role_history(roster: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each member's roles per server.

    Absence from a load does not close a validity interval. If a load has conflicting rows for a
    member, the lexicographically greatest role string is used.
    """
    keys = ["server_id", "user_id"]
    observations = (
        roster.dropna(subset=["user_id", "user_role_name"])
        .groupBy(*keys, "datetime")
        .agg(F.max("user_role_name").alias("user_role_name"))
    )
    next_start = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("run"))
    return (
        assign_run_ids(observations, keys, "user_role_name", operator.ne)
        .groupBy(*keys, "run", "user_role_name")
        .agg(
            F.min("datetime").alias("valid_from"), F.max("datetime").alias("last_seen")
        )
        .select(
            *keys,
            "valid_from",
            "user_role_name",
            "last_seen",
            next_start.alias("valid_to")
        )
    )


@configurable
def run_home_role_holders(
    spark: SparkSession, table_dir: str, home_id: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Report the home server's current role holders."""
    tables = Tables(spark, table_dir)
    return home_role_holders(tables.roster, tables.servers, home_id, excluded_ids)


def run_role_headcounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report current holder counts per server and role."""
    return role_headcounts(Tables(spark, table_dir).roster)


def run_role_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Collapse daily roster snapshots into intervals of unchanged roles."""
    return role_history(Tables(spark, table_dir).roster)
