"""Role holder overlap across factions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import join_sorted
from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_latest_date
from musterbook.plans.members.roles import filter_role_holders
from musterbook.plans.servers.seasons import (
    get_server_factions,
    get_unambiguous_factions,
)
from musterbook.settings import configurable
from musterbook.sources.tables import Tables


def overlap_trend(
    roster: DataFrame,
    servers: DataFrame,
    home_id: str,
    excluded_ids: Sequence[str] = (),
) -> DataFrame:
    """Count the home role holders who also hold a role on other servers, per date and faction.

    The current season's factions are applied to all dates to keep the counts comparable.
    """
    holders = filter_role_holders(roster, excluded_ids).withColumn(
        "roster_date", day_of()
    )
    is_home = F.col("server_id") == home_id
    join_keys = ["roster_date", "user_id"]
    home_holders = holders.filter(is_home).select(*join_keys).distinct()
    other_holders = holders.filter(~is_home).select(*join_keys, "server_id").distinct()
    shared_holders = join_dimension(other_holders, home_holders, join_keys, "left_semi")
    faction_counts = (
        join_dimension(shared_holders, get_server_factions(servers), "server_id")
        .groupBy("roster_date", "faction")
        .agg(
            F.count_distinct("user_id").alias("shared_holders"),
            F.count_distinct("server_id").alias("server_count"),
        )
    )
    home_totals = home_holders.groupBy("roster_date").agg(
        F.count("*").alias("home_holders")
    )
    return join_dimension(faction_counts, home_totals, "roster_date")


def cross_faction_members(
    roster: DataFrame, servers: DataFrame, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Return users who currently hold roles in more than one faction.

    Servers with an ambiguous faction are ignored.
    """
    holders = filter_role_holders(filter_latest_date(roster), excluded_ids).select(
        "user_id", "server_id"
    )
    return (
        join_dimension(
            holders.distinct(), get_unambiguous_factions(servers), "server_id"
        )
        .groupBy("user_id")
        .agg(
            F.collect_set("faction").alias("factions"),
            F.count("*").alias("server_count"),
        )
        .filter(F.size("factions") > 1)
        .select(
            "user_id",
            F.size("factions").cast("long").alias("faction_count"),
            "server_count",
            join_sorted("factions").alias("factions"),
        )
    )


@configurable
def run_overlap_trend(
    spark: SparkSession, table_dir: str, home_id: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Compute the home server's daily overlap with each faction."""
    tables = Tables(spark, table_dir)
    return overlap_trend(tables.roster, tables.servers, home_id, excluded_ids)


@configurable
def run_cross_faction_members(
    spark: SparkSession, table_dir: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """List members with roles on servers of different factions."""
    tables = Tables(spark, table_dir)
    return cross_faction_members(tables.roster, tables.servers, excluded_ids)
