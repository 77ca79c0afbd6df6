"""Supplementary overlap reports: per-server totals and daily changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import (
    filter_between_dates,
    get_latest_date,
    filter_trailing_days,
)
from musterbook.plans.members.changes import membership_changes
from musterbook.plans.members.roles import filter_role_holders
from musterbook.plans.overlap.report import (
    get_faction_servers,
    first_voice,
    voice_coverage_start,
)
from musterbook.settings import configurable
from musterbook.sources.tables import Tables


def overlap_by_server(
    roster: DataFrame,
    servers: DataFrame,
    voice: DataFrame,
    home_id: str,
    excluded_ids: Sequence[str] = (),
) -> DataFrame:
    """Count home role holders with a role on each faction server, by their voice recency there.

    `heard_outside_week` counts the users that the overlap report excludes.
    """
    latest_date = get_latest_date(roster)
    member_keys = ["server_id", "user_id"]
    holders = filter_role_holders(
        filter_between_dates(roster, latest_date, latest_date), excluded_ids
    )
    holders = holders.select(*member_keys).distinct()
    is_home = F.col("server_id") == home_id
    home_holders = holders.filter(is_home).select("user_id")
    shared_holders = join_dimension(
        holders.filter(~is_home), home_holders, "user_id", "left_semi"
    )
    first_heard = first_voice(voice)
    recently_active = (
        filter_trailing_days(voice, latest_date)
        .select(*member_keys, F.lit(True).alias("lately"))
        .distinct()
    )

    total_count = F.count("*")
    ever_active_count = F.count("datetime")
    recent_count = F.count("lately")
    return (
        join_dimension(
            shared_holders, get_faction_servers(servers), "server_id", "left_semi"
        )
        .join(first_heard, member_keys, "left")
        .join(recently_active, member_keys, "left")
        .groupBy("server_id")
        .agg(
            total_count.alias("shared_holders"),
            recent_count.alias("heard_in_week"),
            (ever_active_count - recent_count).alias("heard_outside_week"),
            (total_count - ever_active_count).alias("never_heard"),
        )
        .join(voice_coverage_start(first_heard), "server_id", "left")
    )


def overlap_changes(
    roster: DataFrame, home_id: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Detect when users started or stopped holding roles on both the home server and another one.

    Only dates on which both servers were exported are compared, so a missing export does not
    produce a false "ended" event.
    """
    daily_roster = roster.withColumn("datetime", day_of())
    is_home = F.col("server_id") == home_id

    def semi_join_home(df: DataFrame, *keys: str) -> DataFrame:
        df = df.select("server_id", *keys).distinct()
        return join_dimension(
            df.filter(~is_home), df.filter(is_home).select(*keys), keys, "left_semi"
        )

    shared_holders = semi_join_home(
        filter_role_holders(daily_roster, excluded_ids), "datetime", "user_id"
    )
    # Rows with a null user mark the dates to compare, even when a server has no shared holders.
    with_dates = shared_holders.unionByName(
        semi_join_home(daily_roster, "datetime"), allowMissingColumns=True
    )
    change_labels = {"joined": "began", "left": "ended"}
    return membership_changes(with_dates).replace(change_labels, subset="change_type")


@configurable
def run_overlap_by_server(
    spark: SparkSession, table_dir: str, home_id: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Count the role holders that the home server shares with each faction server."""
    tables = Tables(spark, table_dir)
    return overlap_by_server(
        tables.roster, tables.servers, tables.voice, home_id, excluded_ids
    )


@configurable
def run_overlap_changes(
    spark: SparkSession, table_dir: str, home_id: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """List home role holders who gained or lost a role on another server, by date."""
    return overlap_changes(Tables(spark, table_dir).roster, home_id, excluded_ids)
