"""Join, leave and move events derived from consecutive roster snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension, tiled_join
from musterbook.plans.members.roles import filter_valid_members
from musterbook.scratch import materialize
from musterbook.sources.tables import Tables


def membership_changes(roster: DataFrame) -> DataFrame:
    """Detect join and leave events by comparing each server's consecutive roster snapshots.

    Each snapshot is compared with that server's previous one, so a missing day does not produce
    leave events.
    """
    dates = F.collect_set(day_of())
    members = (
        filter_valid_members(roster)
        .groupBy("server_id", "user_id")
        .agg(dates.alias("listed_on"))
    )
    snapshot_dates = roster.groupBy("server_id").agg(
        F.sort_array(dates).alias("exports")
    )
    is_member, was_member = (
        F.array_contains("listed_on", F.col(name))
        for name in ("roster_date", "previous_date")
    )
    return (
        join_dimension(members, snapshot_dates, "server_id")
        .filter(F.size("listed_on") < F.size("exports"))
        .select("*", F.posexplode("exports").alias("index", "roster_date"))
        .withColumn("previous_date", F.get("exports", F.col("index") - 1))
        .filter(is_member != was_member)
        .withColumn("change_type", F.when(is_member, "joined").otherwise("left"))
        .select("server_id", "roster_date", "user_id", "change_type", "previous_date")
    )


def member_moves(roster: DataFrame, within_days: int = 7) -> DataFrame:
    """Count users who leave one server and join another at most `within_days` days later."""
    changes = materialize(membership_changes(roster))
    roster_date = F.col("roster_date")
    # Explode each departure into its candidate move dates, so an equi-join finds the moves
    # without a date range filter.
    departures = changes.filter(F.col("change_type") == "left").select(
        "user_id",
        F.col("server_id").alias("from_server"),
        F.explode(F.sequence(roster_date, F.date_add(roster_date, within_days))).alias(
            "move_date"
        ),
    )
    arrivals = changes.filter(F.col("change_type") == "joined").select(
        "user_id", F.col("server_id").alias("to_server"), roster_date.alias("move_date")
    )
    return (
        tiled_join(departures, arrivals, ["user_id", "move_date"])
        .filter(F.col("from_server") != F.col("to_server"))
        .groupBy("from_server", "to_server")
        .agg(
            F.count_distinct("user_id").alias("mover_count"),
            F.min("move_date").alias("first_move"),
            F.max("move_date").alias("last_move"),
        )
    )


def run_membership_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report join and leave events per server."""
    return membership_changes(Tables(spark, table_dir).roster)


def run_member_moves(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report member moves between servers."""
    return member_moves(Tables(spark, table_dir).roster)
