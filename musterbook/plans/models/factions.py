"""Predict a server's faction by a weighted vote of its members' other servers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_latest_date
from musterbook.plans.members.roles import filter_valid_members
from musterbook.plans.overlap.pairs import get_distinct_memberships
from musterbook.plans.servers.seasons import get_unambiguous_factions
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

# Use decimals so that subtracting a server's own vote from a total leaves no rounding error.
_EXACT_DECIMAL_TYPE = "decimal(24, 14)"


def _compute_faction_votes(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each server's weighted `votes` per `faction` from its members' other servers.

    A server's vote is split evenly among its members, then among each member's other servers.
    This normalization keeps large servers and accounts on many servers from dominating. Summing
    weights per member and subtracting the server's own weight avoids a pairwise self-join.
    """
    server_sizes = memberships.groupBy("server_id").count()
    weights = labels.join(server_sizes, "server_id").select(
        "server_id",
        "known_faction",
        (1 / F.col("count")).cast(_EXACT_DECIMAL_TYPE).alias("stake"),
    )
    server_counts = memberships.groupBy("user_id").agg(
        (F.count("*") - 1).alias("other_servers")
    )
    voters = join_dimension(
        memberships, server_counts.filter(F.col("other_servers") > 0), "user_id"
    )
    voters = materialize(join_dimension(voters, weights, "server_id"))
    weight_totals = (
        voters.filter(F.isnotnull("known_faction"))
        .groupBy("user_id", F.col("known_faction").alias("faction"))
        .agg(F.sum("stake").alias("pool"))
    )
    own_weight = F.when(
        F.col("faction") == F.col("known_faction"), F.col("stake")
    ).otherwise(0)
    vote = (F.col("pool") - own_weight).cast("double") / F.col("other_servers")
    return (
        join_dimension(voters, weight_totals, "user_id")
        .groupBy("server_id", "faction")
        .agg(F.sum(vote.cast(_EXACT_DECIMAL_TYPE)).alias("votes"))
        .filter(F.col("votes") > 0)
    )


def _leave_one_out_mode(labels: DataFrame) -> Column:
    """Return the most common faction among the other servers, breaking ties by ascending name.

    Only the top two factions are needed: excluding a server can change the mode only if it is in
    the top faction, and then only to the runner-up.
    """
    counts = labels.dropna().groupBy("known_faction").count()
    top_counts = dict(counts.orderBy(F.desc("count"), "known_faction").take(2))

    def get_mode(held_out: str | None) -> str | None:
        remaining = {
            name: count - (name == held_out) for name, count in top_counts.items()
        }
        return max(
            sorted(filter(remaining.get, remaining)), key=remaining.get, default=None
        )

    mode = get_mode(held_out=None)
    matches_mode = F.col("known_faction") == F.lit(mode)
    return F.when(matches_mode, get_mode(held_out=mode)).otherwise(mode).cast("string")


def suggest_server_faction(
    roster: DataFrame, servers: DataFrame, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Return the known and suggested faction for each server in the latest roster.

    A server's own label never leaks into its prediction, so a high-confidence mismatch suggests
    an error in the manually maintained list. `confidence` is the top faction's share of the
    votes. With no votes it is 0, and the suggestion falls back to the most common faction.
    """
    latest = filter_latest_date(roster)
    factions = get_unambiguous_factions(servers).withColumnRenamed(
        "faction", "known_faction"
    )
    labels = materialize(
        latest.select("server_id").distinct().join(factions, "server_id", "left")
    )
    predictions = (
        _compute_faction_votes(
            get_distinct_memberships(filter_valid_members(latest, excluded_ids)), labels
        )
        .groupBy("server_id")
        .agg(
            F.min(F.struct(-F.col("votes"), "faction"))["faction"].alias("winner"),
            (F.max("votes").cast("double") / F.sum("votes").cast("double")).alias(
                "confidence"
            ),
        )
    )
    return labels.join(predictions, "server_id", "left").select(
        "server_id",
        "known_faction",
        F.coalesce("winner", _leave_one_out_mode(labels)).alias("suggested_faction"),
        F.zeroifnull("confidence").alias("confidence"),
    )


@configurable
def run_suggest_server_faction(
    spark: SparkSession, table_dir: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Suggest a faction for each server, to complete and validate the manually maintained list."""
    tables = Tables(spark, table_dir)
    return suggest_server_faction(tables.roster, tables.servers, excluded_ids)
