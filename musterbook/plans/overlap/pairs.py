"""Pairwise membership overlap and similarity between servers."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.graph.meetings import build_co_occurrence_network
from musterbook.operators.graph.network import compute_overlaps
from musterbook.operators.periods import filter_latest_date
from musterbook.plans.members.roles import filter_valid_members, filter_role_holders
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.tables import Tables


def get_distinct_memberships(roster: DataFrame) -> DataFrame:
    """Return the distinct (server, user) pairs in `roster`, materialized for reuse."""
    return materialize(roster.select("server_id", "user_id").distinct())


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def server_overlap_matrix(
    roster: DataFrame, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Return overlap metrics for every pair of servers that currently share a role holder."""
    holders = get_distinct_memberships(
        filter_role_holders(filter_latest_date(roster), excluded_ids)
    )
    network = build_co_occurrence_network(holders, "server_id", ["user_id"])
    pairs = compute_overlaps(network, holders.groupBy("server_id").count()).select(
        "*", _jaccard()
    )
    return pairs.toDF(
        "server_a", "server_b", "shared_holders", "holders_a", "holders_b", "jaccard"
    )


def similar_servers(
    roster: DataFrame, excluded_ids: Sequence[str] = (), threshold: float = 0.1
) -> DataFrame:
    """Return server pairs whose all-time members have a Jaccard similarity of at least `threshold`.

    The similarity is exact. At such a low threshold, nearly every pair that shares a user would be
    a MinHash candidate, and counting shared users is cheaper than comparing signatures.
    """
    memberships = get_distinct_memberships(filter_valid_members(roster, excluded_ids))
    sizes = memberships.groupBy(F.col("server_id").alias("node")).count()
    network = build_co_occurrence_network(memberships, "server_id", ["user_id"])
    # High-degree accounts alone can meet the threshold only on servers where they make up a large
    # enough share of members. Skip generating pairs through them for all other servers.
    candidate_cohorts = network.cohorts.join(sizes, "node").filter(
        F.col("cohort_weight") / F.col("count") >= threshold
    )
    return (
        compute_overlaps(
            replace(network, cohorts=candidate_cohorts.drop("count")), sizes
        )
        .filter(_jaccard() >= threshold)
        .select("a", "b", _jaccard())
        .toDF("server_a", "server_b", "approx_similarity")
    )


@configurable
def run_server_overlap_matrix(
    spark: SparkSession, table_dir: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Count the shared role holders for each pair of servers."""
    return server_overlap_matrix(Tables(spark, table_dir).roster, excluded_ids)


@configurable
def run_similar_servers(
    spark: SparkSession, table_dir: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Find related and successor servers by membership similarity."""
    return similar_servers(Tables(spark, table_dir).roster, excluded_ids)
