"""Graph analyses of servers linked by shared members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.graph.communities import detect_communities
from musterbook.operators.graph.meetings import build_co_occurrence_network
from musterbook.operators.graph.paths import find_shortest_paths
from musterbook.operators.periods import filter_latest_date
from musterbook.plans.members.roles import filter_valid_members
from musterbook.plans.overlap.pairs import get_distinct_memberships
from musterbook.settings import configurable
from musterbook.sources.tables import Tables


def hops_from_home(
    roster: DataFrame,
    home_id: str,
    excluded_ids: Sequence[str] = (),
    min_shared: int = 2,
) -> DataFrame:
    """Return the shortest path length from the home server to each server.

    An edge requires at least `min_shared` shared members. Unreachable servers have null hops.
    """
    memberships = get_distinct_memberships(
        filter_valid_members(filter_latest_date(roster), excluded_ids)
    )
    servers = memberships.select(F.col("server_id").alias("node")).distinct()
    network = build_co_occurrence_network(
        memberships, "server_id", ["user_id"]
    ).at_least(min_shared)
    paths = find_shortest_paths(network, servers.filter(F.col("node") == home_id))
    return servers.join(paths, "node", "left").toDF(
        "server_id", "hops", "via_server_id"
    )


def server_alliances(roster: DataFrame, excluded_ids: Sequence[str] = ()) -> DataFrame:
    """Detect connected communities of servers sharing more members than expected for their size."""
    memberships = get_distinct_memberships(
        filter_valid_members(filter_latest_date(roster), excluded_ids)
    )
    alliances = detect_communities(
        memberships.select("server_id", "user_id").toDF("node", "group")
    )
    return alliances.toDF("server_id", "link_weight", "alliance_id", "alliance_size")


@configurable
def run_hops_from_home(
    spark: SparkSession, table_dir: str, home_id: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Count the hops from the home server to each server in the shared-membership graph."""
    return hops_from_home(Tables(spark, table_dir).roster, home_id, excluded_ids)


@configurable
def run_server_alliances(
    spark: SparkSession, table_dir: str, excluded_ids: Sequence[str] = ()
) -> DataFrame:
    """Detect informal server alliances from shared membership."""
    return server_alliances(Tables(spark, table_dir).roster, excluded_ids)
