"""Queries over the manually maintained server list, which is versioned by season."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.ordering import latest_struct
from musterbook.sources.tables import Tables


def filter_current_season(servers: DataFrame) -> DataFrame:
    """Return the rows of the latest season. A server may have several rows or none."""
    return servers.filter(F.col("season") == servers.select(F.max("season")).scalar())


def get_matching_server_ids(
    servers: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the IDs of servers with a current-season row matching all `allowed_values` filters."""
    matching_servers = filter_current_season(servers)
    for column, values in allowed_values.items():
        matching_servers = matching_servers.filter(F.col(column).isin(list(values)))
    return matching_servers.select("server_id").distinct()


def get_server_factions(servers: DataFrame) -> DataFrame:
    """Return each server's distinct factions in the current season."""
    faction_servers = filter_current_season(servers).filter(F.isnotnull("faction"))
    return faction_servers.select("server_id", "faction").distinct()


def get_unambiguous_factions(servers: DataFrame) -> DataFrame:
    """Return the faction of each server that has exactly one in the current season."""
    return (
        filter_current_season(servers)
        .groupBy("server_id")
        .agg(F.min("faction").alias("faction"), F.max("faction").alias("other"))
        .filter(F.col("faction") == F.col("other"))
        .drop("other")
    )


def get_latest_factions(servers: DataFrame) -> DataFrame:
    """Return the faction from each server's latest current-season row, even if it is null."""
    faction = latest_struct("faction")["faction"]
    return (
        filter_current_season(servers)
        .groupBy("server_id")
        .agg(faction.alias("faction"))
    )


def faction_switches(servers: DataFrame) -> DataFrame:
    """Return the seasons in which a server's faction differs from its previous non-null faction."""
    season_window = Window.partitionBy("server_id").orderBy("season")
    return (
        servers.dropna(subset=["season", "faction"])
        .groupBy("server_id", "season")
        .agg(latest_struct("faction")["faction"].alias("faction"))
        .withColumn("previous_season", F.lag("season").over(season_window))
        .withColumn("previous_faction", F.lag("faction").over(season_window))
        .filter(F.col("faction") != F.col("previous_faction"))
    )


def run_faction_switches(spark: SparkSession, table_dir: str) -> DataFrame:
    """List servers that changed faction between seasons."""
    return faction_switches(Tables(spark, table_dir).servers)
