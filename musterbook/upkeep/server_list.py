"""Update the current season's server list from polls, preserving manually maintained columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.ingest.snapshots import server_metadata
from musterbook.operators.joins import join_dimension
from musterbook.operators.ranking import top_n_per_group
from musterbook.scratch import materialize, new_scratch_path
from musterbook.sources.schemas import (
    SERVER_FULL_INFO_SCHEMA,
    SERVER_METADATA_SCHEMA,
    TIMESTAMP,
    make_schema,
)
from musterbook.sources.store import VersionedTable
from musterbook.sources.tables import Tables

POLLED_COLUMNS = ("server_name", "language", "created_at", "vanity_url", "owner_id")
MANUAL_COLUMNS = ("faction", "clan_name")

_POLLED_DETAILS_SCHEMA = StructType(
    [*SERVER_METADATA_SCHEMA, *make_schema(landed_at=TIMESTAMP)]
)


def server_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the server list table at `path`, which covers all seasons."""
    return VersionedTable(spark, path, SERVER_FULL_INFO_SCHEMA)


def open_server_list(tables: Tables) -> VersionedTable:
    """Open the merged server list under `tables.folder`."""
    return server_table(tables.spark, f"{tables.folder}/server_list")


def upsert_polled_details(table: VersionedTable, polls: DataFrame) -> None:
    """Idempotently upsert each server's latest metadata into the staging table for `table`."""
    staging_table = _polled_details_table(table)
    metadata = server_metadata(polls, "landed_at").unionByName(staging_table.read())
    staging_table.write(
        _get_latest_per_server(metadata, ["datetime", "landed_at"], [*POLLED_COLUMNS])
    )


def _polled_details_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, f"{table.path}/polled", _POLLED_DETAILS_SCHEMA)


def _get_latest_per_server(
    df: DataFrame, time_columns: list[str], tiebreakers: list[str]
) -> DataFrame:
    """Return each server's latest row by `time_columns`, then by ascending `tiebreakers`."""
    order = [*map(F.desc, time_columns), *map(F.asc_nulls_last, tiebreakers)]
    return top_n_per_group(df, ["server_id"], order, 1)


def _merged(servers: DataFrame, polled: DataFrame, season: int | None) -> DataFrame:
    servers = _get_latest_per_server(
        servers, ["datetime"], [*POLLED_COLUMNS, *MANUAL_COLUMNS]
    )
    target = servers.select("server_id", F.struct("*").alias("listed"))
    source = polled.select("server_id", F.struct("*").alias("polled"))

    def build_metadata_struct(side: str) -> Column:
        return F.struct(*(F.col(side)[name].alias(name) for name in POLLED_COLUMNS))

    action = (
        F.when(F.isnull("listed"), "inserted")
        .when(
            F.isnull("polled")
            | build_metadata_struct("polled").eqNullSafe(
                build_metadata_struct("listed")
            ),
            "unchanged",
        )
        .otherwise("updated")
    )

    def resolve_column(name: str) -> Column:
        is_unchanged = F.col("merge_action") == "unchanged"
        return (
            F.when(is_unchanged, F.col("listed")[name])
            .otherwise(F.col("polled")[name])
            .alias(name)
        )

    return (
        target.join(source, "server_id", "full")
        .withColumn("merge_action", action)
        .select(
            resolve_column("datetime"),
            "server_id",
            *map(resolve_column, POLLED_COLUMNS),
            F.lit(season).cast("int").alias("season"),
            *(F.col("listed")[name].alias(name) for name in MANUAL_COLUMNS),
            "merge_action",
        )
    )


def merge_server_details(table: VersionedTable, manual_servers: DataFrame) -> DataFrame:
    """Write `manual_servers` to `table`, merging staged poll metadata into its latest season.

    That season is deduplicated to one row per server; other seasons are unchanged. Each merge
    starts from `manual_servers`, so it picks up later edits and new seasons. Returns the season's
    rows, marked `inserted`, `updated`, or `unchanged` if the list or table already had their values.
    """
    staging_table = _polled_details_table(table)
    season = manual_servers.select(F.max("season")).first()[0]
    is_current = F.coalesce(F.col("season") == F.lit(season), F.lit(False))
    columns = SERVER_FULL_INFO_SCHEMA.names
    existing = table.read().distinct().withColumn("earlier_action", F.lit("unchanged"))
    merged = materialize(
        join_dimension(
            _merged(manual_servers.filter(is_current), staging_table.read(), season),
            existing,
            columns,
            "left",
        )
        .withColumn("merge_action", F.coalesce("earlier_action", "merge_action"))
        .drop("earlier_action")
    )
    table.write(
        manual_servers.filter(~is_current)
        .select(*columns)
        .union(merged.select(*columns))
    )
    return merged.drop("datetime")


def run_server_dimension_merge(
    spark: SparkSession, table_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge poll metadata and the manual server list into `store_dir`; report each merge action."""
    tables = Tables(spark, table_dir)
    table = server_table(spark, store_dir or new_scratch_path(spark, "servers"))
    upsert_polled_details(table, tables.polls)
    return merge_server_details(table, tables.servers)
