"""Load raw poll records into the voice, game, server size and server metadata tables.

Each record is a complete snapshot of one server at one poll, so it can be flattened on its own.
The only join is the filter on tracked servers.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.functions.polls import extract_game_names, voice_channels
from musterbook.functions.text import LIST_SEPARATOR
from musterbook.functions.times import parse_poll_stamp
from musterbook.operators.joins import join_dimension
from musterbook.scratch import materialize, new_scratch_path
from musterbook.session import execute_concurrently
from musterbook.sources.polls import (
    LANDED_RECORD_SCHEMA,
    read_polls,
    parse_poll_timestamps,
)
from musterbook.sources.schemas import (
    SERVER_INFO_SCHEMA,
    SERVER_METADATA_SCHEMA,
    STRING,
    TIMESTAMP,
    make_schema,
)
from musterbook.sources.store import HistoryTable, new_load_id
from musterbook.sources.tables import Tables

log = logging.getLogger(__name__)

SNAPSHOT_TABLES = ("voice_users", "user_activity", "server_info")

# In a quarantined record, `datetime` is the arrival time and `stamp` is the unparseable timestamp.
QUARANTINED_POLL_SCHEMA = StructType(
    [
        *make_schema(datetime=TIMESTAMP, stamp=STRING),
        *(f for f in LANDED_RECORD_SCHEMA if f.name != "datetime"),
    ]
)


@dataclass(frozen=True)
class SnapshotLoadResult:
    """Result of a load: the `rows` written, tagged with `table_name`, and row counts per table."""

    rows: DataFrame
    rows_added: Mapping[str, int]


def extract_voice_rows(polls: DataFrame, tracked_servers: DataFrame) -> DataFrame:
    """Extract the users in each listed voice channel, for servers tracked by the record's feed."""
    join_keys = ["feed", "server_id"]
    voice_polls_df = parse_poll_timestamps(polls).filter(F.size("voice_states") > 0)
    tracked_polls_df = join_dimension(
        voice_polls_df,
        tracked_servers.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    channel_states = F.filter(
        "voice_states", lambda state: state["channel_id"] == F.col("id")
    )
    return (
        tracked_polls_df.select("*", F.inline(voice_channels(F.col("channels_json"))))
        .withColumn("state", F.explode(channel_states))
        .select(
            "datetime",
            F.explode("state.member_ids").alias("user_id"),
            "server_id",
            F.col("name").alias("voice_name"),
            F.col("id").alias("voice_id"),
        )
    )


def extract_game_rows(polls: DataFrame) -> DataFrame:
    """Return one row per record and member playing a game, including on untracked servers."""

    def build_activity_struct(member: Column) -> Column:
        games = F.array_join(extract_game_names(member["activities"]), LIST_SEPARATOR)
        return F.struct(
            member["user_id"].alias("user_id"), games.alias("user_activity_name")
        )

    players = F.filter(
        F.transform("members", build_activity_struct),
        lambda m: m["user_activity_name"] != "",
    )
    return parse_poll_timestamps(polls).select("datetime", F.inline(players))


def extract_server_size_rows(polls: DataFrame) -> DataFrame:
    """Return one row per record with the reported server size."""
    return parse_poll_timestamps(polls).select(*SERVER_INFO_SCHEMA.names)


def server_metadata(polls: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per record with the server metadata and any `extra_columns`."""
    renamed_df = parse_poll_timestamps(polls).withColumnRenamed("locale", "language")
    return renamed_df.select(*SERVER_METADATA_SCHEMA.names, *extra_columns)


def get_invalid_timestamp_records(polls: DataFrame) -> DataFrame:
    """Return records with unparseable timestamps, setting `datetime` to their arrival time."""
    invalid_df = polls.filter(parse_poll_stamp(F.col("datetime")).isNull())
    return invalid_df.withColumns(
        {
            "stamp": F.col("datetime"),
            "datetime": F.coalesce("landed_at", F.current_timestamp()),
        }
    )


def get_poll_quarantine_table(tables: Tables) -> HistoryTable:
    """Return the table of quarantined poll records."""
    return tables.history("unreadable_polls", QUARANTINED_POLL_SCHEMA)


def union_tables(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding `table_name` and filling missing columns with null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def append_polls(
    polls: DataFrame, tracked_servers: DataFrame, tables: Tables, load_id: str
) -> dict[str, int]:
    """Append poll records to the three fact tables and the quarantine table; return row counts.

    Each table commits independently. If a write fails, the error is raised, and retrying with the
    same `load_id` completes the load without duplicating rows in the other tables. Each write
    scans `polls` for its own columns, so pass a materialized table to avoid reparsing the JSON.
    """
    targets = {
        "voice_users": (
            tables.history("voice_users"),
            extract_voice_rows(polls, tracked_servers),
        ),
        "user_activity": (tables.history("user_activity"), extract_game_rows(polls)),
        "server_info": (tables.history("server_info"), extract_server_size_rows(polls)),
        "unreadable_polls": (
            get_poll_quarantine_table(tables),
            get_invalid_timestamp_records(polls),
        ),
    }
    rows_added = execute_concurrently(
        tables.spark,
        {
            name: partial(table.append, df, load_id)
            for name, (table, df) in targets.items()
        },
    )
    log.info("Rows added by %s: %s", load_id, rows_added)
    return rows_added


def load_snapshots(
    spark: SparkSession,
    landing_dir: str,
    tracked_servers: DataFrame,
    table_dir: str,
    load_id: str | None = None,
) -> SnapshotLoadResult:
    """Append all records in `landing_dir` to the fact tables without deduplicating.

    Pass a `load_id`, such as a scheduler's run id, so that a retry overwrites the earlier attempt.
    """
    tables, load_id = Tables(spark, table_dir), load_id or new_load_id()
    rows_added = append_polls(
        materialize(read_polls(spark, landing_dir)), tracked_servers, tables, load_id
    )
    dfs_by_table = {
        name: tables.history(name).read_load(load_id) for name in SNAPSHOT_TABLES
    }
    return SnapshotLoadResult(union_tables(dfs_by_table), rows_added)


def load_server_metadata(
    polls: DataFrame, tables: Tables, load_id: str | None = None
) -> DataFrame:
    """Append polled server metadata to the `server_metadata` table and return the new rows.

    Season, faction and clan are maintained manually in a separate table and are not modified.
    """
    table = tables.history("server_metadata", SERVER_METADATA_SCHEMA)
    load_id = load_id or new_load_id()
    table.append(server_metadata(polls), load_id)
    return table.read_load(load_id)


def run_server_metadata_load(
    spark: SparkSession, table_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record each polled server's name, language, creation time, invite code and owner."""
    target = Tables(spark, store_dir or new_scratch_path(spark, "metadata"))
    return load_server_metadata(Tables(spark, table_dir).polls, target)
