"""Atomically refresh the datasets for the three dashboard tabs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import start_of_day
from musterbook.operators.periods import get_latest_date
from musterbook.operators.presence import condensed, sightings, unpack_partitioned_by
from musterbook.plans.games import titles
from musterbook.plans.members import profiles, roles
from musterbook.plans.servers import sizes, summary
from musterbook.plans.voice import audience, channels, digests, online
from musterbook.scratch import new_scratch_path
from musterbook.session import execute_concurrently
from musterbook.settings import configurable
from musterbook.sources.store import VersionedFolder
from musterbook.sources.tables import Tables

# The column that each tab filters on.
TAB_KEYS = {"one_server": "server_id", "one_member": "user_id"}

# The columns that the datasets need from the large history tables.
_VOICE_COLUMNS = ("user_id", "server_id", "voice_name", "voice_id")
_ROSTER_COLUMNS = (
    "user_id server_id user_name user_display_name avatar user_role_name".split()
)
_ACTIVITY_COLUMNS = ("user_id", "user_activity_name")


def _dataset_builders(
    tables: Tables, as_of: date, compared_ids: Sequence[str]
) -> dict[str, list[partial[DataFrame]]]:
    """Return zero-argument dataset builders per tab. Each dataset is named after its function."""
    month = F.trunc("datetime", "month")
    pack_tasks = {
        "voice": partial(condensed, tables.voice, _VOICE_COLUMNS, month),
        "roster": partial(condensed, tables.roster, _ROSTER_COLUMNS, month),
        "activity": partial(condensed, tables.activity, _ACTIVITY_COLUMNS, month),
    }
    packed_voice, packed_roster, packed_activity = execute_concurrently(
        tables.spark, pack_tasks
    ).values()
    voice = sightings(packed_voice)
    roster = sightings(packed_roster)
    servers = tables.servers
    # For datasets that count distinct users or polls, repartition before unpacking to shuffle less.
    member_voice = unpack_partitioned_by(packed_voice, "server_id", "user_id")
    member_roster = unpack_partitioned_by(packed_roster, "server_id", "user_id")
    channel_voice = unpack_partitioned_by(
        packed_voice, "server_id", "voice_id", "user_id"
    )
    user_voice = unpack_partitioned_by(packed_voice, "user_id")
    activity = unpack_partitioned_by(packed_activity, "user_id")
    compared_servers = dict(zip(("first_online", "second_online"), compared_ids))
    comparison_builders = (
        [partial(online.hourly_online_compare, voice, compared_servers)]
        if compared_servers
        else []
    )
    return {
        "all_servers": [
            partial(summary.coverage_totals, voice, roster),
            partial(audience.active_by_category, voice, servers, start_of_day(as_of)),
            partial(audience.voice_rollup, member_voice, servers),
            *comparison_builders,
            partial(titles.game_popularity, activity),
        ],
        "one_server": [
            partial(summary.server_summary, tables.sizes, member_voice),
            partial(online.hourly_online, member_voice),
            partial(audience.weekly_voice, member_voice),
            partial(audience.activity_pattern, member_voice),
            partial(channels.channel_load, channel_voice),
            partial(sizes.server_growth, tables.sizes),
            partial(sizes.roster_vs_reported_size, member_roster, tables.sizes),
        ],
        "one_member": [
            partial(profiles.member_summary, roster, user_voice),
            partial(profiles.member_profiles, roster),
            partial(digests.member_voice_digest, voice, as_of),
            partial(roles.role_history, member_roster),
            partial(titles.member_games, activity),
        ],
    }


def _store(dataset: Callable[[], DataFrame], key: str | None, path: str) -> int:
    observation = Observation()
    # Sort by the tab's filter column so that readers can skip most Parquet row groups.
    df = dataset().sortWithinPartitions(key) if key else dataset()
    df.observe(observation, F.count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    return observation.get["rows"]


def refresh_dashboards(
    tables: Tables,
    dashboard_dir: str,
    as_of: date | None = None,
    compared_ids: Sequence[str] = (),
) -> DataFrame:
    """Write all datasets and return the manifest: `tab`, `dataset`, `row_count` and `as_of`.

    All datasets use the same snapshot of `tables` and become visible atomically after the last
    write. The voice, game and roster history tables are scanned once and shared by all datasets.
    `as_of` defaults to the latest voice date. Pass two `compared_ids` to add a server comparison.
    """
    spark, as_of = tables.spark, as_of or get_latest_date(tables.voice)
    with VersionedFolder(spark, dashboard_dir).next_version() as version_dir:
        write_tasks = {}
        for tab, builders in _dataset_builders(tables, as_of, compared_ids).items():
            for builder in builders:
                name = builder.func.__name__
                write_tasks[tab, name] = partial(
                    _store, builder, TAB_KEYS.get(tab), f"{version_dir}/{name}"
                )
        row_counts = execute_concurrently(spark, write_tasks)
        entries = [
            {"tab": tab, "dataset": name, "row_count": count, "as_of": as_of}
            for (tab, name), count in row_counts.items()
        ]
        manifest = spark.createDataFrame(pa.Table.from_pylist(entries))
        manifest.write.mode("overwrite").parquet(f"{version_dir}/manifest")
    return read_dataset(spark, dashboard_dir, "manifest")


def read_dataset(spark: SparkSession, dashboard_dir: str, name: str) -> DataFrame:
    """Read a dataset from the latest completed refresh."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, dashboard_dir).current()}/{name}"
    )


@configurable
def run_dashboard_refresh(
    spark: SparkSession,
    table_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
    compared_ids: Sequence[str] = (),
) -> DataFrame:
    """Write all dashboard datasets to `store_dir` and return a manifest with their row counts."""
    dashboard_dir = store_dir or new_scratch_path(spark, "dashboards")
    return refresh_dashboards(
        Tables(spark, table_dir), dashboard_dir, as_of, compared_ids
    )
