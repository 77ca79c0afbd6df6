"""Tests for shuffles, broadcasts and partition sizing in jobs on the large history tables."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from musterbook import Tables
from musterbook.plans.models.rhythms import build_hourly_profiles
from musterbook.plans.network import squads, users
from musterbook.plans.voice.audience import voice_rollup
from musterbook.publish.dashboards import read_dataset, refresh_dashboards
from musterbook.streaming.deliveries import read_table_stream
from musterbook.streaming.sightings import DistinctVoice, GamesInVoice, LastSeen
from musterbook.streaming.visits import VoiceVisits
from tests.support import (
    at,
    to_multiset,
    final_plan,
    playing,
    capture_write_plans,
    sighting,
    write_tables,
)

USERS = ("ann", "bob", "cy")
POLL_TIMES = [at("04-01") + timedelta(minutes=30 * step) for step in range(24)]


@pytest.fixture
def tables(spark, folder):
    """Create tables with three users in the same channel playing the same game for twelve hours."""
    voice_rows = [sighting(time, user) for time in POLL_TIMES for user in USERS]
    activity_rows = [playing(time, user) for time in POLL_TIMES for user in USERS]
    return Tables(
        spark,
        write_tables(
            f"{folder}/given", voice_users=voice_rows, user_activity=activity_rows
        ),
    )


def count_shuffles_by_keys(plans, *columns):
    """Count the shuffles whose hash partitioning keys include all the given columns."""
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", "\n".join(plans))
    return sum(
        all(f", {name}#" in f", {keys}" for name in columns) for keys in shuffle_keys
    )


def test_member_influence_iterates_over_integer_adjacency_lists(tables, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert to_multiset(users.member_influence(tables.voice)) == to_multiset(
        (user, 2, 1.0) for user in USERS
    )
    assert count_shuffles_by_keys(plans, "datetime") == 0
    assert "peers:array<bigint>" in plans[-1] and ":string" not in plans[-1]


def test_dashboards_do_not_shuffle_by_user_and_timestamp(
    spark, folder, tables, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    refresh_dashboards(tables, f"{folder}/tabs")
    channel_load_df = read_dataset(spark, f"{folder}/tabs", "channel_load")
    assert to_multiset(channel_load_df, "occupied_polls", "peak_occupants") == {
        (24, 3): 1
    }
    assert count_shuffles_by_keys(plans, "user_id", "datetime") == 0


def test_voice_visits_store_and_shuffle_one_row_per_user_day(
    spark, folder, tables, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    visits = VoiceVisits(spark, f"{folder}/live")
    visits.deliver(tables.voice, "only")
    assert to_multiset(visits.read()) == to_multiset(
        (user, "away", POLL_TIMES[0], POLL_TIMES[-1], 24, 1) for user in USERS
    )
    assert spark.read.parquet(f"{folder}/live/seats").count() == 3
    assert count_shuffles_by_keys(plans, "datetime") == 0


def test_squad_expansion_does_not_rescan_bitmaps(tables, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert to_multiset(squads.regular_squads(tables.voice)) == {
        ("away", "ann,bob,cy", 3, 24): 1
    }
    assert sum("page#" in plan for plan in plans) == 1


def test_games_are_joined_by_day_with_unaggregated_voice_state(spark, folder, tables):
    sightings_df = tables.voice.drop("voice_name")
    job = GamesInVoice(spark, f"{folder}/live")
    sightings_df.write.parquet(job._seats._load_path(POLL_TIMES[0].date(), "earlier"))
    job.deliver(job.input(tables.read).filter("NOT is_voice"), "games")
    assert spark.read.parquet(f"{folder}/live/games").count() == 3
    assert to_multiset(job.read(), *sightings_df.columns) == to_multiset(sightings_df)
    job.deliver(job.input(tables.read), "repeats")
    assert to_multiset(job.read(), *sightings_df.columns) == to_multiset(sightings_df)


def test_voice_core_iterations_do_not_broadcast(tables, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert to_multiset(users.voice_core(tables.voice)) == to_multiset(
        (user, 2, 2) for user in USERS
    )
    assert not any("Broadcast" in plan for plan in plans)


def test_shuffle_partitions_scale_with_batch_size(
    spark, folder, tables, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("musterbook.streaming.deliveries.TASK_ROWS", 24)
    job = DistinctVoice(spark, f"{folder}/live")
    job.deliver(tables.voice.union(tables.voice), "only")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "6"
    assert to_multiset(job.read()) == to_multiset(tables.voice)


def test_shuffle_partitions_scale_with_table_size(
    spark, tables, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr("musterbook.sizing.TASK_BYTES", 100)
    tables.read("voice_users")
    expected_partitions = Path(tables.path("voice_users")).stat().st_size // 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(expected_partitions)


def test_rollup_levels_are_expanded_after_user_shuffle(tables):
    rollup_df = voice_rollup(tables.voice, tables.servers)
    assert to_multiset(rollup_df, "user_count", "user_polls") == {(3, 72): 3}
    assert (
        count_shuffles_by_keys([final_plan(rollup_df)], "rollup_level", "user_id") == 0
    )


@pytest.mark.parametrize("setting, in_force", [("128m", str(16 << 20)), ("64k", "64k")])
def test_stream_caps_max_partition_bytes(
    spark, folder, tables, configure, setting, in_force
):
    tables.voice.write.parquet(f"{folder}/inbox")
    configure({"spark.sql.files.maxPartitionBytes": setting})
    job = LastSeen(spark, f"{folder}/live")
    job.start(
        read_table_stream(spark, f"{folder}/inbox", "voice_users")
    ).awaitTermination()
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == in_force
    assert to_multiset(job.read(), "first_seen", "last_seen") == {
        (POLL_TIMES[0], POLL_TIMES[-1]): 3
    }


def test_voice_circles_do_not_shuffle_by_timestamp(tables, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    assert to_multiset(users.voice_circles(tables.voice)) == to_multiset(
        (user, "ann", 3) for user in USERS
    )
    assert count_shuffles_by_keys(plans, "datetime") == 0


def test_voice_companions_in_concurrent_channels_do_not_shuffle_by_timestamp(
    tables, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    two_channel_df = tables.voice.union(tables.voice.replace("1", "2"))
    result_df = users.voice_companions(two_channel_df)
    assert to_multiset(result_df, "shared_polls", "last_together") == {
        (24, POLL_TIMES[-1]): 6
    }
    assert count_shuffles_by_keys(plans, "datetime") == 0


def test_hourly_profiles_are_counted_from_bitmaps(tables):
    profiles_df = build_hourly_profiles(tables.voice.union(tables.voice))
    assert profiles_df.collect() == [("away", 72, [6 / 72] * 12 + [0.0] * 12)]
    assert count_shuffles_by_keys([final_plan(profiles_df)], "datetime") == 0
