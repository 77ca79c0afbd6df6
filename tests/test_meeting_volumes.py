"""Test shuffle and storage costs of co-occurrence graphs, and that optimizations preserve edges."""

from datetime import timedelta

import pytest

from musterbook.operators.graph import components, meetings
from musterbook.plans.network import users
from musterbook.scratch import materialize_counted
from tests import brute_force
from tests.support import (
    at,
    to_multiset,
    columns,
    make_dataframe,
    capture_write_plans,
    sighting,
)

POLL_TIMES = [at("04-06 20:00") + timedelta(minutes=30 * step) for step in range(16)]


@pytest.fixture
def voice(spark):
    """Return voice records for three users in one channel from Sunday night into the next week."""
    return make_dataframe(
        spark,
        "voice_users",
        [sighting(time, user) for time in POLL_TIMES for user in "abc"],
    )


def test_low_volume_channel_rows_are_shuffled_once_and_not_materialized(
    voice, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    network = users.build_voice_network(voice)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert to_multiset(network.links(), "weight", "last_met") == {
        (16, POLL_TIMES[-1]): 6
    }


@pytest.mark.parametrize(
    "room_rows, lots, crowd_rows",
    [(99, 64, 99), (20, 64, 99), (20, 1, 99), (99, 64, 4)],
)
def test_edge_weights_are_exact_across_low_and_high_volume_channels(
    spark, monkeypatch, room_rows, lots, crowd_rows
):
    monkeypatch.setattr(meetings, "ROOM_ROWS", room_rows)
    monkeypatch.setattr(meetings, "ROOM_LOTS", lots)
    off_schedule_times = [
        POLL_TIMES[0] + timedelta(microseconds=1),
        POLL_TIMES[0].replace(year=1969),
    ]
    presence_rows = [
        (user, time, "hall") for time in POLL_TIMES[:10] for user in "abcdef"
    ]
    presence_rows += [
        (user, time, "nook")
        for time in POLL_TIMES[6:12] + off_schedule_times
        for user in "abab"
    ]
    nodes, times, places = zip(*presence_rows)
    presence_df = columns(spark, user=nodes, datetime=times, place=places).repartition(
        5
    )
    network = meetings.build_co_occurrence_network(
        presence_df, "user", ["datetime"], ["place"], crowd_rows
    )
    times_by_pair = brute_force.count_cooccurrences(presence_rows)
    assert to_multiset(network.links()) == to_multiset(
        (*pair, len(times_by_pair[pair]), max(times_by_pair[pair]))
        for pair in times_by_pair
    )


def test_connected_components_materializes_each_edge_once(spark, monkeypatch):
    counts = []

    def materialize_and_record_count(df):
        materialized_df, count = materialize_counted(df)
        counts.append(count)
        return materialized_df, count

    monkeypatch.setattr(components, "materialize_counted", materialize_and_record_count)
    edges_df = columns(spark, node="abbc", peer="bacb")
    result_df = components.connected_components(columns(spark, node="abcd"), edges_df)
    assert to_multiset(result_df) == to_multiset(
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    )
    assert counts[0] == 2


def test_edges_are_colocated_by_user_to_reduce_ranking_shuffle(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    voice_df = make_dataframe(
        spark,
        "voice_users",
        [sighting(POLL_TIMES[0], f"{user:02}") for user in range(40)],
    )
    forward_edges_df = users.build_voice_network(voice_df).pairs.filter("node < peer")
    assert (
        len(
            to_multiset(
                forward_edges_df.selectExpr("node", "input_file_name() AS file")
            )
        )
        < 50
    )
    result_df = users.voice_companions(voice_df, 1)
    assert to_multiset(result_df, "companion_id", "shared_polls") == {
        ("00", 1): 39,
        ("01", 1): 1,
    }
