"""Compare network reports that have no reference SQL with brute-force results on full tables."""

from datetime import timedelta

import pytest

from musterbook import Tables
from musterbook.operators.graph.meetings import LARGE_GROUP_THRESHOLD
from musterbook.plans.network import servers, users
from musterbook.plans.network.squads import regular_squads
from musterbook.plans.overlap.pairs import similar_servers
from tests import brute_force
from tests.sample import EXCLUDED_USER_IDS, HOME_SERVER_ID
from tests.support import (
    at,
    to_multiset,
    query_duckdb,
    make_dataframe,
    make_roster_row,
    sighting,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def fetch_voice_presence(table_dir):
    return query_duckdb(
        table_dir, "SELECT user_id, datetime, (server_id, voice_id) FROM voice_users"
    )


def fetch_server_presence(table_dir):
    query = f"""
        SELECT server_id, user_id, 0 FROM user_guild
        QUALIFY datetime::DATE = max(datetime::DATE) OVER () AND user_id <> '{EXCLUDED_USER_IDS[0]}'
    """
    return query_duckdb(table_dir, query)


def test_voice_circles(spark, table_dir):
    presence_rows = fetch_voice_presence(table_dir)
    expected = brute_force.components(
        brute_force.weights(presence_rows, 6), {row[0] for row in presence_rows}
    )
    assert to_multiset(users.run_voice_circles(spark, table_dir)) == to_multiset(
        expected
    )


def test_voice_core(spark, table_dir):
    adjacency = brute_force.weights(fetch_voice_presence(table_dir), 6)
    expected = [
        (user, len(adjacency[user]), core)
        for user, core in brute_force.cores(adjacency).items()
    ]
    assert to_multiset(users.run_voice_core(spark, table_dir)) == to_multiset(expected)


def test_member_influence(spark, table_dir):
    adjacency = brute_force.weights(fetch_voice_presence(table_dir))
    rows = users.run_member_influence(spark, table_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (user, len(peers)) for user, peers in adjacency.items()
    )
    influence_by_user = {row.user_id: row.influence for row in rows}
    assert influence_by_user == pytest.approx(
        brute_force.pagerank(adjacency), rel=0.005
    )


def test_hops_from_home(spark, table_dir):
    presence_rows = fetch_server_presence(table_dir)
    shortest_paths = brute_force.hops(
        brute_force.weights(presence_rows, 2), HOME_SERVER_ID
    )
    expected = {
        (server, *shortest_paths.get(server, (None, None)))
        for server, _, _ in presence_rows
    }
    assert to_multiset(servers.run_hops_from_home(spark, table_dir)) == to_multiset(
        expected
    )


def test_no_server_is_reachable_when_home_server_has_no_members(spark):
    rows = [
        make_roster_row("04-05", None, "home"),
        make_roster_row("04-05"),
        make_roster_row("04-04", "ann", "home"),
    ]
    result_df = servers.hops_from_home(
        make_dataframe(spark, "user_guild", rows), "home"
    )
    assert to_multiset(result_df) == to_multiset([("away", None, None)])


def test_alliances_are_connected_and_deterministic_with_high_modularity(
    spark, large_sample_dir
):
    adjacency = brute_force.weights(fetch_server_presence(large_sample_dir))
    rows = servers.run_server_alliances(spark, large_sample_dir).collect()
    alliance_ids = {row.server_id: row.alliance_id for row in rows}
    intra_alliance_peers = {
        node: [p for p in adjacency[node] if alliance_ids[p] == alliance_ids[node]]
        for node in adjacency
    }
    assert to_multiset(rows) == to_multiset(
        (server, sum(adjacency[server].values()), component_id, size)
        for server, component_id, size in brute_force.components(
            intra_alliance_peers, adjacency
        )
    )
    assert brute_force.modularity(adjacency, alliance_ids) >= 0.35

    roster_df = Tables(spark, large_sample_dir).roster
    duplicated_df = roster_df.union(roster_df).repartition(5)
    assert to_multiset(
        servers.server_alliances(duplicated_df, EXCLUDED_USER_IDS)
    ) == to_multiset(rows)


def test_members_on_many_servers_still_contribute_to_alliances(spark):
    server_indices = range(LARGE_GROUP_THRESHOLD + 1)
    rows = [
        make_roster_row("04-05", user, f"{prefix}{i}")
        for prefix in "ab"
        for i in server_indices
        for user in [
            *(prefix + name for name in "vwxyz"),
            *(f"{i}{name}" for name in "pqrs"),
        ]
    ]
    result_df = servers.server_alliances(make_dataframe(spark, "user_guild", rows))
    assert to_multiset(result_df, "alliance_id") == {
        ("a0",): len(server_indices),
        ("b0",): len(server_indices),
    }


def test_squad_support_counts_groups_of_any_size_per_server(spark):
    times = [at("04-01 20:00") + timedelta(minutes=31 * step) for step in range(12)]
    groups = {(time, "1"): set("abcdef") for time in times[:10]}
    # The same users appear in a second channel at the same polls, and twice in a large group.
    groups |= {(time, "2"): set("abcdef") for time in times[:8]}
    groups |= {
        (time, "3"): set("abcde") | set(map(str, range(200))) for time in times[10:]
    }
    rows = [
        sighting(time, user, channel=channel)
        for (time, channel), members in groups.items()
        for user in members
    ]
    other_server_rows = [
        sighting(time, user, server="other") for time in times for user in "abf"
    ]
    transactions = [members & set("abcdef") for members in groups.values()]
    expected = brute_force.frequent_itemsets(transactions, (3, 4, 5), 20)

    result_df = regular_squads(
        make_dataframe(spark, "voice_users", rows + rows[:30] + other_server_rows)
    )
    assert len(expected) == 16
    assert to_multiset(result_df) == to_multiset(
        ("away", ",".join(ids), len(ids), n) for ids, n in expected.items()
    )


def test_account_on_every_server_makes_only_tiny_servers_similar(spark):
    large_servers = [f"large-{i}" for i in range(150)]
    rows = [
        make_roster_row("04-05", "everywhere", server)
        for server in [*large_servers, "tiny-1", "tiny-2"]
    ]
    rows += [
        make_roster_row("04-05", f"{server}/{n}", server)
        for server in large_servers
        for n in range(10)
    ]
    rows += [
        make_roster_row("04-05", f"friend-{n}", server)
        for server in large_servers[:2]
        for n in range(2)
    ]
    assert to_multiset(
        similar_servers(make_dataframe(spark, "user_guild", rows))
    ) == to_multiset([("tiny-1", "tiny-2", 1.0), ("large-0", "large-1", 3 / 23)])
