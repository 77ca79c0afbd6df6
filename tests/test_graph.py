"""Compare graph operators with brute-force results, with and without large-group handling."""

import random

import pytest
from pyspark.sql import functions as F

from musterbook.operators.graph import communities
from musterbook.operators.graph.components import connected_components
from musterbook.operators.graph.cores import compute_core_numbers
from musterbook.operators.graph.meetings import build_co_occurrence_network
from musterbook.operators.graph.pagerank import pagerank
from musterbook.operators.graph.paths import find_shortest_paths
from tests import brute_force
from tests.support import at, to_multiset, columns

NODES = [str(i) for i in range(40)]


def _seats():
    """Generate presence rows for small groups and overlapping large groups.

    Groups often share a timestamp. The rows include duplicates and an isolated node.
    """
    rng, rows = random.Random(11), []
    for hour in range(12):
        time = at(f"04-01 {hour:02}:00")
        for place in "abcd":
            start = rng.randrange(len(NODES) - 4)
            rows += [
                (node, time, place) for node in rng.sample(NODES[start : start + 5], 3)
            ]
        for place in ["stage", "hall"][: hour % 3]:
            start = rng.choice([0, 4, 20])
            rows += [(node, time, place) for node in NODES[start : start + 9]]
    return rows + rows[:9] + [("loner", at("04-01"), "porch")] * 9


VOICE_PRESENCE_ROWS = _seats()


def build_co_occurrence_graph(spark, seats, **options):
    nodes, times, places = zip(*seats)
    presence_df = columns(spark, user=nodes, datetime=times, place=places)
    return build_co_occurrence_network(
        presence_df, "user", ["datetime"], ["place"], **options
    )


def create_edges_df(spark, pairs):
    sources, targets = zip(*pairs)
    return columns(
        spark,
        node=sources + targets,
        peer=targets + sources,
        weight=[1] * 2 * len(pairs),
    )


@pytest.fixture(
    scope="module", params=[1000, 6, 0], ids=["no crowds", "some crowds", "all crowds"]
)
def network(spark, request):
    return build_co_occurrence_graph(
        spark, VOICE_PRESENCE_ROWS, crowd_rows=request.param
    )


@pytest.mark.parametrize("least", [1, 4])
def test_filters_edges_by_min_weight(network, least):
    co_occurrences = brute_force.count_cooccurrences(VOICE_PRESENCE_ROWS)
    edges = [(*pair, len(times), max(times)) for pair, times in co_occurrences.items()]
    assert to_multiset(network.at_least(least).links()) == to_multiset(
        row for row in edges if row[2] >= least
    )


def test_filters_edges_by_per_node_min_weight(spark, network):
    min_weights = {node: int(node) % 6 for node in NODES}
    result_df = network.links_above(
        columns(spark, node=min_weights, floor=min_weights.values())
    )
    co_occurrences = brute_force.count_cooccurrences(VOICE_PRESENCE_ROWS)
    edges = [(*pair, len(times), max(times)) for pair, times in co_occurrences.items()]
    assert to_multiset(result_df) == to_multiset(
        row for row in edges if row[2] >= min_weights[row[0]]
    )


def test_top_edges_by_weight(network):
    expected = [
        (node, rank, peer, peers[peer])
        for node, peers in brute_force.weights(VOICE_PRESENCE_ROWS).items()
        for rank, peer in enumerate(
            sorted(sorted(peers), key=peers.get, reverse=True)[:3], 1
        )
    ]
    assert to_multiset(
        network.strongest(3), "node", "place", "peer", "weight"
    ) == to_multiset(expected)


def test_degrees_and_strengths(network):
    adjacency = brute_force.weights(VOICE_PRESENCE_ROWS)
    assert to_multiset(network.degrees()) == to_multiset(
        (node, len(adjacency[node])) for node in adjacency
    )
    assert to_multiset(network.strengths()) == to_multiset(
        (node, sum(adjacency[node].values())) for node in adjacency
    )


def test_connected_components(spark, network):
    nodes = [*NODES, "loner"]
    result_df = connected_components(
        columns(spark, node=nodes), network.at_least(3).skeleton()
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.components(brute_force.weights(VOICE_PRESENCE_ROWS, 3), nodes)
    )


def test_core_numbers(network):
    result_df = compute_core_numbers(network.at_least(3)).select("node", "core")
    assert dict(result_df.collect()) == brute_force.cores(
        brute_force.weights(VOICE_PRESENCE_ROWS, 3)
    )


def test_pagerank(network):
    expected = brute_force.pagerank(brute_force.weights(VOICE_PRESENCE_ROWS))
    result_df = pagerank(network).select("node", "rank")
    assert dict(result_df.collect()) == pytest.approx(expected, rel=0.004)


def test_shortest_paths(spark, network):
    result_df = find_shortest_paths(network.at_least(2), columns(spark, node=["5"]))
    expected = brute_force.hops(brute_force.weights(VOICE_PRESENCE_ROWS, 2), "5")
    assert to_multiset(result_df) == to_multiset(
        (node, *path_info) for node, path_info in expected.items()
    )


def test_large_group_is_not_expanded_into_pairs(spark):
    num_users = 50_000
    presence_df = spark.range(num_users).select(
        F.format_string("%05d", "id").alias("user"),
        F.lit(at("04-01")).alias("datetime"),
    )
    network = build_co_occurrence_network(presence_df, "user", ["datetime"])
    assert (network.pairs.count(), network.cohort_pairs.count()) == (0, 1)
    assert to_multiset(network.degrees(), "degree") == {(num_users - 1,): num_users}
    assert to_multiset(network.strongest(1), "peer") == {
        ("00000",): num_users - 1,
        ("00001",): 1,
    }


def test_min_weight_prunes_infrequent_members_of_large_groups(spark):
    # Each user attends three of 200 large events, and few users share the same three.
    visits_df = spark.range(90_000).select(
        F.floor(F.col("id") / 3).alias("user"), F.pmod(F.hash("id"), 200).alias("event")
    )
    network = build_co_occurrence_network(visits_df, "user", ["event"])
    assert network.cohorts.select("cohort").distinct().count() > 25_000
    assert (
        network.at_least(4).cohorts.count() == network.at_least(4).links().count() == 0
    )


def test_large_group_messages_scale_linearly_with_input_rows(spark):
    # Each of 1,000 users attends a random half of 20 events, so few users share a cohort.
    sampled_df = spark.range(20_000).filter(F.hash("id") > 0)
    visits_df = sampled_df.selectExpr("id div 20 AS user", "id % 20 AS event")
    network = build_co_occurrence_network(visits_df, "user", ["event"])
    amounts_df = spark.range(1000).select(
        F.col("id").alias("node"), F.lit(1).alias("amount")
    )
    assert network.messages(amounts_df).count() == visits_df.count() + 1000
    assert network.degrees().count() == network.strengths().count() == 1000
    assert "cohort_pairs" not in vars(network)


def test_long_chain_is_one_component(spark):
    edges_df = create_edges_df(spark, [(i, i + 1) for i in range(499)])
    result_df = connected_components(edges_df.select("node").distinct(), edges_df)
    assert to_multiset(result_df, "component", "size") == {(0, 500): 500}


def test_shortest_path_search_has_no_depth_limit(spark):
    presence_rows = [
        (i + offset, at("04-01"), i) for i in range(18) for offset in (0, 1)
    ]
    result_df = find_shortest_paths(
        build_co_occurrence_graph(spark, presence_rows), columns(spark, node=[0])
    )
    assert to_multiset(result_df, "node", "hops") == to_multiset(
        (i, i) for i in range(19)
    )


@pytest.mark.parametrize("tile_rows", [1, 1000])
def test_communities_split_at_bridge_and_keep_isolated_pair_together(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(communities, "TILE_ROWS", tile_rows)
    pairs = [
        "ab",
        "ac",
        "ad",
        "bc",
        "bd",
        "cd",
        "de",
        "ef",
        "eg",
        "eh",
        "fg",
        "fh",
        "gh",
        "xy",
    ]
    memberships_df = columns(
        spark, node="".join(pairs), group=[pair for pair in pairs for _ in pair]
    )
    result_df = communities.detect_communities(memberships_df).select(
        "node", "component"
    )
    assert dict(result_df.collect()) == dict(zip("abcdefghxy", "aaaaeeeexx"))


def test_community_detection_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(communities, "MAX_SWEEPS", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        communities.detect_communities(columns(spark, node="ab", group="xx"))
