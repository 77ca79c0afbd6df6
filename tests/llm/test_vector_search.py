"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from musterbook.llm.ball_tree import NO_SCORE, BallTree
from musterbook.llm.neighbours import build_index
from musterbook.llm.top_k import find_top_inner_products
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns, embeddings
from tests.support import to_multiset, capture_write_plans

INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (-1, None),
    (-2, [1.0, None]),
    (-3, [float("nan"), 1.0]),
    (-4, [1.0, float("-inf")]),
]


def random_vectors(count, dimension, seed=0):
    return np.random.default_rng(seed).normal(size=(count, dimension))


def recall(actual, expected):
    pairs = [
        {(query_id, vector_id) for query_id, _, vector_id, _ in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


@pytest.mark.parametrize("size", [2, 10**9])
def test_ball_tree_is_exact_with_ties_and_scores_beyond_double_precision(size):
    vectors = np.random.default_rng(1).integers(-size, size, (700, 3))
    ids = np.arange(700)
    rows = list(enumerate(vectors.tolist()))
    actual = BallTree(ids, vectors, 8).search(
        ids[:9], vectors[:9], np.full(9, NO_SCORE), 2
    )
    expected = brute_force.top_inner_products(rows[:9], rows, 2, scale=1)
    assert list(zip(*actual)) == [
        (query_id, vector_id, score) for query_id, _, vector_id, score in expected
    ]


def test_shared_score_threshold_prunes_most_leaves():
    vectors = (random_vectors(4096, 3) * 1000).astype(np.int64)
    tree = BallTree(np.arange(4096), vectors, 16)
    threshold = np.sort(vectors @ vectors[0])[-10:-9]
    assert len(list(tree.promising_leaves(vectors[:1], threshold))) < 256 / 4


@pytest.mark.parametrize("shard_vectors", [10_000, 40])
def test_top_k_matches_brute_force(spark, shard_vectors):
    vectors = [
        *(random_vectors(300, 5) / 20).tolist(),
        *[[0.1] * 5] * 150,
        [0.0] * 5,
        [1.0],
        [-2.0],
    ]
    rows = list(enumerate(vectors))
    queries = rows[::10] + rows[-1:]
    result_df = find_top_inner_products(
        embeddings(spark, queries),
        embeddings(spark, rows),
        7,
        64,
        shard_vectors,
        block_queries=20,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force.top_inner_products(queries, rows, 7)
    )


def test_top_k_handles_invalid_rows_duplicates_and_conflicting_columns(spark):
    valid_rows = [(1, [1.0, -0.01]), (2, [0.0, 0.0]), (3, [0.5, 2.0])]
    rows = [
        *valid_rows,
        *INVALID_VECTORS,
        valid_rows[0],
        (3, [9.0, 9.0]),
        (4, [1e30, 0.0]),
    ]
    vectors_df = with_conflicting_columns(embeddings(spark, rows), "score", "query_id")
    expected = brute_force.top_inner_products(valid_rows, valid_rows, 20)
    assert to_multiset(
        find_top_inner_products(vectors_df, vectors_df, 20)
    ) == to_multiset(expected)


def test_nn_descent_graph_and_search_meet_recall_targets(spark):
    rows = list(enumerate([*random_vectors(3000, 12).tolist(), *[[0.1] * 12] * 1500]))
    queries = rows[::50] + [
        (-n, vector) for n, vector in enumerate(random_vectors(30, 12, 1).tolist(), 1)
    ]
    index = build_index(embeddings(spark, rows), degree=10)

    adjacency = dict(index.graph.collect())
    assert len(adjacency) == 3001 and max(map(len, adjacency.values())) <= 20
    true_edges = brute_force.nearest_neighbours(rows[:100], rows[:3001], 5)
    assert (
        np.mean(
            [
                neighbour_id in adjacency[node_id]
                for node_id, _, neighbour_id, _ in true_edges
            ]
        )
        > 0.8
    )

    # A beam this narrow misses neighbours, so the search must detect the low recall and compensate.
    actual = index.search(
        embeddings(spark, queries), 10, beam_nodes=11, min_recall=0.99
    ).collect()
    assert len(actual) == 10 * len(queries)
    assert recall(actual, brute_force.nearest_neighbours(queries, rows, 10)) >= 0.99
    for query_id, _, vector_id, score in actual:
        assert score == pytest.approx(
            math.dist(dict(queries)[query_id], rows[vector_id][1])
        )


def test_vectors_are_not_reshuffled_per_iteration_or_hop(spark, monkeypatch):
    rows = list(enumerate(random_vectors(1500, 16).tolist()))
    plans = capture_write_plans(monkeypatch)
    result_df = build_index(embeddings(spark, rows)).search(
        embeddings(spark, rows[::50]), 10
    )
    assert (
        recall(
            result_df.collect(), brute_force.nearest_neighbours(rows[::50], rows, 10)
        )
        >= 0.9
    )
    assert sum("GroupsInArrow" in plan for plan in plans) == 2


@pytest.mark.parametrize("max_cells", [2, 512])
def test_sharding_bounds_shard_size_and_preserves_recall(spark, monkeypatch, max_cells):
    monkeypatch.setattr("musterbook.llm.cells.MAX_CELLS", max_cells)
    rows = list(enumerate([*random_vectors(2000, 8).tolist(), [1.0], [2.0]]))
    index = build_index(embeddings(spark, rows), degree=10, cell_nodes=150)
    shard_sizes = to_multiset(index.points, "dimension", "cell", "shard")
    assert shard_sizes.total() == len(rows) and max(shard_sizes.values()) < 350
    actual = index.search(embeddings(spark, rows[::8]), 10).collect()
    expected = brute_force.nearest_neighbours(rows[::8], rows, 10)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_neighbour_search_handles_invalid_rows_duplicates_and_conflicting_columns(
    spark,
):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -1.0]), (4, [1.0, 0.0])]
    valid_rows += [(5, [1.0]), (6, [3.0]), (7, [1.0, 2.0, 3.0])]
    rows = [*valid_rows, *INVALID_VECTORS, valid_rows[0], (8, [0.0, 0.0]), (9, [])]
    vectors_df = with_conflicting_columns(embeddings(spark, rows), "score", "query_id")
    assert to_multiset(build_index(vectors_df).search(vectors_df, 10)) == to_multiset(
        brute_force.nearest_neighbours(valid_rows, valid_rows, 10)
    )


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for queries_df, vectors_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
    ]:
        assert find_top_inner_products(queries_df, vectors_df, 3).collect() == []
        assert build_index(vectors_df).search(queries_df, 3).collect() == []
