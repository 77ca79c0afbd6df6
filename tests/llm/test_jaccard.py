"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from musterbook.llm import jaccard
from musterbook.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    prose,
)
from tests.support import to_multiset

GROUP_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_near_threshold_corpus():
    """Build near-threshold clusters (one without its original) and a chain of overlapping texts."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "X", "one two", "One\tTWO", "one two one", "É", "é"]
    for cluster in range(6):
        original = prose(cluster, 30 + 25 * cluster)
        for variant in range(30):
            texts.append(
                apply_random_edits(
                    original, rng.randint(cluster > 0, 4), f"{cluster} {variant}"
                )
            )
    chain_words = prose("road", 200)
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 130, 5)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(3, 40))) for _ in range(60)]
    texts += [texts[-1]] * 100
    rng.shuffle(texts)
    return list(enumerate(texts, -9))


@pytest.mark.parametrize(
    "size, threshold, block_bytes",
    [(4, 0.85, 1 << 22), (5, 0.8, 30_000), (2, 0.5, 30_000)],
)
def test_matches_brute_force(spark, size, threshold, block_bytes):
    rows = make_near_threshold_corpus()
    groups_df = group_near_duplicates(
        documents(spark, rows), size, threshold, block_bytes
    )
    assert to_multiset(groups_df, *GROUP_COLUMNS) == to_multiset(
        brute_force.jaccard_groups(rows, size, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_threshold_corpus()
    shingle_sets = {
        doc_id: frozenset(brute_force.shingles(text, 5)) for doc_id, text in rows
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    expected = [
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if a & b and 5 * len(a & b) >= 4 * len(a | b)
    ]
    members_df, edges_df = find_similar_pairs(documents(spark, rows + rows[:20]))
    assert to_multiset(members_df) == to_multiset(
        (doc_id, canonical_ids[shingles])
        for doc_id, shingles in shingle_sets.items()
        if shingles
    )
    assert to_multiset(edges_df) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 20), ("a", 17), ("b", 100), ("b", 84)]
    texts = [" ".join(f"{prefix}{i}" for i in range(size)) for prefix, size in sizes]
    groups_df = group_near_duplicates(documents(spark, enumerate(texts)), 1, 0.85)
    assert to_multiset(groups_df, *GROUP_COLUMNS) == to_multiset(
        [(0, 20, 0), (1, 17, 0), (2, 100, 2), (3, 84, 3)]
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_words = prose(0, 200)
    pair_counts = []
    original_links = jaccard._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    rows = [
        (doc_id, apply_random_edits(base_words, doc_id % 7, doc_id))
        for doc_id in range(600)
    ]
    groups_df = group_near_duplicates(documents(spark, rows))
    assert to_multiset(groups_df, *GROUP_COLUMNS) == to_multiset(
        brute_force.jaccard_groups(rows, 5, 0.8)
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (None, "c"),
        (6, None),
        (6, None),
        (7, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "component_id")
    assert to_multiset(group_near_duplicates(docs_df)) == to_multiset(
        [(None, 1, 5, 3), (5, 1, 5, 3), (5, 1, 5, 3), (5, 1, 5, 1), (None, 1, None, 1)]
        + [(6, 0, 6, 2), (6, 0, 6, 2), (7, 0, 7, 1)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and conflicting_columns_preserved(
        deduped_df.collect()
    )
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        [(5, "a"), (5, "b"), (None, "c"), (6, None), (7, "")]
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
