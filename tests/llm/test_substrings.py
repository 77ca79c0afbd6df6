"""Test that substring deduplication is exact regardless of the sketch's estimates."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm.sketch import estimate_counts
from musterbook.llm.substrings import remove_repeated_passages
from musterbook.llm.words import Words
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
)
from tests.support import to_multiset, final_plan


@given(st.lists(st.none() | st.text("ab\x00é日 \n\x0b\x1f\xa0", max_size=30)))
def test_words_and_hashes_are_consistent_with_regex_tokenization(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [brute_force.words(text) for text in texts]
    tokens = words.spellings().to_pylist()
    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_sketch_never_underestimates_and_identifies_most_singletons():
    keys = np.random.default_rng(0).integers(0, 200_000, 50_000, dtype=np.uint32)
    true_counts = np.bincount(keys)[keys]
    estimates = estimate_counts(keys, np.ones(len(keys), np.uint8))
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] == 1).mean() > 0.97


@pytest.mark.parametrize(
    "window, block_bytes", [(20, 1 << 22), (20, 9000), (3, 9000), (1, 50_000)]
)
def test_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(1)
    passage = prose("passage", 70)
    texts = [" ".join(passage)] * 40 + [
        "go " * 50,
        " ".join(passage).upper(),
        *EDGE_CASE_TEXTS,
    ]
    for seed in range(80):
        start = rng.randrange(50)
        quote = passage[start : start + rng.choice([19, 20, 21, 45])]
        texts.append(
            rng.choice(" \n").join([*prose(seed, seed), *quote, *prose(-seed, 9)])
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    expected = brute_force.remove_repeated_spans(rows, window)

    result_rows = remove_repeated_passages(
        documents(spark, rows), window, block_bytes
    ).collect()
    assert {row.doc_id: brute_force.words(row.text) for row in result_rows} == expected
    for row in result_rows:
        assert row.n_words - row.n_removed == len(expected[row.doc_id])
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or row.text == dict(rows)[row.doc_id]


def test_removal_preserves_surrounding_whitespace(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\na  b\tc y\n z a b c")])
    row = remove_repeated_passages(docs_df, 3).filter("doc_id = 2").first()
    assert (row.text, row.removed) == (" x\n\ny\n z ", [(1, 4), (6, 9)])


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (7, "c d"), (None, None), (8, None)]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words", "removed")
    result_df = remove_repeated_passages(docs_df, 2)
    assert to_multiset(result_df, "doc_id", "text", "n_words") == to_multiset(
        [
            (None, "", 2),
            (7, "a b", 2),
            (7, "", 2),
            (7, "c d", 2),
            (None, None, 0),
            (8, None, 0),
        ]
    )
    assert conflicting_columns_preserved(result_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


def test_all_passes_reuse_one_text_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert final_plan(remove_repeated_passages(docs_df)).count("FileScan") == 1
