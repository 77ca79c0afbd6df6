"""Test that packed sequences contain every token exactly once with little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from musterbook.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import to_multiset

CAPACITY, END, PAD = 64, 1, 50_256


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@given(st.data(), st.integers(1, 70))
def test_segment_tree_best_fit_matches_brute_force(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity)))
    loads = Counter()
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert sorted(loads.values()) == brute_force.best_fit_loads(lengths, capacity)


def test_rejects_chunk_longer_than_sequence():
    with pytest.raises(ValueError, match="does not suit"):
        pack_best_fit([9], 8)


def test_documents_round_trip_through_packed_sequences(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(n, n % 41) for n in range(600)),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, enumerate(texts)), path, END, CAPACITY
    )
    packed_df = pack_chunks(chunks_df, CAPACITY, shard_pieces=600)
    sequences_df = assemble_sequences(packed_df, PAD, CAPACITY)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}

    tokens_by_doc = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and chunk.start % CAPACITY == 0
        )
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    reference = Tokenizer.from_file(path)
    assert tokens_by_doc == {
        n: [*reference.encode(text or "").ids, END] for n, text in enumerate(texts)
    }

    pad_lengths = [CAPACITY - sum(row.lengths) for row in sequences.values()]
    for row, pad_length in zip(sequences.values(), pad_lengths):
        assert (
            np.frombuffer(row.ids, "<u4")[CAPACITY - pad_length :].tolist()
            == [PAD] * pad_length
        )
    assert sum(pad_lengths) < 0.01 * CAPACITY * len(sequences)

    repacked_df = pack_chunks(chunks_df.repartition(5), CAPACITY, shard_pieces=600)
    assert to_multiset(repacked_df.drop("ids")) == to_multiset(packed_df.drop("ids"))


def test_handles_nulls_duplicates_and_conflicting_columns(spark, path):
    docs_df = documents(spark, [(None, "a"), (3, "a b"), (3, "a b"), (4, None)])
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(docs_df, "start", "length"), path, END
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "offset", "sequence_id")
    )
    assert to_multiset(
        packed_df, "doc_id", "doc_tokens", "sequence_id", "offset"
    ) == to_multiset([(3, 3, 0, 0), (3, 3, 0, 3), (None, 2, 0, 6), (4, 1, 0, 8)])
    assert conflicting_columns_preserved(packed_df.collect())


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_chunks_do_not_skew_shards(spark, path, doc_id):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(doc_id, "a b c")] * 4000), path, END, CAPACITY
    )
    positions = to_multiset(
        pack_chunks(chunks_df, CAPACITY, shard_pieces=400), "sequence_id", "offset"
    )
    assert len(positions) == 4000
    shard_sizes = Counter(sequence_id >> 32 for sequence_id, _ in positions)
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 500


def test_packing_tasks_do_not_read_token_ids(spark, path):
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, [(1, "a b")]), path, END)
    )
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(scans) == 3 and sum("ids:binary" in scan for scan in scans) == 1


def test_empty_table(spark, path):
    packed_df = pack_chunks(tokenize_and_chunk(documents(spark, []), path, END))
    assert assemble_sequences(packed_df, PAD).collect() == []
