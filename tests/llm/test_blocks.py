"""Test that relays keep the shuffle small for very large corpora without changing results."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.llm import blocks
from musterbook.llm.blocks import Blocks, ShardRequestHandler
from musterbook.llm.jaccard import group_near_duplicates
from musterbook.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import to_multiset, final_plan

SMALL_BLOCK_BYTES = 4000


@pytest.fixture
def relays(monkeypatch):
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 0)


def make_near_duplicate_docs():
    texts = [
        apply_random_edits(prose(seed % 9, 80), seed % 5, seed) for seed in range(150)
    ]
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, "go " * 50], -5))


@pytest.mark.parametrize("window", [2, 20])
def test_relayed_passage_removal_matches_brute_force(spark, relays, window):
    rows = make_near_duplicate_docs()
    result_rows = remove_repeated_passages(
        documents(spark, rows), window, SMALL_BLOCK_BYTES
    ).collect()
    words_by_id = {row.doc_id: brute_force.words(row.text) for row in result_rows}
    assert words_by_id == brute_force.remove_repeated_spans(rows, window)


def test_relayed_grouping_matches_brute_force(spark, relays):
    rows = make_near_duplicate_docs()
    groups_df = group_near_duplicates(
        documents(spark, rows), block_bytes=SMALL_BLOCK_BYTES
    )
    assert to_multiset(groups_df.drop("component_size")) == to_multiset(
        brute_force.jaccard_groups(rows, 5, 0.8)
    )


def test_relays_preserve_tie_breaking_for_null_and_duplicate_ids(spark, monkeypatch):
    docs_df = documents(
        spark,
        [
            (None if doc_id % 3 else doc_id % 4, text)
            for doc_id, text in make_near_duplicate_docs()
        ],
    )
    direct_df = remove_repeated_passages(docs_df, block_bytes=SMALL_BLOCK_BYTES)
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 0)
    relayed_df = remove_repeated_passages(docs_df, block_bytes=SMALL_BLOCK_BYTES)
    assert to_multiset(relayed_df, "doc_id", "text") == to_multiset(
        direct_df, "doc_id", "text"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_relays_handle_input_with_no_requests(spark, relays, rows):
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


def test_relays_do_not_add_file_scans(spark, relays, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert final_plan(remove_repeated_passages(docs_df)).count("FileScan") == 1


def test_hot_shard_receives_requests_only_from_relays(spark, relays):
    """Every block sends a request to shard 0, which responds with its input row count."""
    handler = ShardRequestHandler(
        lambda rows: pa.table({"block": rows["block"], "got": [len(rows)] * len(rows)}),
        lambda rows, relay, shards: pa.table({"block": [relay], "shard": [0]}),
        lambda rows, responses: pa.table(
            {"block": rows["block"], "got": pa.repeat(responses["got"][0], len(rows))}
        ),
        "block long, got long",
    )
    requests_df = (
        spark.range(1200).toDF("block").withColumn("shard", F.lit(0).cast("long"))
    )
    responses_df = Blocks(requests_df, 1200).answers(requests_df, handler)
    assert to_multiset(responses_df) == to_multiset(
        (block, 60) for block in range(1200)
    )
