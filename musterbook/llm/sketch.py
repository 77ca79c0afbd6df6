"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

A fixed-size sketch saturates as the corpus grows, and one that grows cannot be broadcast. This
sketch is hash-partitioned into shards, and the shard count scales with the input. Each document
block pre-aggregates its items and sends each shard a sparse partial sketch. The shard merges them
and responds to each block with one byte per item. Even a hot key that makes up a third of the
corpus reaches its shard only once per block or relay.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from musterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    run_offsets,
)
from musterbook.llm.blocks import Blocks, ShardRequestHandler, hash_to_bucket

SKETCH_DEPTH = 3
# At depth 3, about 1% of the items that occur once are falsely estimated to be duplicates.
COUNTERS_PER_ITEM = 4

# float32 counters are exact up to this limit; beyond it they saturate instead of overflowing.
_COUNTER_LIMIT = 1 << 24
_PARTIAL_SKETCH_SCHEMA = "block long, shard long, keys binary, counts binary"
_BANDS_SCHEMA = "block long, shard long, bands binary"


def with_frequencies(
    blocks: Blocks,
    extract_items: Callable[[pa.Table], np.ndarray],
    process_block: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Estimate corpus-wide item frequencies, then apply `process_block` to each block.

    `extract_items` returns a block's items as 64-bit hashes. `process_block` receives the block
    and one frequency band per distinct item, in ascending item order. The band is
    ceil(log2(estimated count)) and is the same in every block. Band 0 guarantees that the item
    occurs only once in the corpus.
    """
    # The upper 32 bits of a hash select the shard, so only relays need them.
    fan_out = blocks.fan_out
    key_type = np.uint64 if blocks.has_relays else np.uint32

    def sketch_block(block: pa.Table) -> pa.Table:
        items, counts = np.unique(extract_items(block), return_counts=True)
        return _build_sparse_sketch(
            block["block"][0].as_py(), fan_out, items, counts, key_type
        )

    parts = blocks.rows.groupBy("block").applyInArrow(
        sketch_block, _PARTIAL_SKETCH_SCHEMA
    )
    responses = blocks.answers(
        parts,
        ShardRequestHandler(
            _merge_and_estimate_bands,
            _combine_relay_requests,
            _route_relay_responses,
            _BANDS_SCHEMA,
        ),
    )
    return blocks.beside(
        responses,
        lambda block, rows: process_block(block, _extract_bands(rows)),
        schema,
    )


def estimate_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch from `keys` and `counts` and return each key's estimated count."""
    width = COUNTERS_PER_ITEM * len(keys)
    hashes = keys.astype(np.uint64)
    counts = counts.astype(np.float32)
    estimates = np.full(len(keys), _COUNTER_LIMIT, np.float32)
    for _ in range(SKETCH_DEPTH):
        hashes += GOLDEN_RATIO_64
        buckets = hash_to_bucket(mix64(hashes), width)
        counters = np.zeros(width, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _build_sparse_sketch(
    sender_id: int, fan_out: int, items: np.ndarray, counts: np.ndarray, key_type: type
) -> pa.Table:
    """Partition `items` (sorted ascending) and their `counts` into at most `fan_out` rows."""
    shard_ids = hash_to_bucket(items, fan_out)
    offsets = run_offsets(shard_ids)
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, sender_id),
            "shard": shard_ids[offsets[:-1]],
            "keys": to_binary_array(items.astype(key_type), offsets),
            "counts": to_binary_array(
                np.minimum(counts, 255).astype(np.uint8), offsets
            ),
        }
    )


def _merge_and_estimate_bands(parts: pa.Table) -> pa.Table:
    keys = get_bytes_and_offsets(parts["keys"])[0].view(np.uint32)
    estimates = estimate_counts(keys, get_bytes_and_offsets(parts["counts"])[0])
    return _build_responses(parts, np.frexp(estimates - 1)[1].astype(np.uint8))


def _combine_relay_requests(parts: pa.Table, relay: int, shards: int) -> pa.Table:
    items, item_idx = _get_distinct_items(parts)
    counts = np.bincount(item_idx, get_bytes_and_offsets(parts["counts"])[0])
    return _build_sparse_sketch(relay, shards, items, counts, np.uint32)


def _route_relay_responses(parts: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        parts, _extract_bands(answers)[_get_distinct_items(parts)[1]]
    )


def _get_distinct_items(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a relay's sorted distinct items and the inverse index of each key in `parts`."""
    return np.unique(
        get_bytes_and_offsets(parts["keys"])[0].view(np.uint64), return_inverse=True
    )


def _build_responses(parts: pa.Table, bands: np.ndarray) -> pa.Table:
    offsets = get_bytes_and_offsets(parts["counts"])[1]
    return parts.select(["block", "shard"]).append_column(
        "bands", to_binary_array(bands, offsets)
    )


def _extract_bands(answers: pa.Table) -> np.ndarray:
    return get_bytes_and_offsets(answers.sort_by("shard")["bands"])[0]
