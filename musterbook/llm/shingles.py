"""Build each document's set of shingles (word n-grams), sorted in a corpus-wide global order.

N-grams are ordered from rare to common. The sort key holds the frequency band in its high bits
and 58 bits of the n-gram's hash in its low bits. Each band is one fragment of the global order,
and a segment is the part of a set that falls in one fragment.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    distinct_pairs,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from musterbook.llm.blocks import Blocks
from musterbook.llm.runtime import document_key
from musterbook.llm.sketch import with_frequencies
from musterbook.llm.words import Words, hash_windows, window_starts

_HASH_BITS = 58
_SHINGLE_SET_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, size long, node binary, commonness float,"
    " segments array<array<long>>"
)


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with its ordered shingle set.

    Columns: `key`, `size` (set cardinality), `node` (128-bit digest of the set), `commonness` (mean
    frequency band) and `segments`. N-grams that occur only once cannot be shared and are excluded
    from segments. A set with too few remaining n-grams to reach `threshold` has no segments.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "key", document_key()
    )
    return with_frequencies(
        Blocks.of(keyed_docs, block_bytes),
        lambda block: _hash_shingles(block, shingle_words)[0],
        partial(_build_ordered_sets, size=shingle_words, threshold=threshold),
        _SHINGLE_SET_SCHEMA,
    )


def get_fragment_index(segment: Column) -> Column:
    """Return the index of the fragment that contains `segment`."""
    return F.shiftright(segment[0], _HASH_BITS)


def _hash_shingles(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and row index. Short texts are padded to exactly one shingle."""
    words = Words(pc.ascii_lower(block["text"]))
    counts = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
    padded = np.zeros(counts.sum(), np.uint64)
    padded[concat_ranges(lengths_to_offsets(counts)[:-1], words.counts)] = (
        words.hashes()
    )
    hashes = hash_windows(padded, size)[window_starts(counts, size)]
    return hashes, lengths_to_row_indices(np.maximum(counts - size + 1, 0))


def _build_ordered_sets(
    block: pa.Table, bands: np.ndarray, size: int, threshold: Fraction
) -> pa.Table:
    hashes, row_idx = _hash_shingles(block, size)
    hashes, hash_idx = np.unique(hashes, return_inverse=True)
    frequency_order = np.argsort(bands, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    row_idx, ranks = distinct_pairs(row_idx, ranks[hash_idx])
    hash_idx = frequency_order[ranks]
    hashes, bands = hashes[hash_idx], bands[hash_idx].astype(np.int64)

    row_bounds = np.arange(len(block) + 1)
    offsets = np.searchsorted(row_idx, row_bounds)
    sizes = np.diff(offsets)
    max_overlap = row_sums(bands > 0, offsets)
    digests = np.column_stack(
        [row_sums(lane, offsets) for lane in (hashes, mix64(hashes * GOLDEN_RATIO_64))]
    )

    is_candidate = max_overlap * threshold.denominator >= sizes * threshold.numerator
    in_segment = is_candidate[row_idx] & (bands > 0)
    ngrams = bands[in_segment] << _HASH_BITS | (
        hashes[in_segment] >> 64 - _HASH_BITS
    ).view(np.int64)
    segment_offsets = run_offsets(row_idx[in_segment], bands[in_segment])
    segments = to_list_array(
        to_list_array(ngrams, segment_offsets),
        np.searchsorted(row_idx[in_segment][segment_offsets[:-1]], row_bounds),
    )
    return pa.table(
        {
            "key": block["key"],
            "size": sizes,
            "node": to_binary_array(digests.ravel(), 2 * row_bounds),
            "commonness": (row_sums(bands, offsets) / np.maximum(sizes, 1)).astype(
                np.float32
            ),
            "segments": segments,
        }
    )
