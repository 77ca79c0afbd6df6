"""Substring deduplication with a count-min sketch as a prefilter.

1. Count every sliding window of words in a sketch, which can overestimate but never underestimate.
2. Group only the candidate duplicates exactly, by a 128-bit fingerprint. Within a group, every
   occurrence after the first is a duplicate.
3. Route the duplicates back to their documents and remove the words they cover.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    to_string_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
)
from musterbook.llm.blocks import Blocks, ShardRequestHandler, hash_to_bucket
from musterbook.llm.runtime import BATCH_BYTES, named, prepare_workers
from musterbook.llm.sketch import with_frequencies
from musterbook.llm.words import Words, hash_windows, window_starts

WINDOW_WORDS = 20

# Windows are shuffled as packed arrays, with one row per block and shard.
_CANDIDATES_SCHEMA = "block long, shard long, fingerprints binary, ids binary, starts binary, settled binary"
_DUPLICATES_SCHEMA = "block long, starts binary, settled binary"
_DEDUPLICATED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


class _Occurrences(NamedTuple):
    """Parallel arrays of window fingerprints (high and low 64 bits) and their document ids."""

    high: np.ndarray
    low: np.ndarray
    ids: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove from `text` every word covered by a window that duplicates an earlier one.

    Words are split on ASCII whitespace and compared without normalization. A window is
    `window_words` consecutive words; "earlier" means a smaller `doc_id` or an earlier position in
    the same text. Duplicates are detected on the original input. Each span is removed along with
    its trailing whitespace, and the rest of the text is unchanged.

    Returns all rows and columns, with the deduplicated `text`, `n_words` (before removal),
    `n_removed` and `removed` (spans as zero-based word indices, `end` exclusive). These replace
    existing columns with the same names. Null text stays null and has no words. Ties on `doc_id`
    are broken by text, so one of several identical rows keeps its words. Null ids sort last.
    A task holds about `block_bytes` of text, or one longer document, at a time.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    prepare_workers(docs.sparkSession)
    result_schema = StructType.fromDDL(_DEDUPLICATED_SCHEMA)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in result_schema.names
    ]
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct(*map(named, passthrough_cols)).alias("carried"),
    )
    blocks = Blocks.of(input_df, block_bytes)
    candidates = with_frequencies(
        blocks,
        partial(_windows, size=window_words),
        partial(_find_candidate_windows, size=window_words, fan_out=blocks.fan_out),
        _CANDIDATES_SCHEMA,
    )
    deduplicated = blocks.beside(
        blocks.answers(
            candidates,
            ShardRequestHandler(
                _find_later_occurrences,
                _combine_relay_requests,
                _route_relay_responses,
                _DUPLICATES_SCHEMA,
            ),
        ),
        lambda block, repeats: _remove_duplicate_spans(block, repeats, window_words),
        result_schema.toDDL()
        + ", "
        + input_df.select("carried").schema.toNullable().toDDL(),
    )
    added_cols = [name for name in result_schema.names if name != "text"]
    retained_cols = [name for name in docs.columns if name.lower() not in added_cols]
    return deduplicated.select(
        *(
            (
                deduplicated["carried"][name].alias(name)
                if name in passthrough_cols
                else "text"
            )
            for name in retained_cols
        ),
        *added_cols
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by `doc_id` and `text` so first occurrences do not depend on shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _windows(block: pa.Table, size: int) -> np.ndarray:
    words = Words(block["text"])
    return hash_windows(words.hashes(), size)[window_starts(words.counts, size)]


def _find_candidate_windows(
    block: pa.Table, bands: np.ndarray, size: int, fan_out: int
) -> pa.Table:
    """Return the windows that the sketch could not prove unique, sharded by fingerprint.

    Duplicates within the block are resolved locally and stored in the `settled` column of a final
    row, so each block sends a given window to the exact grouping at most once.
    """
    block = _sort_block(block)
    words = Words(block["text"])
    block_id = block["block"][0].as_py()
    starts = window_starts(words.counts, size).astype(np.int32)
    high, low = (hash_windows(words.hashes(seed), size) for seed in (0, 1))
    starts = starts[bands[np.unique(high[starts], return_inverse=True)[1]] > 0]
    starts = starts[np.lexsort((low[starts], high[starts]))]
    is_first = run_start_mask(high[starts], low[starts])
    starts, local_duplicates = starts[is_first], starts[~is_first]

    doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    windows = _Occurrences(
        high[starts], low[starts], np.repeat(doc_ids, words.counts)[starts]
    )
    return _pack_candidates(
        block_id, fan_out, windows, starts, local_duplicates.tobytes()
    )


def _pack_candidates(
    sender_id: int,
    fan_out: int,
    windows: _Occurrences,
    starts: np.ndarray,
    local_duplicates: bytes,
) -> pa.Table:
    """Serialize `windows`, which must be sorted by fingerprint, into candidate rows."""
    shard_ids = hash_to_bucket(windows.high, fan_out)
    offsets = np.append(run_offsets(shard_ids), len(shard_ids))
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, sender_id),
            "shard": np.append(shard_ids[offsets[:-2]], sender_id % fan_out),
            "fingerprints": to_binary_array(
                np.ravel([windows.high, windows.low], "F"), 2 * offsets
            ),
            "ids": to_binary_array(windows.ids, offsets),
            "starts": to_binary_array(starts, offsets),
            "settled": [b""] * (len(offsets) - 2) + [local_duplicates],
        }
    )


def _find_first_occurrences(suspects: pa.Table) -> tuple[np.ndarray, _Occurrences]:
    """Return the index among all windows and the value of each fingerprint's first occurrence."""
    high, low = (
        get_bytes_and_offsets(suspects["fingerprints"])[0]
        .view(np.uint64)
        .reshape(-1, 2)
        .T
    )
    doc_ids, offsets = get_bytes_and_offsets(suspects["ids"])
    doc_ids = doc_ids.view(np.int64)
    block_ids = np.repeat(
        suspects["block"].to_numpy(), np.diff(offsets) // doc_ids.itemsize
    )
    order = np.lexsort((block_ids, doc_ids, low, high))
    first_idx = order[run_start_mask(high[order], low[order])]
    return first_idx, _Occurrences(high[first_idx], low[first_idx], doc_ids[first_idx])


def _mark_duplicates_except(suspects: pa.Table, first_idx: np.ndarray) -> pa.Table:
    """Return the duplicates in each candidate row: all windows except those at `first_idx`."""
    starts, offsets = get_bytes_and_offsets(suspects["starts"])
    starts = starts.view(np.int32)
    offsets = offsets // 4
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[first_idx] = False
    duplicate_starts = to_binary_array(
        starts[is_duplicate], lengths_to_offsets(row_sums(is_duplicate, offsets))
    )
    return pa.table(
        {
            "block": suspects["block"],
            "starts": duplicate_starts,
            "settled": suspects["settled"],
        }
    )


def _find_later_occurrences(suspects: pa.Table) -> pa.Table:
    return _mark_duplicates_except(suspects, _find_first_occurrences(suspects)[0])


def _combine_relay_requests(suspects: pa.Table, relay: int, shards: int) -> pa.Table:
    """Forward only the relay's first occurrences, storing their ranks in `starts`."""
    first_idx, windows = _find_first_occurrences(suspects)
    return _pack_candidates(
        relay, shards, windows, np.arange(len(first_idx), dtype=np.int32), b""
    )


def _route_relay_responses(suspects: pa.Table, repeats: pa.Table) -> pa.Table:
    duplicate_ranks = get_bytes_and_offsets(repeats["starts"])[0].view(np.int32)
    return _mark_duplicates_except(
        suspects, np.delete(_find_first_occurrences(suspects)[0], duplicate_ranks)
    )


def _remove_duplicate_spans(block: pa.Table, repeats: pa.Table, size: int) -> pa.Table:
    block = _sort_block(block)
    words = Words(block["text"])
    starts = np.append(
        get_bytes_and_offsets(repeats["starts"])[0],
        get_bytes_and_offsets(repeats["settled"])[0],
    )
    doc_idx, span_starts, span_ends = _merge_windows(
        np.sort(starts.view(np.int32)).astype(np.int64), words, size
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))

    byte_starts = words.starts[span_starts]
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_lengths = np.minimum(next_word_starts, words.bounds[doc_idx + 1]) - byte_starts
    texts = to_string_array(
        np.delete(words.data, concat_ranges(byte_starts, byte_lengths)),
        words.bounds - lengths_to_offsets(row_sums(byte_lengths, span_offsets)),
    )
    spans = to_struct_array(
        start=span_starts - words.offsets[doc_idx],
        end=span_ends - words.offsets[doc_idx],
    )
    return pa.table(
        {
            "text": pc.if_else(block["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": row_sums(span_ends - span_starts, span_offsets),
            "removed": to_list_array(spans, span_offsets),
            "carried": block["carried"],
        }
    )


def _merge_windows(
    starts: np.ndarray, words: Words, size: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows per document into (doc index, start, end) spans."""
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    is_span_start = run_start_mask(doc_idx)
    is_span_start[1:] |= np.diff(starts) > size
    return (
        doc_idx[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + size,
    )
