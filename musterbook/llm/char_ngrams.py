"""Hashed character n-gram features, stored as sparse rows.

Text is lowercased, and each run of non-letter characters is collapsed to a single space.
"""

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    combine_chunks,
)

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Limit slices so a text index and a feature id pack into 32 bits and the arrays fit in CPU cache.
_MAX_SLICE_TEXTS = 1 << 32 - FEATURE_BITS
_MAX_SLICE_BYTES = 1 << 17


class SparseRows(NamedTuple):
    """The distinct `features` of each text and their `values`, in CSR format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def count_ngrams(texts: pa.Array | pa.ChunkedArray) -> Iterator[SparseRows]:
    """Yield n-gram counts for consecutive slices of `texts`. Texts with no letters have none."""
    texts = combine_chunks(texts).fill_null("")
    starts = get_bytes_and_offsets(texts)[1][:-1]
    slice_offsets = run_offsets(
        starts // _MAX_SLICE_BYTES, np.arange(len(texts)) // _MAX_SLICE_TEXTS
    )
    for start, end in zip(slice_offsets, slice_offsets[1:]):
        codes, text_ids = _extract_code_points(texts[start:end])
        keys = []
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + codes[shift:]
            ) * _HASH_MULTIPLIER
            ngram_text_ids = text_ids[: len(hashes)]
            is_valid = ngram_text_ids == text_ids[shift:] if shift else codes != _SPACE
            keys.append(
                (ngram_text_ids << FEATURE_BITS | hashes >> 32 - FEATURE_BITS)[is_valid]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = lengths_to_offsets(
            np.bincount(keys >> FEATURE_BITS, minlength=end - start)
        )
        yield SparseRows((keys & NUM_FEATURES - 1).astype(np.intp), counts, offsets)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Weight sublinear term frequencies by `idf` and L2-normalize each row."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.features]
    norms = np.sqrt(row_sums(values * values, counts.offsets))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the normalized, space-padded texts and the text index of each."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    content = get_bytes_and_offsets(padded)[0].tobytes().decode()
    codes = _build_letter_table().take(
        np.frombuffer(content.encode("utf-32-le"), "<u4")
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(padded).to_numpy()
    )
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = (
        (codes[1:] != _SPACE) | (codes[:-1] != _SPACE) | (text_ids[1:] != text_ids[:-1])
    )
    return codes[keep_mask], text_ids[keep_mask]


@cache
def _build_letter_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, _SPACE)
