"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from musterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    ArrowColumn,
    to_string_array,
    build_byte_mask,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

WHITESPACE = build_byte_mask(b" \t\n\v\f\r")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """A batch of texts split into words on `separators`. A null text has no words.

    Attributes:
        data, bounds: the concatenated bytes of all texts, and each text's byte offsets.
        starts, ends: each word's start and end offset in `data`.
        offsets, counts: each text's word offsets and word count.
    """

    def __init__(self, texts: ArrowColumn, separators: np.ndarray = WHITESPACE):
        self.data, self.bounds = get_bytes_and_offsets(texts)
        self._inside = np.frombuffer(
            self.data.tobytes().translate((~separators).tobytes()), bool
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return all words as a flat string array."""
        return to_string_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        blocks, remaining_bytes, offsets = self._octets
        salt = mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64)
        return row_sums(
            mix64(mix64(blocks ^ salt) + remaining_bytes * GOLDEN_RATIO_64), offsets
        )

    @cached_property
    def _octets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words as uint64 blocks, each block's distance to its word's end, and per-word offsets."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining_bytes = np.repeat(self.ends, block_counts) - block_starts
        padded = np.append(self.data, np.zeros(8, np.uint8))
        unaligned_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        blocks = (
            unaligned_view[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return blocks, remaining_bytes.view(np.uint64), lengths_to_offsets(block_counts)


def window_starts(word_counts: np.ndarray, size: int) -> np.ndarray:
    """Return the start index of every window of `size` words that fits within a single text."""
    return concat_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - size + 1, 0)
    )


def hash_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` words by repeatedly doubling the window width."""
    hashes, width = word_hashes, 1
    while width < size:
        step = min(width, size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes
