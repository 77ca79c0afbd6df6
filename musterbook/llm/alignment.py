"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of an LCS with `right`. Items must be 64-bit integers."""
    common_items = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common_items]
    left, right = [left[i] for i in indices], [
        item for item in right if item in common_items
    ]
    if left == right or len(left) == 1:
        return indices
    mid = len(left) // 2
    prefix_lengths = _lcs_lengths(left[:mid], right)
    suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    return [indices[i] for i in lcs_indices(left[:mid], right[:split])] + [
        indices[mid + i] for i in lcs_indices(left[mid:], right[split:])
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right_items = np.array(right, np.int64)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_items == item))
        )
    return lengths
