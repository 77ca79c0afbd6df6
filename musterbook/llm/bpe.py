"""Byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is a row of tokens, with a parallel row holding the merge rank of each adjacent pair.
Each step merges the lowest-ranked pair and recomputes the ranks on either side of it. Words with
the same token count are processed together in a vectorized batch.
"""

import heapq

import numpy as np
import pandas as pd

from musterbook.llm.arrays import lengths_to_offsets, concat_ranges

# Scanning is quadratic in word length, so longer words use a heap to apply the same merges.
SHORT_WORD_BYTES = 256


class MergeRules:
    """BPE merge rules in rank order, each mapping a pair of token ids to a merged token id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        pairs = pd.Index(left.astype(np.int64) << 32 | right)
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = merged[keep_mask].astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's `symbols` until no rule applies, and return token ids and offsets."""
        ids = symbols.astype(np.int32)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        counts = lengths.copy()
        for words, tokens in self._merge_short(ids, starts, lengths):
            counts[words] = tokens.shape[1]
            ids[starts[words, None] + np.arange(tokens.shape[1])] = tokens
        long_words = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        if len(long_words):
            pair_ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for word, start in zip(long_words, starts[long_words]):
                tokens = self._merge_long(
                    ids[start : start + lengths[word]].tolist(), pair_ranks
                )
                counts[word] = len(tokens)
                ids[start : start + len(tokens)] = tokens
        return ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no rule."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield the indices and tokens of fully merged words.

        A word is added to the batch once the batch width has shrunk to the word's length.
        """
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=1)
        words = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_words, None] + np.arange(width)]
            words = np.append(words, new_words)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            active = ranks[np.arange(len(words)), merge_pos] < len(self._merged)
            yield words[~active], tokens[~active]
            words = words[active]
            tokens, ranks = self._delete(
                tokens[active], ranks[active], merge_pos[active]
            )
        yield words, tokens

    def _delete(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_pos` in each word and recompute the adjacent ranks."""
        num_words, width = ranks.shape
        rows = np.arange(num_words)
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        tokens = np.delete(tokens, rows * (width + 1) + merge_pos + 1).reshape(
            num_words, width
        )
        ranks = np.delete(ranks, rows * width + merge_pos).reshape(num_words, width - 1)
        for adjacent_pos in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero(
                (adjacent_pos >= 0) & (adjacent_pos < width - 1)
            )
            pos = adjacent_pos[valid_rows]
            ranks[valid_rows, pos] = self._ranks(
                tokens[valid_rows, pos], tokens[valid_rows, pos + 1]
            )
        return tokens, ranks

    def _merge_long(self, tokens: list[int], pair_ranks: dict[int, int]) -> list[int]:
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == end:
                return None
            return pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for adjacent_pos in (prev_pos[pos], pos):
                if (rank := get_rank(adjacent_pos)) is not None:
                    heapq.heappush(heap, (rank, adjacent_pos))
        return [token for token in tokens if token >= 0]
