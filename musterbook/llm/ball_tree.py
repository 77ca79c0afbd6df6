"""Maximum inner-product search in a ball tree by branch and bound (Ram and Gray, 2012)."""

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import top_k_indices_per_group

LEAF_SIZE = 128
NO_SCORE = np.iinfo(np.int64).min + 1

# Below this magnitude, float64 adds and multiplies integers exactly, and much faster than int64.
_FLOAT64_EXACT_LIMIT = 2.0**52
# Pads each radius by far more than floating-point rounding error can reduce an upper bound.
_MARGIN = 1e-9


class _Ball(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer `vectors` identified by `ids`. Requires at least one vector."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_vectors = leaf_size
        self._points = vectors.astype(np.float64)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._ball(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of the top `k` matches for each query.

        Matches must score at least the query's entry in `min_scores`. Ties are broken by the
        smaller id, and vectors with the same id as the query are excluded.
        """
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        kth_scores = min_scores.copy()
        hits = [np.zeros((3, 0), np.int64)]
        num_buffered = 0
        for active_idx, rows in self.promising_leaves(queries, kth_scores):
            scores = self._scores(queries[active_idx], rows)
            scores[query_ids[active_idx, None] == self._ids[rows]] = NO_SCORE - 1
            top_scores[active_idx] = np.partition(
                np.hstack([top_scores[active_idx], scores]), -k
            )[:, -k:]
            kth_scores[active_idx] = top_scores[active_idx, 0]
            query_idx, vector_idx = np.nonzero(scores >= kth_scores[active_idx, None])
            hits.append(
                np.stack(
                    [
                        active_idx[query_idx],
                        self._ids[rows[vector_idx]],
                        scores[query_idx, vector_idx],
                    ]
                )
            )
            num_buffered += len(query_idx)
            if num_buffered > 8 * top_scores.size:
                hits = [_select_top_hits(hits, kth_scores, k)]
                num_buffered = 0
        query_idx, ids, scores = _select_top_hits(hits, kth_scores, k)
        return query_ids[query_idx], ids, scores

    def promising_leaves(
        self, queries: np.ndarray, kth_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active query indices and row indices of each unpruned leaf, best bound first.

        Scores within a ball are bounded above by `dot(query, centre) + |query| * radius`. The
        caller increases `kth_scores` in place as it finds matches, which prunes queued nodes.
        """
        queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(queries, axis=1)
        tie_breaker = count()
        root_bounds = np.full(len(queries), np.inf)
        heap = [
            (0.0, next(tie_breaker), self._root, np.arange(len(queries)), root_bounds)
        ]
        while heap:
            *_, node, active_idx, bounds = heapq.heappop(heap)
            active_idx = active_idx[bounds >= kth_scores[active_idx]]
            if not len(active_idx):
                continue
            if not node.halves:
                yield active_idx, node.rows
            for child in node.halves:
                bounds = (
                    queries[active_idx] @ child.centre
                    + query_norms[active_idx] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tie_breaker), child, active_idx, bounds)
                )

    def _ball(self, rows: np.ndarray) -> _Ball:
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > self._leaf_vectors:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[np.argsort(points @ (right_pivot - left_pivot))]
            children = tuple(map(self._ball, np.array_split(sorted_rows, 2)))
        return _Ball(rows, centre, distances.max() + _MARGIN * self._longest, children)

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        query_points = queries.astype(np.float64)
        if np.linalg.norm(query_points) * self._longest < _FLOAT64_EXACT_LIMIT:
            return (query_points @ self._points[rows].T).astype(np.int64)
        return queries @ self._vectors[rows].T


def _select_top_hits(
    hits: list[np.ndarray], kth_scores: np.ndarray, k: int
) -> np.ndarray:
    candidates = np.hstack(hits)
    candidates = candidates[:, candidates[2] >= kth_scores[candidates[0]]]
    query_idx, ids, scores = candidates
    return candidates[:, top_k_indices_per_group(query_idx, (-scores, ids), k)]
