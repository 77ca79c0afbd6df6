"""Partition vectors into cells around k-means centroids fitted on a sample."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    concat_ranges,
    combine_chunks,
)
from musterbook.llm.runtime import get_partition_count, sample_by_hash

MAX_CELLS = 512
# Sample size for each embedding dimension: target vectors per cell, capped by total components.
SAMPLE_PER_CELL = 256
MAX_SAMPLE_COMPONENTS = 1 << 21
KMEANS_ITERATIONS = 10

_VECTOR_BATCH_SIZE = 2048

Centroids = Mapping[int, np.ndarray]


def fit_centroids(points: DataFrame, nodes_per_cell: int) -> Centroids:
    """Fit centroids for each `dimension` in `points` that has more than `nodes_per_cell` nodes."""
    counts = points.groupBy("dimension").count()
    centroids_by_dim = {}
    for dim, count in counts.filter(F.col("count") > nodes_per_cell).collect():
        num_cells = min(get_partition_count(count, nodes_per_cell), MAX_CELLS)
        sample_size = min(num_cells * SAMPLE_PER_CELL, MAX_SAMPLE_COMPONENTS // dim)
        sampled_points = sample_by_hash(
            points.filter(F.col("dimension") == dim), sample_size / count, "node"
        )
        if (
            sample := sampled_points.select("node", "embedding")
            .toArrow()
            .sort_by("node")
        ):
            centroids_by_dim[dim] = _fit_kmeans(
                to_matrix(sample["embedding"]).astype(np.float64), num_cells
            )
    return centroids_by_dim


def nearest_cells(column: str, centroids_by_dim: Centroids, k: int) -> Column:
    """Return the ids of each vector's `k` nearest cells, nearest first.

    Vectors whose dimension has no centroids are assigned only to cell 0.
    """

    @F.arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        dims = combine_chunks(vectors).value_lengths().to_numpy()
        lengths = np.ones(len(vectors), int)
        for dim, centroids in centroids_by_dim.items():
            lengths[dims == dim] = min(k, len(centroids))
        offsets = lengths_to_offsets(lengths)
        cell_ids = np.zeros(offsets[-1], np.int32)
        for dim, centroids in centroids_by_dim.items():
            rows = np.flatnonzero(dims == dim)
            nearest = _find_nearest_centroids(
                to_matrix(vectors.take(rows)).reshape(-1, dim), centroids, k
            )
            cell_ids[concat_ranges(offsets[rows], lengths[rows])] = nearest.ravel()
        return to_list_array(cell_ids, offsets)

    return find_nearest(column)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(
        vectors, get_partition_count(len(vectors), _VECTOR_BATCH_SIZE)
    )
    return np.vstack(
        [
            np.argsort(half_sq_norms - batch @ centroids.T)[:, :k].copy()
            for batch in batches
        ]
    )


def _fit_kmeans(sample: np.ndarray, num_cells: int) -> np.ndarray:
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:num_cells]]
    for _ in range(KMEANS_ITERATIONS):
        cell_ids = _find_nearest_centroids(sample, centroids, 1).ravel()
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell_ids, sample)
        sizes = np.bincount(cell_ids, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
