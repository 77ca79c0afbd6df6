"""Approximate nearest neighbours using greedy search over NN-descent graphs.

Vectors are partitioned into cells by k-means centroid, and large cells are split into shards. Each
shard has its own graph. A query is routed to the shards of its nearest cells and traverses their
graphs locally, so vectors are shuffled once per search rather than once per hop.

The required number of cells and beam width depend on the data. To tune them, a small sample of
probe queries is also answered by brute force, and both are increased until the sample reaches the
target recall.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    to_list_array,
    to_matrix,
    distinct_pairs,
    top_k_indices_per_group,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    combine_chunks,
)
from musterbook.llm.cells import MAX_CELLS, Centroids, fit_centroids, nearest_cells
from musterbook.llm.nn_descent import build_neighbour_graph, beam_search
from musterbook.llm.runtime import (
    hash_bucket,
    get_partition_count,
    prepare_workers,
    sample_by_hash,
    workspace,
)
from musterbook.llm.vectors import get_valid_vectors
from musterbook.operators.joins import join_dimension, repartition_by_keys
from musterbook.operators.ranking import top_n_per_group
from musterbook.scratch import materialize, materialize_counted

log = logging.getLogger(__name__)

DEGREE = 24
MAX_STEPS = 12
MIN_CHANGE = 0.2
BEAM_WIDTH = 384
NUM_ENTRY_NODES = 64
MIN_RECALL = 0.94
NUM_PROBE_QUERIES = 128
# Average cell size. Cells more than twice this size are split into shards.
NODES_PER_CELL = 8192
# Approximate maximum number of queries run against a shard in one call.
QUERIES_PER_BLOCK = 32_768

_SEARCH_BATCH_SIZE = 512
_CELL_KEYS = ["dimension", "cell"]
_SHARD_KEYS = [*_CELL_KEYS, "shard"]
_HIT_SCHEMA = "query_id long, node long, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """Reusable search index. Duplicate vectors share one node, identified by their smallest id.

    Attributes:
        points: each `node` with its `embedding`, `dimension`, `cell`, `shard` and in-shard `links`.
        members: mapping from `vec_id` to `node`.
        cells: the number of `nodes` and `shards` per `dimension` and `cell`.
        centres: centroids for each dimension that has more than one cell.
    """

    points: DataFrame
    members: DataFrame
    cells: DataFrame
    centres: Centroids

    @property
    def graph(self) -> DataFrame:
        """The adjacency list (`links`) of each `node`."""
        return self.points.select("node", "links")

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_nodes: int = BEAM_WIDTH,
        min_recall: float = MIN_RECALL,
    ) -> DataFrame:
        """Return the approximate top `k` as `query_id`, `rank` (1-based), `vec_id` and `score`.

        `queries` must have `vec_id` and `embedding` and is filtered like the index input. `score`
        is the double-precision Euclidean distance, and ties are broken by the smaller id. A query
        only matches vectors of the same dimension and never its own id. If there are at most `k`
        such vectors, all are returned.

        The beam width `beam_nodes` is divided among a query's cells. The search is widened while
        the measured recall is below `min_recall`, and a warning is logged if recall stops improving
        first. Results always come from graph search, with no brute-force fallback.
        """
        if k < 1:
            raise ValueError("Ask for at least one result.")
        # Fetch one extra candidate in case the query matches itself.
        num_candidates = k + 1
        with workspace(prepare_workers(queries.sparkSession)) as persist_result:
            queries, num_queries = materialize_counted(
                self._placed(_filter_nonzero_vectors(queries))
            )
            sample_df = sample_by_hash(
                queries, 2 * NUM_PROBE_QUERIES / max(num_queries, 1), "query_id"
            )
            probes_df = materialize(
                sample_df.orderBy(F.xxhash64("query_id")).limit(NUM_PROBE_QUERIES)
            )
            ground_truth_df = materialize(
                self._ranked(self._exhaustive(probes_df, num_candidates), k)
            )
            # Unsearched cells may account for a third of the allowed recall loss.
            num_cells = self._visits(
                probes_df,
                ground_truth_df,
                num_candidates,
                1 - (1 - min(min_recall, 1)) / 3,
            )
            beam_width, prev_recall = max(beam_nodes // num_cells, num_candidates), -1.0
            while True:
                results_df = self._ranked(
                    self._walk(probes_df, 1, num_candidates, num_cells, beam_width), k
                )
                recall = _compute_recall(results_df, ground_truth_df)
                if recall >= min_recall or recall <= prev_recall:
                    break
                num_cells, beam_width, prev_recall = (
                    num_cells + get_partition_count(num_cells, 8),
                    2 * beam_width,
                    recall,
                )
            level = logging.INFO if recall >= min_recall else logging.WARNING
            log.log(
                level,
                "Beams of %d in %d cells have a recall of %.3f.",
                beam_width,
                num_cells,
                recall,
            )
            hits_df = self._walk(
                queries,
                get_partition_count(num_queries, QUERIES_PER_BLOCK),
                num_candidates,
                num_cells,
                beam_width,
            )
            return persist_result(self._ranked(hits_df, k).drop("node"))

    def _placed(self, queries: DataFrame) -> DataFrame:
        """Look up each query's index node as `own`, which is null if its id is not indexed."""
        return queries.join(self.members, "vec_id", "left").select(
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("query"),
            F.size("embedding").alias("dimension"),
            F.col("node").alias("own"),
        )

    def _visits(
        self,
        probes_df: DataFrame,
        ground_truth_df: DataFrame,
        num_candidates: int,
        target_recall: float,
    ) -> int:
        """Return the number of nearest cells to search per query.

        The cells must contain a `target_recall` fraction of the ground truth and at least
        `num_candidates` nodes for any query.
        """
        if not self.centres:
            return 1
        routes_df = probes_df.withColumn(
            "route", nearest_cells("query", self.centres, MAX_CELLS)
        )
        neighbour_cells_df = ground_truth_df.join(
            self.points.select("node", "cell"), "node"
        ).join(routes_df, "query_id")
        cell_rank = F.array_position("route", F.col("cell"))
        cells_for_recall = (
            neighbour_cells_df.agg(
                F.percentile_approx(cell_rank, float(target_recall))
            ).first()[0]
            or 1
        )
        large_cell_counts = (
            self.cells.filter(F.col("nodes") >= num_candidates)
            .groupBy("dimension")
            .count()
        )
        large_cell_counts = dict(
            large_cell_counts.filter(F.col("dimension").isin(*self.centres)).collect()
        )
        max_small_cells = max(
            len(centroids) - large_cell_counts.get(dimension, 0)
            for dimension, centroids in self.centres.items()
        )
        return max(cells_for_recall, max_small_cells + 1)

    def _walk(
        self,
        queries: DataFrame,
        num_blocks: int,
        num_candidates: int,
        num_cells: int,
        beam_width: int,
    ) -> DataFrame:
        """Return each query's top `num_candidates` hits per shard of its `num_cells` nearest cells."""
        cell_queries_df = repartition_by_keys(queries, "query_id").withColumns(
            {
                "block": hash_bucket(num_blocks, "query_id").cast("int"),
                "cell": F.explode(nearest_cells("query", self.centres, num_cells)),
            }
        )
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        shard_queries_df = join_dimension(
            cell_queries_df, self.cells, _CELL_KEYS
        ).withColumn("shard", shard)
        points_df = self.points.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        group_keys = [*_SHARD_KEYS, "block"]
        return (
            repartition_by_keys(shard_queries_df, *group_keys)
            .groupBy(*group_keys)
            .cogroup(repartition_by_keys(points_df, *group_keys).groupBy(*group_keys))
            .applyInArrow(
                lambda shard_queries, points: _search_shard(
                    shard_queries, points, num_candidates, beam_width
                ),
                _HIT_SCHEMA,
            )
        )

    def _exhaustive(self, probes_df: DataFrame, num_candidates: int) -> DataFrame:
        """Find the exact nearest nodes in each batch by brute force, for a small set of queries."""
        queries = probes_df.select(
            "query_id", F.col("query").cast("array<double>")
        ).collect()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points_by_dimension = _group_by_dimension(
                    batch, {len(query) for _, query in queries}
                )
                for query_id, query in queries:
                    node_ids, vectors = points_by_dimension[len(query)]
                    distances = np.linalg.norm(vectors - np.array(query), axis=1)
                    top_indices = np.lexsort((node_ids, distances))[:num_candidates]
                    yield _hits(
                        [query_id] * len(top_indices),
                        node_ids[top_indices],
                        distances[top_indices],
                    )

        return self.points.select("node", "embedding").mapInArrow(
            search_batches, _HIT_SCHEMA
        )

    def _ranked(self, hits_df: DataFrame, k: int) -> DataFrame:
        """Expand the nearest nodes into their member vectors and return the top `k` per query.

        Self-matches are excluded, so a query needs at most `k + 1` nodes and `k + 1` members of each.
        """
        nearest_df = top_n_per_group(
            hits_df, ["query_id"], ["score", "node"], k + 1
        ).drop("place")
        members_df = top_n_per_group(self.members, ["node"], ["vec_id"], k + 1).drop(
            "place"
        )
        candidates_df = join_dimension(nearest_df, members_df, "node").filter(
            F.col("vec_id") != F.col("query_id")
        )
        return top_n_per_group(
            candidates_df, ["query_id"], ["score", "vec_id"], k
        ).select("query_id", F.col("place").alias("rank"), "vec_id", "score", "node")


def build_index(
    embeddings: DataFrame,
    degree: int = DEGREE,
    max_steps: int = MAX_STEPS,
    min_change: float = MIN_CHANGE,
    cell_nodes: int = NODES_PER_CELL,
) -> NeighbourIndex:
    """Build an index of all non-zero vectors in `embeddings` that pass `get_valid_vectors`.

    Only the centroids are fitted on a sample; see `fit_centroids` and `build_neighbour_graph`.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        links = build_neighbour_graph(
            to_matrix(shard["embedding"]), degree, max_steps, min_change
        )
        node, slot = np.nonzero(links != np.arange(len(links))[:, None])
        node, peer = distinct_pairs(node, links[node, slot])
        offsets = lengths_to_offsets(np.bincount(node, minlength=len(links)))
        return shard.append_column(
            "links", to_list_array(shard["node"].to_numpy()[peer], offsets)
        )

    with workspace(prepare_workers(embeddings.sparkSession)) as persist_result:
        # Use a hash as the leading join key to avoid sorting by entire vectors.
        vectors_df = materialize(_filter_nonzero_vectors(embeddings)).withColumn(
            "hash", F.xxhash64("embedding")
        )
        points_df = vectors_df.groupBy("hash", "embedding").agg(
            F.min("vec_id").alias("node")
        )
        points_df = materialize(points_df.withColumn("dimension", F.size("embedding")))
        members_df = persist_result(
            join_dimension(vectors_df, points_df, ["hash", "embedding"]).select(
                "vec_id", "node"
            )
        )
        points_df = points_df.drop("hash")
        centroids = fit_centroids(points_df, cell_nodes)
        points_df = materialize(
            points_df.withColumn("cell", nearest_cells("embedding", centroids, 1)[0])
        )
        cell_sizes_df = points_df.groupBy(*_CELL_KEYS).agg(F.count("*").alias("nodes"))
        cells_df = persist_result(
            cell_sizes_df.withColumn(
                "shards", F.ceil(F.col("nodes") / (2 * cell_nodes))
            )
        )
        shard = F.pmod(F.hash("node"), "shards").alias("shard")
        points_df = join_dimension(points_df, cells_df, _CELL_KEYS).select(
            *points_df.columns, shard
        )
        schema = f"{points_df.schema.toNullable().toDDL()}, links array<long>"
        points_df = persist_result(
            repartition_by_keys(points_df, *_SHARD_KEYS)
            .groupBy(*_SHARD_KEYS)
            .applyInArrow(build_shard_graph, schema)
        )
        return NeighbourIndex(points_df, members_df, cells_df, centroids)


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return get_valid_vectors(embeddings.filter(F.exists("embedding", lambda x: x != 0)))


def _compute_recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Compute recall, counting results within their query's maximum ground-truth distance as hits."""
    expected_df = ground_truth_df.groupBy("query_id").agg(
        F.count("*").alias("due"), F.max("score").alias("limit")
    )
    num_hits, num_expected = (
        expected_df.join(results_df, "query_id", "left")
        .groupBy("query_id", "due")
        .agg(F.count_if(F.col("score") <= F.col("limit")).alias("hits"))
        .agg(F.sum("hits"), F.sum("due"))
        .first()
    )
    return num_hits / num_expected if num_expected else 1.0


def _group_by_dimension(
    points: pa.Table | pa.RecordBatch, dimensions: Iterable[int]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its sorted node ids and their vectors."""
    points = points.sort_by("node")
    lengths = combine_chunks(points["embedding"]).value_lengths().to_numpy()
    points_by_dimension = {}
    for dimension in dimensions:
        group = points.filter(lengths == dimension)
        vectors = to_matrix(group["embedding"]).reshape(-1, dimension)
        points_by_dimension[dimension] = group["node"].to_numpy(), vectors
    return points_by_dimension


def _hits(query_ids: Iterable, nodes: Iterable, scores: Iterable) -> pa.RecordBatch:
    schema = pa.schema(
        {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
    )
    return pa.record_batch([query_ids, nodes, scores], schema=schema)


def _search_shard(
    shard_queries: pa.Table, points: pa.Table, num_candidates: int, beam_width: int
) -> pa.Table:
    """Search one shard's graph for each query's top `num_candidates` nodes, with exact distances."""
    if not len(shard_queries) or not len(points):
        return pa.table(_hits([], [], []))
    points = points.sort_by("node")
    node_ids = points["node"].to_numpy()
    vectors = to_matrix(points["embedding"])
    query_ids = shard_queries["query_id"].to_numpy()
    queries = to_matrix(shard_queries["query"])

    adjacency_lists = combine_chunks(points["links"])
    lengths = adjacency_lists.value_lengths().to_numpy()
    links = np.repeat(np.arange(len(node_ids))[:, None], lengths.max(), axis=1)
    links[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        node_ids.searchsorted(adjacency_lists.flatten().to_numpy())
    )
    random_entry_nodes = np.random.default_rng(0).permutation(len(node_ids))[
        : max(NUM_ENTRY_NODES, num_candidates)
    ]
    query_entry_nodes = np.minimum(
        node_ids.searchsorted(shard_queries["own"].fill_null(0).to_numpy()),
        len(node_ids) - 1,
    )

    # float32 is sufficient for graph traversal unless squaring would overflow or underflow.
    scales = np.abs(vectors).max(axis=1)
    is_float32_safe = (
        vectors.dtype == np.float32 and 1e-12 < scales.min() <= scales.max() < 1e12
    )
    vectors = vectors if is_float32_safe else vectors.astype(np.float64)
    hit_batches = []
    for batch_indices in np.array_split(
        np.arange(len(shard_queries)),
        get_partition_count(len(shard_queries), _SEARCH_BATCH_SIZE),
    ):
        entry_nodes = np.column_stack(
            [
                np.tile(random_entry_nodes, (len(batch_indices), 1)),
                query_entry_nodes[batch_indices],
            ]
        )
        query_idx, node_idx = beam_search(
            vectors,
            links,
            queries[batch_indices].astype(vectors.dtype),
            entry_nodes,
            beam_width,
        )
        # Beams are already sorted up to rounding error, so only rerank their top candidates.
        rerank_indices = top_k_indices_per_group(query_idx, (), 2 * num_candidates)
        query_idx = batch_indices[query_idx[rerank_indices]]
        node_idx = node_idx[rerank_indices]
        scores = np.linalg.norm(
            vectors[node_idx] - queries[query_idx].astype(np.float64), axis=1
        )
        top_indices = top_k_indices_per_group(
            query_idx, (scores, node_idx), num_candidates
        )
        hit_batches.append(
            _hits(
                query_ids[query_idx[top_indices]],
                node_ids[node_idx[top_indices]],
                scores[top_indices],
            )
        )
    return pa.Table.from_batches(hit_batches)
