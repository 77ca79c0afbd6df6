"""Exact top-k search by integer inner product.

Vectors are dealt into shards and queries into blocks, and a task searches the ball tree of one
shard for one block. Shards are visited in waves of growing size. After each wave, every query's
k-th score so far is shared with the next, whose trees skip and withhold whatever is below it.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from musterbook.llm.arrays import to_matrix
from musterbook.llm.ball_tree import NO_SCORE, BallTree
from musterbook.llm.runtime import (
    hash_bucket,
    get_partition_count,
    prepare_workers,
    workspace,
)
from musterbook.llm.vectors import quantize_vectors, get_valid_vectors
from musterbook.operators.joins import repartition_by_keys
from musterbook.operators.ranking import top_n_per_group
from musterbook.scratch import materialize, materialize_counted

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 4096
SHARD_BATCH_GROWTH_FACTOR = 8

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def find_top_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    scale: float = 64,
    shard_vectors: int = VECTORS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Each query's `k` highest inner products: `query_id`, `rank` (from 1), `vec_id` and `score`.

    Both tables have `vec_id` and `embedding`; `usable_vectors` says what becomes of null and
    repeated rows, and `quantized` how `scale` makes integers. A query is compared with all vectors
    of its own dimension but the one with its own id, and gets fewer rows if there are fewer. Ties
    go to the smaller id.
    """
    if k < 1:
        raise ValueError("Ask for at least one result.")
    with workspace(prepare_workers(embeddings.sparkSession)) as keep:
        vectors, count = materialize_counted(
            quantize_vectors(get_valid_vectors(embeddings), scale)
        )
        shards = get_partition_count(count, shard_vectors)
        vectors = vectors.withColumn("shard", hash_bucket(shards, "vec_id"))
        queries, count = materialize_counted(
            quantize_vectors(get_valid_vectors(queries), scale)
        )
        blocks = get_partition_count(count, block_queries)
        queries = queries.toDF("query_id", "embedding")

        def ranked(hits: DataFrame) -> DataFrame:
            return top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)

        asking = queries.withColumn("floor", F.lit(None).cast("long"))
        best, done = (
            ranked(_search_shard_batch(asking, blocks, vectors, range(1), k)),
            1,
        )
        while done < shards:
            best, wave = materialize(best), range(
                done, min(shards, done * SHARD_BATCH_GROWTH_FACTOR)
            )
            floors = best.filter(F.col("place") == k).select("query_id", "score")
            asking = queries.join(floors.toDF("query_id", "floor"), "query_id", "left")
            hits = _search_shard_batch(asking, blocks, vectors, wave, k)
            best, done = ranked(best.drop("place").union(hits)), wave.stop
        return keep(
            best.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
        )


def _search_shard_batch(
    queries: DataFrame, blocks: int, vectors: DataFrame, shards: range, k: int
) -> DataFrame:
    """The best hits of every block of queries in each of `shards`."""

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        found = [pa.array([], pa.int64())] * len(_HIT_COLUMNS)
        if len(block) and len(shard):
            tree = BallTree(shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]))
            ids = block["query_id"].to_numpy()
            floors = block["floor"].fill_null(NO_SCORE).to_numpy()
            found = tree.search(ids, to_matrix(block["embedding"]), floors, k)
        return pa.table(dict(zip(_HIT_COLUMNS, found)))

    def in_cells(rows: DataFrame, axis: str, numbers: range) -> GroupedData:
        each = F.explode(F.sequence(F.lit(numbers[0]).cast("long"), F.lit(numbers[-1])))
        cell = ["dimension", "block", "shard"]
        rows = rows.withColumn(axis, each).withColumn("dimension", F.size("embedding"))
        return repartition_by_keys(rows, *cell).groupBy(*cell)

    asking = queries.withColumn("block", hash_bucket(blocks, "query_id"))
    searched = vectors.filter(F.col("shard").between(shards[0], shards[-1]))
    return (
        in_cells(asking, "shard", shards)
        .cogroup(in_cells(searched, "block", range(blocks)))
        .applyInArrow(search, ", ".join(f"{name} long" for name in _HIT_COLUMNS))
    )
