"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are partitioned into shards of bounded
size and each shard is packed independently, at a cost of at most one partially filled sequence per
shard. Packing uses only chunk lengths; token ids are joined to the assignments afterwards.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from musterbook.llm.runtime import (
    hash_bucket,
    get_partition_count,
    prepare_workers,
    sanitize_utf8,
    scale_shuffle_partitions,
)
from musterbook.llm.tokens import broadcast_vocabulary
from musterbook.operators.joins import join_dimension
from musterbook.scratch import materialize_with_metrics

SEQUENCE_LENGTH = 2048
CHUNKS_PER_SHARD = 16_384

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Maximum fraction of a shard that one (doc_id, start, length) key may fill before it is salted.
_SKEW_FRACTION = 1 / 16


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize `text`, append `eos_id`, and split the tokens into full chunks and a remainder.

    Returns one row per chunk: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` (little-endian uint32). Null or empty text yields only `eos_id`.
    Duplicate rows and rows with a null id are also processed. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for a token.")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = vocabulary.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE), offsets[1:], eos_id
            )
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            doc_idx = lengths_to_row_indices(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text")).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each chunk from `tokenize_and_chunk`.

    Chunks in a sequence are contiguous from offset 0. Existing columns with these two names are
    replaced; all others pass through. Sequence ids are unique but not consecutive. Ties on `length`
    are broken by `doc_id` and `start`, so the result is independent of input order and
    partitioning. The exception is a skewed key, where many chunks share all three values (e.g.
    duplicate rows or null ids): those chunks are distributed by row order.
    """
    spark = prepare_workers(chunks.sparkSession)
    # Materialize the row ids before use so that a task retry cannot reassign them.
    indexed = chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("piece")
    )
    materialized, metrics = materialize_with_metrics(
        indexed, pieces=F.count("*"), tokens=F.sum("piece.length")
    )
    scale_shuffle_partitions(spark, (metrics["tokens"] or 0) * _TOKEN_ID_DTYPE.itemsize)

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "number")]
        shard = shard.sort_by([("length", "descending"), *tie_breakers])
        bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
        sequence_ids = shard["shard"][0].as_py() << 32 | np.array(bin_ids)
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    chunk_metadata = materialized.select(
        "number", "piece.doc_id", "piece.start", "piece.length"
    )
    assignments = (
        _assign_shards(chunk_metadata, metrics["pieces"], shard_pieces)
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    # A shuffle hash join built on the narrow assignments table avoids sorting the token ids.
    packed = materialized.join(assignments.hint("shuffle_hash"), "number")
    return packed.select("piece.*", "sequence_id", "offset")


def _assign_shards(
    chunk_metadata: DataFrame, num_chunks: int, shard_pieces: int
) -> DataFrame:
    """Add a hash-based `shard` column, salting skewed keys with the row's `number`."""
    key = ["doc_id", "start", "length"]
    skewed_keys = (
        chunk_metadata.groupBy(*key)
        .count()
        .filter(F.col("count") > _SKEW_FRACTION * shard_pieces)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("number"))
    shard = hash_bucket(get_partition_count(num_chunks, shard_pieces), *key, salt)
    return join_dimension(chunk_metadata, skewed_keys, key, "left").select(
        *chunk_metadata.columns, shard.alias("shard")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' `doc_ids`, `lengths` and padded `ids`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padding = F.lit(np.array([pad_id], _TOKEN_ID_DTYPE).tobytes())
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(ids, capacity * _TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits in. Return bin ids and offsets."""
    open_bins = _CapacitySegmentTree(capacity)
    num_bins = 0
    bin_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {capacity}."
            )
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """Segment tree with a leaf per remaining capacity. Each node counts the bins in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._with_room[remaining].append(bin_id)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and remaining capacity, or None."""
        node = self._first_leaf + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._first_leaf
        self._count(remaining, -1)
        return self._with_room[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._first_leaf + remaining
        while node:
            self._counts[node] += delta
            node >>= 1
