"""Size-bounded document blocks and sharded lookups of the items they contain.

Finding an item's frequency or first occurrence requires all of its occurrences, so items are
hash-partitioned into shards. A block batches its requests into one row per shard and receives a
response row for each.

A very large corpus has more shards than a block has items. Request rows would be nearly empty, and
a shard with a hot key would receive one from every block containing it. At that scale, requests
are routed through relays. A relay serves a group of blocks for one hash range: it deduplicates
their requests, queries the shards, and distributes the responses. The number of rows a task sends
or receives then grows only with the square root of the corpus size, reaching a few thousand at
100 TB. Direct and relayed routing produce the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.llm.runtime import (
    BATCH_BYTES,
    hash_bucket,
    get_partition_count,
    scale_shuffle_partitions,
)

BLOCKS_PER_SHARD = 3
# Above this limit (about 400 GB of text), each request row would hold fewer than 20 items.
MAX_DIRECT_SHARDS = 32_768

_ROW_BYTES = 32


class ShardRequestHandler(NamedTuple):
    """Callbacks for one request type. Request rows must have `block` and `shard` columns.

    Attributes:
        answer: Computes the responses to all requests sent to one shard.
        pool: Takes a relay's incoming requests, its id and the shard count, and returns the
            combined requests, with the relay acting as the requesting block.
        hand_back: Maps the responses to a relay's combined requests back to the original requests.
        schema: Response schema, including the requesting `block`.
    """

    answer: Callable[[pa.Table], pa.Table]
    pool: Callable[[pa.Table, int, int], pa.Table]
    hand_back: Callable[[pa.Table, pa.Table], pa.Table]
    schema: str


@dataclass(frozen=True)
class Blocks:
    """Documents split into `count` size-bounded blocks, identified by the `block` column of `rows`.

    All passes over the blocks within one query reuse the same shuffle of the texts.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BATCH_BYTES) -> "Blocks":
        """Hash-partition documents by `doc_id` to spread duplicates and large sources evenly."""
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        scale_shuffle_partitions(docs.sparkSession, total_bytes)
        num_blocks = get_partition_count(total_bytes, block_bytes)
        partition_key = F.coalesce("doc_id", F.xxhash64("text"))
        return cls(
            docs.withColumn("block", hash_bucket(num_blocks, partition_key)), num_blocks
        )

    @property
    def shards(self) -> int:
        """Number of hash shards needed for each shard's items to fit in one task."""
        return get_partition_count(self.count, BLOCKS_PER_SHARD)

    @property
    def has_relays(self) -> bool:
        """Whether there are too many shards for blocks to query them directly."""
        return self.shards > MAX_DIRECT_SHARDS

    @property
    def fan_out(self) -> int:
        """Number of request rows per block: one per shard, or one per hash range with relays."""
        return isqrt(self.shards) if self.has_relays else self.shards

    def answers(self, requests: DataFrame, handler: ShardRequestHandler) -> DataFrame:
        """Resolve `requests`, whose `shard` must be `hash_to_bucket(hashes, fan_out)`."""
        num_shards, num_ranges = self.shards, self.fan_out

        def query_shards(shard_requests: DataFrame) -> DataFrame:
            return shard_requests.groupBy("shard").applyInArrow(
                handler.answer, handler.schema
            )

        def combine_requests(rows: pa.Table) -> pa.Table:
            return handler.pool(rows, rows["relay"][0].as_py(), num_shards)

        if not self.has_relays:
            return query_shards(requests)
        # A relay covers one hash range of `num_ranges` blocks: about one block's worth of requests.
        relay_id = F.col("block") - F.col("block") % num_ranges + F.col("shard")
        by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
        combined_requests = by_relay.applyInArrow(
            combine_requests, requests.schema.toNullable()
        )
        cogrouped = by_relay.cogroup(query_shards(combined_requests).groupBy("block"))
        return cogrouped.applyInArrow(handler.hand_back, handler.schema)

    def beside(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `other` on `block` and apply `func` to each group."""
        # Columns that `func` passes through may have stricter nullability than `schema` declares.
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        cogrouped = self.rows.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, rows: func(block, rows).cast(arrow_schema), schema
        )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to buckets in [0, num_buckets) by their upper 32 bits, preserving order."""
    scaled = hashes >> 32
    scaled *= np.uint64(num_buckets)
    scaled >>= 32
    return scaled.view(np.int64)
