"""A compact network representation for iterative graph algorithms."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.graph.network import Network
from musterbook.operators.joins import join_dimension
from musterbook.scratch import materialize

# A hub's adjacency list is split into chunks of about this size.
ADJACENCY_CHUNK_SIZE = 10_000


@dataclass(frozen=True)
class NumberedNetwork:
    """Integer node IDs and adjacency lists, so each iteration shuffles a few bytes per edge.

    Attributes:
        nodes: each original `name`, its integer ID as `node`, and its degree or strength.
        lists: a `node`, a chunk of its `peers` from small groups, and the matching `weights`.
        in_crowds: the large-group part of the network, if any, keyed by the original names.
    """

    nodes: DataFrame
    lists: DataFrame
    in_crowds: Network | None

    @classmethod
    def of(cls, network: Network, sizes: DataFrame) -> "NumberedNetwork":
        """Assign IDs to the nodes of `sizes`, which is the network's `degrees` or `strengths`."""
        size_column = sizes.columns[1]
        nodes = sizes.toDF("name", size_column).withColumn(
            "node", F.monotonically_increasing_id()
        )
        nodes = materialize(nodes)
        edges = network.pairs.select(
            "node", "peer", F.col("weight") - F.col("crowd_weight")
        )
        edges = edges.toDF("name", "peer", "weight").filter(F.col("weight") != 0)
        chunk_id = F.pmod(
            F.hash("peer"), F.ceil(F.col(size_column) / ADJACENCY_CHUNK_SIZE)
        ).alias("part")
        edges = join_dimension(edges, _force_shuffle_join(nodes), "name").select(
            "node", chunk_id, "peer", "weight"
        )
        adjacency_lists = (
            join_dimension(
                edges,
                _force_shuffle_join(
                    nodes.select("name", "node").toDF("peer", "number")
                ),
                "peer",
            )
            .groupBy("node", "part")
            .agg(
                F.sort_array(F.collect_list(F.struct("number", "weight"))).alias(
                    "links"
                )
            )
            .select("node", "links.number", "links.weight")
            .toDF("node", "peers", "weights")
        )
        large_group_network = (
            None
            if network.cohorts.isEmpty()
            else replace(network, pairs=network.pairs.limit(0))
        )
        return cls(nodes, materialize(adjacency_lists), large_group_network)

    def named(self, df: DataFrame) -> DataFrame:
        """Map each `node` ID in `df` back to its original name."""
        df = df.join(_force_shuffle_join(self.nodes.select("node", "name")), "node")
        return df.withColumn("node", F.col("name")).drop("name")

    def messages(self, outgoing: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
        """Like `Network.messages`, using integer node IDs."""
        direct_messages = (
            self.lists.join(_force_shuffle_join(outgoing), "node")
            .select(*tags, "amount", F.inline(F.arrays_zip("peers", "weights")))
            .select("peers", *tags, F.col("weights") * F.col("amount"))
            .toDF("node", *tags, "amount")
        )
        if self.in_crowds is None:
            return direct_messages
        large_group_messages = (
            self.in_crowds.messages(self.named(outgoing), tags)
            .groupBy(F.col("node").alias("name"), *tags)
            .agg(F.sum("amount").alias("amount"))
        )
        return direct_messages.union(
            large_group_messages.join(_force_shuffle_join(self.nodes), "name").select(
                direct_messages.columns
            )
        )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Prevent a broadcast join, which would collect every node on the driver in each iteration."""
    return df.hint("merge")
