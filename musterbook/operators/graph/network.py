"""Weighted networks that store dense subgraphs in compressed form."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import join_dimension, tiled_join
from musterbook.operators.ranking import top_n_per_group
from musterbook.scratch import materialize

_EDGE_COLUMNS = ("node", "peer", "weight", "last_met")


class LargeGroupSums(Protocol):
    """Sums over large-group co-occurrences, computed without enumerating pairs."""

    def messages(self, outgoing: DataFrame, tags: Sequence[str]) -> DataFrame:
        """Like `Network.messages`, using only large-group weights and including self-loops."""

    def reach(self) -> DataFrame:
        """Return each `cohort` and its `reach`: its co-occurring node count, members included."""


@dataclass(frozen=True)
class Network:
    """A weighted undirected network, with each edge stored in both directions.

    A cohort is a set of nodes in the same large groups; see `build_co_occurrence_network`.

    Attributes:
        pairs: `node`, `peer`, `weight`, `last_met` and `crowd_weight`, for nodes that co-occur in
            a small group. `weight` is their total weight; `crowd_weight` is the portion also
            counted in the edge between their cohorts.
        cohorts: `node`, `cohort` (its smallest node) and `cohort_weight`, the weight between any
            two of its members.
        link_cohorts: builds `cohort_pairs` for a subset of `cohorts`. This is expensive, so it is
            deferred until the cohorts and edges that a result cannot need have been pruned.
        crowds: avoids that step when sums suffice. Dropped when edges are filtered or reweighted.
    """

    pairs: DataFrame
    cohorts: DataFrame
    link_cohorts: Callable[[DataFrame], DataFrame]
    crowds: LargeGroupSums | None = None

    @classmethod
    def without_cohorts(cls, edges: DataFrame) -> "Network":
        """Build a network from symmetric `edges` with `node`, `peer`, `weight` and `last_met`."""
        empty_edges = edges.limit(0)
        return cls(
            edges.withColumn("crowd_weight", F.lit(0).cast("long")),
            empty_edges.drop("last_met").toDF("node", "cohort", "cohort_weight"),
            lambda _: empty_edges.toDF("cohort", "peer_cohort", "weight", "last_met"),
        )

    @cached_property
    def cohort_pairs(self) -> DataFrame:
        """The `weight` and `last_met` between any member of `cohort` and of `peer_cohort`.

        Includes a self-loop for each cohort.
        """
        return self.link_cohorts(self.cohorts)

    def stored(self) -> "Network":
        """Return the same network with `cohort_pairs` materialized for repeated reads."""
        if not self._has_cohorts:
            return self
        cohort_pairs = materialize(self.cohort_pairs)
        return replace(self, link_cohorts=lambda _: cohort_pairs)

    def at_least(self, min_weight: int) -> "Network":
        """Return the subnetwork of edges with a weight of at least `min_weight`."""
        meets_threshold = F.col("weight") >= min_weight
        large_group_weight = F.when(
            F.col("crowd_weight") >= min_weight, F.col("crowd_weight")
        ).otherwise(0)
        return Network(
            self.pairs.filter(meets_threshold).withColumn(
                "crowd_weight", large_group_weight
            ),
            self.cohorts.filter(F.col("cohort_weight") >= min_weight),
            lambda cohorts: self.link_cohorts(cohorts).filter(meets_threshold),
        )

    def unweighted(self) -> "Network":
        """Return the same network with every edge weight set to 1."""
        unit_weight = F.lit(1).cast("long")
        return Network(
            self.pairs.withColumns(
                {
                    "weight": unit_weight,
                    "crowd_weight": F.least("crowd_weight", unit_weight),
                }
            ),
            self.cohorts.withColumn("cohort_weight", unit_weight),
            lambda cohorts: self.link_cohorts(cohorts).withColumn(
                "weight", unit_weight
            ),
        )

    def links(self) -> DataFrame:
        """Expand every edge in both directions, for results that need an explicit edge list."""
        return self._links_to(_expand_peer_cohorts(self.cohort_pairs, self.cohorts))

    def links_above(self, thresholds: DataFrame) -> DataFrame:
        """Return the edges from each `node` in `thresholds` with a weight of at least its `floor`.

        Edges below the threshold are pruned at the cohort level and never expanded.
        """
        meets_threshold = F.col("weight") >= F.col("floor")
        direct_edges = join_dimension(self.pairs, thresholds, "node").filter(
            meets_threshold
        )
        if not self._has_cohorts:
            return direct_edges.select(*_EDGE_COLUMNS)
        members = materialize(self.cohorts.join(thresholds, "node"))
        min_thresholds = members.groupBy("cohort").agg(F.min("floor").alias("floor"))
        candidates = materialize(
            join_dimension(self.cohort_pairs, min_thresholds, "cohort").filter(
                meets_threshold
            )
        )
        qualifying_edges = materialize(
            tiled_join(members, candidates.drop("floor"), ["cohort"]).filter(
                meets_threshold
            )
        )
        peers = self.cohorts.select("cohort", "node").toDF("peer_cohort", "peer")
        return self._with_crowd_links(
            direct_edges, tiled_join(qualifying_edges, peers, ["peer_cohort"])
        )

    def strongest(self, n: int) -> DataFrame:
        """Return each node's top `n` edges, ranked in `place` by weight, then by smallest peer."""
        order = [F.desc("weight"), "peer"]
        # Small groups only add weight, so a peer linked solely through large groups can make the
        # top n only if it is at the top of the cohort's own ranking. Keep one extra rank for the
        # node itself. These candidates are among the smallest members of the top cohorts.
        candidate_limit = n + 1
        top_cohorts = top_n_per_group(
            self.cohort_pairs,
            ["cohort"],
            [F.desc("weight"), "peer_cohort"],
            candidate_limit,
        )
        smallest_members = top_n_per_group(
            self.cohorts, ["cohort"], ["node"], candidate_limit
        )
        peers = _expand_peer_cohorts(top_cohorts, smallest_members)
        candidates = top_n_per_group(peers, ["cohort"], order, candidate_limit)
        return top_n_per_group(self._links_to(candidates), ["node"], order, n)

    def skeleton(self) -> DataFrame:
        """Return a connectivity-preserving subset of the edges, with at most their true weights.

        Within and between cohorts, only edges to a cohort's smallest node are kept.
        """
        star_edges = self.cohorts.select(
            "node", F.col("cohort").alias("peer"), "cohort_weight"
        )
        return (
            self.pairs.select("node", "peer", self._own_weight().alias("weight"))
            .union(symmetrize_edges(star_edges, "node", "peer"))
            .union(self.cohort_pairs.select("cohort", "peer_cohort", "weight"))
            .filter(F.col("node") != F.col("peer"))
        )

    def messages(self, outgoing: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
        """Send each node's `amount` along its edges, multiplied by their weights.

        Takes and returns `node`, the `tags` and `amount`. The returned amounts are partial:
        sum them by node and tags to get the totals received.
        """
        amount = F.col("amount")
        direct_messages = join_dimension(
            self.pairs, outgoing.withColumnRenamed("node", "peer"), "peer"
        )
        direct_messages = direct_messages.select(
            "node", *tags, (self._own_weight() * amount).alias("amount")
        )
        if not self._has_cohorts:
            return direct_messages
        senders = outgoing.join(self.cohorts, "node")
        if self.crowds:
            large_group_messages = self.crowds.messages(outgoing, tags)
        else:
            large_group_messages = self._through_cohorts(senders, tags)
        # Group totals include a node's own amount. Subtract it, as a node is not its own peer.
        self_corrections = senders.select(
            "node", *tags, -F.col("cohort_weight") * amount
        )
        return direct_messages.union(large_group_messages).union(self_corrections)

    def strengths(self) -> DataFrame:
        """Return each non-isolated `node` and its `strength`, the sum of its edge weights."""
        unit_messages = self.cohorts.withColumn("amount", F.lit(1))
        if self.crowds:
            return self._strengths_with(
                self.crowds.messages(unit_messages.select("node", "amount"), ())
            )
        return self._strengths_with(self._through_cohorts(unit_messages, ()))

    def degrees(self) -> DataFrame:
        """Return each non-isolated `node` and its `degree`, the number of its peers."""
        if self.crowds:
            reach = join_dimension(self.cohorts, self.crowds.reach(), "cohort").select(
                "node", "reach"
            )
            return self.unweighted()._strengths_with(reach).toDF("node", "degree")
        return self.unweighted().strengths().toDF("node", "degree")

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes adjacent to `nodes`, each with its smallest such neighbour as `peer`.

        Rows for `nodes` themselves are not meaningful and should be ignored.
        """
        direct_edges = join_dimension(
            self.pairs, nodes.select(F.col("node").alias("peer")), "peer", "left_semi"
        )
        smallest_members = (
            self.cohorts.join(nodes, "node", "left_semi")
            .groupBy("cohort")
            .agg(F.min("node").alias("node"))
        )
        cohort_peers = _expand_peer_cohorts(self.cohort_pairs, smallest_members)
        per_cohort = cohort_peers.groupBy("cohort").agg(F.min("peer").alias("peer"))
        return (
            direct_edges.select("node", "peer")
            .union(
                join_dimension(self.cohorts, per_cohort, "cohort").select(
                    "node", "peer"
                )
            )
            .groupBy("node")
            .agg(F.min("peer").alias("peer"))
        )

    @cached_property
    def _has_cohorts(self) -> bool:
        return not self.cohorts.isEmpty()

    @staticmethod
    def _own_weight() -> Column:
        return F.col("weight") - F.col("crowd_weight")

    def _through_cohorts(self, senders: DataFrame, tags: Sequence[str]) -> DataFrame:
        """Sum the amounts each cohort member receives from `senders`, including its own."""
        amount = F.col("amount")
        outgoing_totals = senders.groupBy(
            F.col("cohort").alias("peer_cohort"), *tags
        ).agg(F.sum(amount).alias("amount"))
        incoming_totals = (
            join_dimension(self.cohort_pairs, outgoing_totals, "peer_cohort")
            .groupBy("cohort", *tags)
            .agg(F.sum(F.col("weight") * amount).alias("amount"))
        )
        return join_dimension(self.cohorts, incoming_totals, "cohort").select(
            "node", *tags, amount
        )

    def _strengths_with(self, large_group_weights: DataFrame) -> DataFrame:
        """Sum the direct weights and `large_group_weights`, subtracting the latter's self-loops."""
        return (
            self.pairs.select("node", self._own_weight().alias("weight"))
            .union(large_group_weights)
            .union(self.cohorts.select("node", -F.col("cohort_weight")))
            .groupBy("node")
            .agg(F.sum("weight").alias("strength"))
            .filter(F.col("strength") > 0)
        )

    def _links_to(self, cohort_peers: DataFrame) -> DataFrame:
        """Return the direct edges plus the edges from each cohort's members to `cohort_peers`."""
        if not self._has_cohorts:
            return self.pairs.select(*_EDGE_COLUMNS)
        large_group_edges = tiled_join(
            self.cohorts, materialize(cohort_peers), ["cohort"]
        )
        return self._with_crowd_links(self.pairs, large_group_edges)

    def _with_crowd_links(
        self, direct_edges: DataFrame, large_group_edges: DataFrame
    ) -> DataFrame:
        large_group_only_edges = large_group_edges.filter(
            F.col("node") != F.col("peer")
        ).join(
            self.pairs.filter(F.col("crowd_weight") > 0), ["node", "peer"], "left_anti"
        )
        return direct_edges.select(*_EDGE_COLUMNS).union(
            large_group_only_edges.select(*_EDGE_COLUMNS)
        )


def _expand_peer_cohorts(cohort_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each `peer_cohort` into one `peer` row for each of its nodes in `members`."""
    peers = members.select(
        F.col("cohort").alias("peer_cohort"), F.col("node").alias("peer")
    )
    return join_dimension(cohort_pairs, peers, "peer_cohort").drop("peer_cohort")


def compute_overlaps(network: Network, sizes: DataFrame) -> DataFrame:
    """Return each edge once, as `a` < `b`, `shared`, `size_a` and `size_b`.

    `sizes` has two columns: a node and its number of occasions.
    """
    edges = network.links().filter(F.col("node") < F.col("peer"))
    pairs = edges.select("node", "peer", "weight").toDF("a", "b", "shared")
    return join_dimension(
        join_dimension(pairs, sizes.toDF("a", "size_a"), "a"),
        sizes.toDF("b", "size_b"),
        "b",
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of `edges` using the `node` to `label` mapping in `labels`."""
    for endpoint in ("node", "peer"):
        edges = join_dimension(
            edges, labels.select(F.col("node").alias(endpoint), "label"), endpoint
        )
        edges = edges.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def symmetrize_edges(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each edge and its reverse, without duplicating self-loops."""
    forward = F.struct(source, target)
    reverse = F.struct(F.col(target).alias(source), F.col(source).alias(target))
    other_columns = [name for name in edges.columns if name not in (source, target)]
    return edges.select(
        F.inline(F.array_distinct(F.array(forward, reverse))), *other_columns
    )
