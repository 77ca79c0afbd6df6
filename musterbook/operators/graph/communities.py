"""Community detection with a synchronous variant of the Louvain method (Blondel et al., 2008).

An edge's weight is the number of groups its two nodes share. Edges are never materialized: a node's
weight to a community (`pull`) is the sum of that community's memberships (`seats`) over the node's
groups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.graph.components import connected_components
from musterbook.operators.graph.network import symmetrize_edges
from musterbook.operators.joins import (
    TILE_ROWS,
    join_dimension,
    spread_join,
    tiled_join,
)
from musterbook.scratch import (
    materialize,
    materialize_with_scalar_metric,
    materialize_with_metrics,
)

MAX_SWEEPS = 1000

# Fraction of nodes that may move per sweep. If all did, neighbours would swap communities forever.
MOVE_FRACTION = 0.7


@dataclass(frozen=True)
class _SweepResult:
    """The result of evaluating candidate moves for all nodes.

    Attributes:
        nodes: each node with its current `label` and its `best` label.
        quality: a score that increases monotonically with the modularity of the current labels.
        keenest: the node with the largest modularity gain, or None if no move has a positive gain.
    """

    nodes: DataFrame
    quality: Decimal
    keenest: object


def detect_communities(seats: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `strength` and its community's `component` and `size`.

    `seats` holds distinct (`node`, `group`) memberships, and `component` is the smallest node in
    the community. Each level moves nodes between communities until no move improves modularity,
    then contracts each community to a single node. Sums are integers and randomness is hash-based,
    so the result does not depend on partitioning.
    """
    group_sizes = seats.groupBy("group").count().filter(F.col("count") > 1)
    seats, max_group_size = materialize_with_scalar_metric(
        join_dimension(seats, group_sizes, "group"), F.max("count")
    )
    # Groups only shrink, so if they all fit in a tile now, later sweeps need not recount them.
    join = tiled_join if max_group_size > TILE_ROWS else spread_join
    strengths, total = materialize_with_scalar_metric(
        seats.groupBy("node").agg(F.sum(F.col("count") - 1).alias("strength")),
        F.sum("strength"),
    )
    nodes = strengths
    labels = strengths.select("node", F.col("node").alias("label"))
    memberships = seats.select("node", "group", F.lit(1).cast("long").alias("seats"))

    for level in count():
        sweep = partial(_find_best_moves, seats=memberships, total=total, join=join)
        assignments = _move_nodes(
            nodes.withColumn("label", F.col("node")), sweep, level
        )
        if assignments is None:
            break
        memberships = materialize(
            _aggregate_memberships(memberships, assignments).withColumnRenamed(
                "label", "node"
            )
        )
        nodes = assignments.groupBy(F.col("label").alias("node")).agg(
            F.sum("strength").alias("strength")
        )
        label_mapping = assignments.select("node", "label").toDF("label", "next_label")
        labels = join_dimension(labels, label_mapping, "label").select(
            "node", F.col("next_label").alias("label")
        )

    # A community can become disconnected when a node leaves. Splitting it improves modularity.
    labels = materialize(labels)
    labelled = join_dimension(seats, labels, "node")
    min_nodes = labelled.groupBy("group", "label").agg(F.min("node").alias("peer"))
    internal_edges = (
        join_dimension(labelled, min_nodes, ["group", "label"])
        .select("node", "peer")
        .distinct()
    )
    internal_edges = symmetrize_edges(
        internal_edges.filter(F.col("node") != F.col("peer")), "node", "peer"
    )
    return strengths.join(connected_components(labels, internal_edges), "node")


def _aggregate_memberships(seats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum membership counts (`seats`) by community `label` and `group`."""
    labelled = join_dimension(seats, nodes.select("node", "label"), "node")
    return labelled.groupBy("label", "group").agg(F.sum("seats").alias("seats"))


def _move_nodes(
    nodes: DataFrame, sweep: Callable[[DataFrame], _SweepResult], level: int
) -> DataFrame | None:
    """Move nodes until convergence and return them, or None if they had already converged.

    Moves that improve modularity individually can reduce it together. Such a sweep is rolled back
    and retried with fewer nodes, down to only the highest-gain node, so modularity always increases.
    """
    current = sweep(nodes)
    move_fraction = MOVE_FRACTION
    for iteration in range(MAX_SWEEPS):
        if current.keenest is None:
            return current.nodes if iteration else None
        random_value = (
            F.xxhash64(F.lit(level), F.lit(iteration), "node") / 2.0**64 + 0.5
        )
        should_move = (random_value < move_fraction) | (
            F.col("node") == current.keenest
        )
        label = F.when(should_move, F.col("best")).otherwise(F.col("label"))
        candidate = sweep(
            current.nodes.select("node", label.alias("label"), "strength")
        )
        if candidate.quality > current.quality:
            current = candidate
            move_fraction = min(MOVE_FRACTION, 2 * move_fraction)
        else:
            move_fraction /= 2
    raise RuntimeError(f"Communities did not settle in {MAX_SWEEPS} sweeps.")


def _find_best_moves(
    nodes: DataFrame, seats: DataFrame, total: int, join: Callable[..., DataFrame]
) -> _SweepResult:
    """Find the current or neighbouring community that maximizes each node's modularity gain."""
    community_memberships = _aggregate_memberships(seats, nodes).toDF(
        "option", "group", "option_seats"
    )
    candidates = (
        join(
            join_dimension(seats, nodes.select("node", "label"), "node"),
            community_memberships,
            ["group"],
        )
        .withColumn(
            "own_seats", F.when(F.col("option") == F.col("label"), F.col("seats"))
        )
        .select(
            "node",
            "option",
            F.col("seats") * (F.col("option_seats") - F.zeroifnull("own_seats")),
        )
        .toDF("node", "option", "pull")
        .groupBy("node", "option")
        .agg(F.sum("pull").alias("pull"))
    )
    volumes = nodes.groupBy(F.col("label").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    edge_weight, strength = (
        F.col(name).cast("decimal(19, 0)") for name in ("pull", "strength")
    )
    is_move = F.col("option") != F.col("label")
    loss = (
        strength * (F.col("volume") - F.when(is_move, 0).otherwise(strength))
        - edge_weight * total
    )
    best = F.min(F.struct(loss.alias("loss"), is_move, "option"))
    best_moves = (
        join_dimension(join_dimension(candidates, volumes, "option"), nodes, "node")
        .groupBy("node", "label", "strength")
        .agg(
            best["option"].alias("best"),
            best["loss"].alias("best_loss"),
            F.max(F.when(~is_move, loss)).alias("own_loss"),
        )
    )
    gain = F.col("own_loss") - F.col("best_loss")
    best_moves, metrics = materialize_with_metrics(
        best_moves,
        quality=-F.sum("own_loss"),
        keenest=F.max(F.when(gain > 0, F.struct(gain, "node")))["node"],
    )
    return _SweepResult(best_moves, **metrics)
