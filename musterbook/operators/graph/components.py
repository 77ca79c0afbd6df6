"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.graph.network import symmetrize_edges, relabel_edges
from musterbook.operators.joins import join_dimension
from musterbook.scratch import materialize, materialize_counted


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and the component's `size`.

    `edges` holds (`node`, `peer`) pairs in both directions. Each iteration merges every node into
    its first neighbour under a new pseudo-random ordering. This shrinks the graph by a constant
    factor, so even a long chain takes a logarithmic number of iterations.
    """
    # Store and relabel each edge only once, with the smaller endpoint first.
    is_forward = F.col("node") < F.col("peer")
    endpoints = F.least("node", "peer").alias("node"), F.greatest("node", "peer").alias(
        "peer"
    )
    edges, edge_count = materialize_counted(
        edges.select("node", "peer").filter(is_forward)
    )
    merges = []
    while edge_count:
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        edges, edge_count = materialize_counted(
            relabel_edges(edges, merges[-1])
            .select(*endpoints)
            .filter(is_forward)
            .distinct()
        )

    initial_labels = nodes.select("node", F.col("node").alias("label"))
    labels = materialize(reduce(_compose_labels, [*reversed(merges), initial_labels]))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_dimension(labels, components, "label").drop("label")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_key, peer_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("turn"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("node", "peer")
    )
    edges = symmetrize_edges(edges, "node", "peer")
    return edges.groupBy("node").agg(
        F.min(F.least(node_key, peer_key))["label"].alias("label")
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the labels in `earlier` through `later`, leaving unmatched labels unchanged."""
    label_mapping = later.toDF("label", "final_label")
    return join_dimension(earlier, label_mapping, "label", "left").select(
        "node", F.coalesce("final_label", "label").alias("label")
    )
