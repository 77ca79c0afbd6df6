"""K-core decomposition by h-index iteration (Lü, Zhou, Zhang and Stanley, 2016)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.graph.network import Network
from musterbook.operators.graph.numbered import NumberedNetwork
from musterbook.scratch import materialize_with_scalar_metric


def compute_core_numbers(network: Network) -> DataFrame:
    """Return `node`, `degree` and `core` for every non-isolated node. Edge weights are ignored.

    A node's estimate starts at its degree and is lowered to the largest k such that k neighbours
    have an estimate of at least k. Estimates never increase, so an unchanged sum means convergence.
    """
    network = network.stored().unweighted()
    numbered = NumberedNetwork.of(network, network.degrees())
    degrees = numbered.nodes.select("node", "degree")
    estimates = degrees.toDF("node", "core")
    total = None
    while True:
        previous_total = total
        estimates, total = materialize_with_scalar_metric(
            _compute_h_indexes(numbered, estimates), F.sum("core")
        )
        if total == previous_total:
            return numbered.named(degrees.join(estimates.hint("merge"), "node"))


def _compute_h_indexes(network: NumberedNetwork, estimates: DataFrame) -> DataFrame:
    # Pre-aggregate neighbours by estimate so a hub's window partition has one row per distinct
    # estimate, which is bounded by roughly the square root of the edge count.
    peers_per_estimate = (
        network.messages(estimates.withColumn("amount", F.lit(1)), tags=["core"])
        .groupBy("node", "core")
        .agg(F.sum("amount").alias("peers"))
    )
    cumulative_peers = F.sum("peers").over(
        Window.partitionBy("node").orderBy(F.desc("core"))
    )
    return (
        peers_per_estimate.select(
            "node", F.least("core", cumulative_peers).alias("supported")
        )
        .groupBy("node")
        .agg(F.max("supported").alias("core"))
    )
