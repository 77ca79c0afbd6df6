"""Weighted PageRank with a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.graph.network import Network
from musterbook.operators.graph.numbered import NumberedNetwork
from musterbook.scratch import materialize_with_scalar_metric

MAX_STEPS = 200


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Return `node`, `degree` and `rank` for every non-isolated node. Ranks average 1.

    Once the maximum residual is at most `tolerance` times (1 - `damping`), every rank is within
    that relative tolerance of the exact solution. The edges are undirected, so the eigenvalues
    are real, and Chebyshev acceleration needs about a third as many steps as power iteration.
    """
    rank = F.col("rank")
    previous_rank = F.col("earlier")
    target_rank = F.col("target")
    numbered = NumberedNetwork.of(network, network.strengths())
    state = numbered.nodes.withColumns({"rank": F.lit(1.0), "earlier": F.lit(1.0)})
    momentum = 2.0
    for step in range(MAX_STEPS):
        state, residual = materialize_with_scalar_metric(
            _with_target_ranks(numbered, state, damping),
            F.max(F.abs(target_rank - rank)),
        )
        if residual <= tolerance * (1 - damping):
            ranks = numbered.named(state.select("node", target_rank.alias("rank")))
            return network.degrees().join(ranks, "node")
        if step == 0:
            state = state.withColumn("rank", target_rank)
        else:
            momentum = 1 / (1 - damping**2 * momentum / 4)
            state = state.withColumns(
                {
                    "rank": previous_rank + momentum * (target_rank - previous_rank),
                    "earlier": rank,
                }
            )
    raise RuntimeError(f"PageRank did not converge in {MAX_STEPS} steps.")


def _with_target_ranks(
    network: NumberedNetwork, state: DataFrame, damping: float
) -> DataFrame:
    """Add `target`, each node's rank after one PageRank update from its peers' ranks."""
    state_columns = ["strength", "rank", "earlier"]
    contributions = state.select(
        "node", (F.col("rank") / F.col("strength")).alias("amount")
    )
    # Shuffle the state together with the messages to avoid joining it back.
    return (
        network.messages(contributions)
        .unionByName(state.select("node", *state_columns), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in state_columns),
            (1 - damping + damping * F.sum("amount")).alias("target"),
        )
    )
