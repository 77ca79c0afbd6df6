"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.graph.network import Network
from musterbook.scratch import materialize, materialize_counted

LEVELS_PER_TABLE = 16


def find_shortest_paths(network: Network, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, its `hops`, and its smallest predecessor `via`.

    The search runs until the frontier is empty, with no depth limit.
    """
    network = network.stored()
    null_node = F.lit(None).cast(sources.schema["node"].dataType)
    frontier, frontier_size = materialize_counted(
        sources.select("node", F.lit(0).alias("hops"), null_node.alias("via"))
    )
    visited = frontier
    previous_frontier = frontier
    hops = 0
    while frontier_size:
        hops += 1
        # In an undirected network, an edge leads back at most one level.
        recently_visited = frontier.union(previous_frontier)
        unvisited = network.neighbours(frontier).join(
            recently_visited, "node", "left_anti"
        )
        previous_frontier = frontier
        frontier, frontier_size = materialize_counted(
            unvisited.select(
                "node", F.lit(hops).alias("hops"), F.col("peer").alias("via")
            )
        )
        visited = visited.union(frontier)
        if hops % LEVELS_PER_TABLE == 0:
            visited = materialize(visited)
    return visited
