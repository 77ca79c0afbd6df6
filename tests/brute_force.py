"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import numpy as np


def count_cooccurrences(seats):
    """Map each ordered node pair to the events where it co-occurs, given `(node, event, location)`."""
    groups = defaultdict(set)
    events_by_pair = defaultdict(set)
    for node, event, location in seats:
        groups[event, location].add(node)
    for (event, _), members in groups.items():
        for pair in permutations(members, 2):
            events_by_pair[pair].add(event)
    return events_by_pair


def weights(seats, min_weight=1):
    """Return `{node: {neighbor: weight}}` for edges with a weight of at least `min_weight`."""
    graph = defaultdict(dict)
    for (node, neighbor), events in count_cooccurrences(seats).items():
        if len(events) >= min_weight:
            graph[node][neighbor] = len(events)
    return dict(graph)


def hops(graph, source):
    """Run BFS from `source`; return `{node: (distance, smallest predecessor)}` for reachable nodes."""
    paths, frontier = {source: (0, None)}, [source]
    while frontier:
        visited = set(paths)
        for node in sorted(frontier):
            for neighbor in graph.get(node, ()):
                paths.setdefault(neighbor, (paths[node][0] + 1, node))
        frontier = paths.keys() - visited
    return paths


def components(graph, nodes):
    """Return `(node, smallest node in its connected component, component size)` for each node."""
    rows, unvisited = [], set(nodes)
    while unvisited:
        members = hops(graph, min(unvisited))
        rows += [(node, min(unvisited), len(members)) for node in members]
        unvisited -= members.keys()
    return rows


def cores(graph):
    """Compute k-core numbers by repeatedly removing a node of minimum degree."""
    remaining = {node: set(neighbors) for node, neighbors in graph.items()}
    core_numbers, k = {}, 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].remove(node)
    return core_numbers


def pagerank(graph):
    """Compute PageRank by solving its linear system directly."""
    nodes = list(graph)
    matrix = np.array(
        [[graph[node].get(neighbor, 0) for neighbor in nodes] for node in nodes]
    )
    system = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15))))


def modularity(graph, community_by_node):
    volumes, internal_weight = Counter(), 0
    for node, neighbors in graph.items():
        volumes[community_by_node[node]] += sum(neighbors.values())
        internal_weight += sum(
            w
            for neighbor, w in neighbors.items()
            if community_by_node[neighbor] == community_by_node[node]
        )
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def frequent_itemsets(baskets, sizes, min_support):
    counts = Counter()
    for basket, size in product(baskets, sizes):
        counts.update(combinations(sorted(basket), size))
    return {
        itemset: support
        for itemset, support in counts.items()
        if support >= min_support
    }
