"""Build a shard's k-NN graph with NN-descent (Dong, Charikar and Li, 2011) and search it.

A neighbour of a neighbour is likely to be a neighbour. Each iteration runs a local join: it compares
a node's forward and reverse neighbours pairwise, and a pair becomes a candidate edge if it is closer
than the source node's current farthest neighbour. Nodes are row indices into the shard's vectors.
"""

from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import distinct, concat_ranges, run_offsets, run_start_mask
from musterbook.llm.runtime import get_partition_count

# Each node is initialised with its nearest neighbours from two random groups of this size.
INITIAL_GROUP_SIZE = 256
# Fraction of the beam expanded in each search hop.
BEAM_EXPANSION_FRACTION = 1 / 8

_PAIR_BATCH_SIZE = 1 << 16
_COMPONENT_BATCH_SIZE = 1 << 17
_EMPTY_SLOT = np.iinfo(np.int64).max


class _Edges(NamedTuple):
    node: np.ndarray
    peer: np.ndarray
    distance: np.ndarray
    is_new: np.ndarray


def build_neighbour_graph(
    vectors: np.ndarray, degree: int, max_steps: int, min_change: float
) -> np.ndarray:
    """Return an adjacency array with `2 * degree` links per node, padded with self-loops.

    Each row holds the node's `degree` approximate nearest neighbours and its closest reverse
    neighbours. Iteration stops when a step updates at most a `min_change` fraction of all edges, or
    after `max_steps`.
    """
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    # Use two independent groupings, because one alone would leave the groups disconnected.
    shape = get_partition_count(num_nodes, INITIAL_GROUP_SIZE), min(
        num_nodes, INITIAL_GROUP_SIZE
    )
    groups = np.vstack([np.resize(rng.permutation(num_nodes), shape) for _ in range(2)])
    edges = _Edges(*(np.zeros(0, dtype) for dtype in (int, int, float, bool)))
    edges = _refine_edges(edges, groups, np.ones(groups.shape, bool), vectors, degree)
    for _ in range(max_steps):
        if np.count_nonzero(edges.is_new) <= min_change * num_nodes * degree:
            break
        # Resample on each step so that every incoming edge of a hub node can be selected.
        groups, is_new = _select_candidate_neighbours(
            edges, rng.random(len(edges.node)), num_nodes, degree
        )
        edges = _refine_edges(edges, groups, is_new, vectors, degree)
    return _select_candidate_neighbours(edges, edges.distance, num_nodes, degree)[0]


def beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and node indices for the `beam_width` nearest nodes found for each query.

    Starting from `entry_nodes`, each query expands the nearest unvisited nodes in its beam until
    none remain.
    """
    num_nodes = len(vectors)
    nodes_per_hop = np.ceil(beam_width * BEAM_EXPANSION_FRACTION)
    # Each beam slot bit-packs a distance, a node index and a visited flag (the lowest bit).
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    seen = np.zeros(len(queries) * num_nodes, bool)
    query_idx = np.arange(len(queries))
    frontier = entry_nodes
    while len(query_idx):
        pairs = (query_idx[:, None] * num_nodes + frontier).ravel()
        pairs = distinct(pairs[~seen[pairs]])
        seen[pairs] = True
        query_idx, node_idx = np.divmod(pairs, num_nodes)
        candidates = (
            _to_sort_keys(_squared_distances(vectors, node_idx, queries, query_idx))
            << 32
            | node_idx << 1
        )
        is_nearer = candidates < beams[query_idx, -1]
        query_idx, slot = query_idx[is_nearer], _positions_within_group(
            query_idx[is_nearer]
        )
        new_entries = np.full((len(queries), slot.max(initial=0) + 1), _EMPTY_SLOT)
        new_entries[query_idx, slot] = candidates[is_nearer]
        beams = np.sort(np.hstack([beams, new_entries]))[:, :beam_width]
        unvisited = beams & 1 == 0
        query_idx, slot = np.nonzero(
            unvisited & (unvisited.cumsum(axis=1) <= nodes_per_hop)
        )
        beams[query_idx, slot] |= 1
        frontier = links[(beams[query_idx, slot] & 0xFFFFFFFF) >> 1]
    query_idx, slot = np.nonzero(beams != _EMPTY_SLOT)
    return query_idx, (beams[query_idx, slot] & 0xFFFFFFFF) >> 1


def _squared_distances(
    vectors: np.ndarray,
    node_idx: np.ndarray,
    queries: np.ndarray,
    query_idx: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(node_idx))
    batch_size = get_partition_count(_COMPONENT_BATCH_SIZE, vectors.shape[1])
    for start in range(0, len(node_idx), batch_size):
        batch = slice(start, start + batch_size)
        diffs = vectors.take(node_idx[batch], axis=0)
        diffs -= queries.take(query_idx[batch], axis=0)
        distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Return the top 31 bits of each double as an order-preserving key, clamping negatives to 0."""
    return np.maximum(values.view(np.int64), 0) >> 32


def _positions_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal `group_ids`."""
    return concat_ranges(0, np.diff(run_offsets(group_ids)))


def _smallest_k_per_group(
    group_ids: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` smallest values per group, ordered by group and then value."""
    order = np.argsort(group_ids << 32 | _to_sort_keys(values))
    return order[_positions_within_group(group_ids[order]) < k]


def _select_candidate_neighbours(
    edges: _Edges, priorities: np.ndarray, num_nodes: int, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return peers and `is_new` flags for each node's outgoing and up to `degree` incoming edges."""
    peers = np.repeat(np.arange(num_nodes)[:, None], 2 * degree, axis=1)
    is_new = np.zeros(peers.shape, bool)
    outgoing = edges.node, _positions_within_group(edges.node)
    peers[outgoing], is_new[outgoing] = edges.peer, edges.is_new
    selected = _smallest_k_per_group(edges.peer, priorities, degree)
    incoming = edges.peer[selected], degree + _positions_within_group(
        edges.peer[selected]
    )
    peers[incoming], is_new[incoming] = edges.node[selected], edges.is_new[selected]
    return peers, is_new


def _refine_edges(
    edges: _Edges,
    groups: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    degree: int,
) -> _Edges:
    """Return each node's `degree` shortest edges from `edges` and the pairs within `groups`."""
    max_distances = np.full(len(vectors), np.inf)
    is_last = _positions_within_group(edges.node) == degree - 1
    max_distances[edges.node[is_last]] = edges.distance[is_last]
    num_batches = min(
        len(groups),
        get_partition_count(groups.size * groups.shape[1], _PAIR_BATCH_SIZE),
    )
    candidates = [
        _find_candidate_pairs(*batch, vectors, max_distances, degree)
        for batch in zip(
            np.array_split(groups, num_batches), np.array_split(is_new, num_batches)
        )
    ]
    node, peer, distance = map(np.concatenate, zip(edges[:3], *candidates))
    is_candidate = np.arange(len(node)) >= len(edges.node)
    order = np.argsort(node << 32 | peer << 1 | is_candidate)
    unique_indices = order[run_start_mask(node[order], peer[order])]
    top_indices = unique_indices[
        _smallest_k_per_group(node[unique_indices], distance[unique_indices], degree)
    ]
    return _Edges(
        node[top_indices],
        peer[top_indices],
        distance[top_indices],
        is_candidate[top_indices],
    )


def _find_candidate_pairs(
    groups: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    max_distances: np.ndarray,
    degree: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, peer and squared distance of candidate edges within equal-sized groups.

    Pairs in which neither member is new are skipped because they have already been compared. A node
    can use at most `degree` candidates, so the rest may be pruned.
    """
    points = vectors[groups].astype(np.float64)
    points -= points.mean(axis=1, keepdims=True)
    distances = points @ points.transpose(0, 2, 1)
    squared_norms = distances.diagonal(axis1=1, axis2=2).copy()
    distances *= -2
    distances += squared_norms[:, :, None]
    distances += squared_norms[:, None, :]
    distances[groups[:, :, None] == groups[:, None, :]] = np.inf
    is_candidate = (distances < max_distances[groups][:, :, None]) & (
        is_new[:, :, None] | is_new[:, None, :]
    )
    if np.count_nonzero(is_candidate) > degree * groups.size:
        is_candidate &= (
            distances <= np.partition(distances, degree - 1)[:, :, degree - 1 : degree]
        )
    group_idx, node_pos, peer_pos = np.unravel_index(
        np.flatnonzero(is_candidate), is_candidate.shape
    )
    return (
        groups[group_idx, node_pos],
        groups[group_idx, peer_pos],
        distances[group_idx, node_pos, peer_pos],
    )
