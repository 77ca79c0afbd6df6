"""Brute-force reference implementations of the operators, over `(id, value)` pairs."""

import math
import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size):
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return {tuple(tokens[start : start + size]) for start in starts}


def jaccard_groups(docs, size, threshold):
    """Return `(id, shingle count, minimum id in the component)` by comparing all pairs."""
    sets = {doc_id: shingles(text, size) for doc_id, text in docs}
    min_similarity = Fraction(str(threshold))
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= min_similarity * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def remove_repeated_spans(docs, size):
    """Map each id to the words left after removing every previously seen window."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(docs):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - size + 1):
            window = " ".join(tokens[start : start + size])
            if window in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        words_by_id[doc_id] = [
            word for index, word in enumerate(tokens) if index not in removed
        ]
    return words_by_id


def top_inner_products(queries, vectors, k, scale=64):
    """Return the top-k `(query, rank, id, score)` rows using arbitrary-precision integers."""
    queries, vectors = (
        {vec_id: [math.floor(scale * x) for x in vector] for vec_id, vector in rows}
        for rows in (queries, vectors)
    )
    results = []
    for query_id, query in queries.items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def nearest_neighbours(queries, vectors, k):
    """Return the k nearest `(query, rank, id, distance)` rows by exhaustive search."""
    by_dimension = defaultdict(dict)
    for vec_id, vector in vectors:
        by_dimension[len(vector)][vec_id] = vector
    spaces = {
        dim: (list(rows), np.array([*rows.values()]))
        for dim, rows in by_dimension.items()
    }
    results = []
    for query_id, query in queries:
        vec_ids, matrix = spaces[len(query)]
        distances = np.linalg.norm(matrix - np.array(query), axis=1).tolist()
        ranking = sorted(
            pair for pair in zip(distances, vec_ids) if pair[1] != query_id
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranking[:k], 1)
        ]
    return results


def lcs_length(left, right):
    """Return the longest common subsequence length using the full dynamic programming table."""
    table = defaultdict(int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            table[i, j] = max(
                table[i - 1, j], table[i, j - 1], table[i - 1, j - 1] + (a == b)
            )
    return table[len(left) - 1, len(right) - 1]


def best_fit_loads(lengths, capacity):
    """Return the sorted bin loads from best-fit bin packing."""
    loads = []
    for length in lengths:
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)
