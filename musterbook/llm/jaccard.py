"""Near-duplicate detection using an exact Jaccard self-join with vertical partitioning.

The globally ordered n-grams are partitioned into fragments (Rong et al., 2017). The overlap of two
documents is counted per fragment and summed per pair. Candidate pairs are pruned with prefix and
positional filters (Xiao et al., 2008), neither of which introduces false negatives.

A group of n near-duplicates has O(n^2) edges but needs only O(n) to be connected. Identical sets
are therefore collapsed into one node, and each node is first compared with a pivot: the node with
the highest `commonness` that shares one of its rare n-grams. A second pass compares only the pairs
that the first has not already grouped together.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.runtime import BATCH_BYTES, document_key, prepare_workers, workspace
from musterbook.llm.shingles import get_fragment_index, build_shingle_sets
from musterbook.operators.graph.components import connected_components
from musterbook.operators.graph.network import symmetrize_edges, relabel_edges
from musterbook.operators.joins import join_dimension, tiled_join
from musterbook.scratch import materialize

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8


class SimilarPairs(NamedTuple):
    """Classes of documents with identical shingle sets, and the similar pairs among them.

    Attributes:
        members: Maps each `doc_id` to its `class_id`.
        links: The `similarity` of each similar pair, with `class_a` < `class_b`.
    """

    members: DataFrame
    links: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least `threshold`.

    Each document is represented by its distinct shingles of `shingle_words` words, after splitting
    on ASCII whitespace and lowercasing A-Z. A shorter text forms a single shingle. A null or blank
    text has no shingles and matches nothing.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the group's smallest id)
    and `component_size`. Other columns are ignored. Rows that share an id are compared like any
    others. Null ids sort last, so `component_id` is null only if every id in the group is null.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, threshold, block_bytes)
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each group found by `group_near_duplicates`.

    All columns are preserved. Rows with the same id and text are deduplicated. Null and blank texts
    are kept once per id.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, threshold, block_bytes)
    canonical_keys = groups.filter(F.col("key") == F.col("first")).select("key")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.struct("*").alias("row"))
    keyed = rows.select(document_key().alias("key"), "row")
    return (
        keyed.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold: float = SIMILARITY_THRESHOLD,
    block_bytes: int = BATCH_BYTES,
) -> SimilarPairs:
    """Return every edge of the similarity graph underlying `group_near_duplicates`.

    Documents with identical shingle sets form one class. Rows without shingles are excluded, and
    duplicate rows are listed once. A group of n distinct near-duplicates has up to n^2 / 2 edges,
    so prefer `group_near_duplicates` when only the groups are needed.
    """
    exact_threshold = _to_fraction(threshold)
    with workspace(prepare_workers(docs.sparkSession)) as persist:
        shingle_sets = materialize(
            build_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
        )
        nodes = materialize(_get_linkable_nodes(shingle_sets))
        postings = materialize(
            _find_shared_postings(_build_prefix_postings(nodes, exact_threshold)).drop(
                "pivot"
            )
        )
        other_postings = postings.select(
            "ngram", F.struct("node", "size", "reach").alias("other")
        )
        candidates = tiled_join(postings, other_postings, ["ngram"]).filter(
            (F.col("node") < F.col("other.node")) & _passes_size_filter(F.col("other"))
        )
        edges = _links(
            candidates.select("node", F.col("other.node").alias("peer")),
            nodes,
            exact_threshold,
        )

        members = (
            shingle_sets.filter(F.col("size") > 0)
            .select("key.doc_id", "node")
            .distinct()
        )
        labels = materialize(
            members.groupBy("node").agg(F.min("doc_id").alias("label"))
        )
        endpoints = F.array_sort(F.array("node", "peer"))
        edges = relabel_edges(edges, labels).select(
            endpoints[0], endpoints[1], "similarity"
        )
        return SimilarPairs(
            persist(
                join_dimension(members, labels, "node").select(
                    "doc_id", F.col("label").alias("class_id")
                )
            ),
            persist(edges.toDF("class_a", "class_b", "similarity")),
        )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def _get_linkable_nodes(shingle_sets: DataFrame) -> DataFrame:
    return (
        shingle_sets.filter(F.size("segments") > 0).drop("key").dropDuplicates(["node"])
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `component_size` and canonical key (`first`)."""
    exact_threshold = _to_fraction(threshold)
    with workspace(prepare_workers(docs.sparkSession)) as persist:
        shingle_sets = materialize(
            build_shingle_sets(docs, shingle_words, exact_threshold, block_bytes)
        )
        components = _find_components(
            materialize(_get_linkable_nodes(shingle_sets)), exact_threshold
        )

        # Use the document key as the node for empty sets so they are not grouped as duplicates.
        node = F.when(F.col("size") > 0, F.col("node")).otherwise(
            F.to_json("key").cast("binary")
        )
        rows = shingle_sets.select(
            "key", F.col("size").alias("n_shingles"), node.alias("node")
        )
        rows = materialize(
            join_dimension(rows, components, "node", "left").select(
                "key", "n_shingles", F.coalesce("component", "node").alias("component")
            )
        )
        groups = rows.groupBy("component").agg(
            F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first"),
            F.count("*").alias("component_size"),
        )
        return persist(join_dimension(rows, groups, "component").drop("component"))


def _find_components(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected `component` of every `node` that has at least one edge."""
    postings = materialize(
        _find_shared_postings(_build_prefix_postings(nodes, threshold))
    )
    pivot_pairs = postings.filter(
        (F.col("node") != F.col("pivot.node")) & _passes_size_filter(F.col("pivot"))
    ).select("node", F.col("pivot.node").alias("peer"))
    pivot_edges = materialize(
        symmetrize_edges(_links(pivot_pairs, nodes, threshold), "node", "peer")
    )
    hubs = materialize(_assign_hubs(pivot_edges, nodes))
    remaining_edges = materialize(
        _links(_find_remaining_candidates(postings, hubs), nodes, threshold)
    )

    edges = pivot_edges.union(symmetrize_edges(remaining_edges, "node", "peer")).drop(
        "similarity"
    )
    labels = materialize(_with_hub_label(edges.select("node").distinct(), hubs))
    hub_edges = (
        relabel_edges(edges, labels).filter(F.col("node") != F.col("peer")).distinct()
    )
    hub_nodes = labels.select(F.col("label").alias("node")).distinct()
    components = connected_components(hub_nodes, hub_edges).withColumnRenamed(
        "node", "label"
    )
    return join_dimension(labels, components, "label").select("node", "component")


def _links(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Sum overlaps across fragments and keep pairs whose Jaccard similarity meets `threshold`."""
    pairs = materialize(pairs.distinct())
    segments = nodes.select(
        "node", "size", F.explode("segments").alias("segment")
    ).withColumn("fragment", get_fragment_index(F.col("segment")))
    peer_segments = segments.toDF("peer", "peer_size", "peer_segment", "fragment")
    segment_pairs = join_dimension(
        join_dimension(pairs, segments, "node"), peer_segments, ["peer", "fragment"]
    )
    overlaps = segment_pairs.groupBy("node", "peer", "size", "peer_size").agg(
        F.sum(F.size(F.array_intersect("segment", "peer_segment"))).alias("overlap")
    )
    union_size = F.col("size") + F.col("peer_size") - F.col("overlap")
    meets_threshold = (
        F.col("overlap") * threshold.denominator >= union_size * threshold.numerator
    )
    similarity = (F.col("overlap") / union_size).alias("similarity")
    return overlaps.filter(meets_threshold).select("node", "peer", similarity)


def _build_prefix_postings(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build postings for each node's prefix: n-grams that could be the rarest shared with a match.

    If `ngram` is the rarest shared n-gram, the overlap is bounded by the suffix starting at it.
    `reach` is the largest peer set size for which that overlap would still meet the threshold.
    """
    num = threshold.numerator
    denom = threshold.denominator
    shingle_sets = nodes.withColumn("ngrams", F.flatten("segments")).withColumn(
        "shared", F.size("ngrams")
    )
    min_overlap = F.expr(f"(size * {num} + {denom - 1}) div {denom}")
    prefix = F.slice("ngrams", 1, (F.col("shared") - min_overlap + 1).cast("int"))
    max_peer_size = F.expr(f"(bigint(shared - place) * {num + denom}) div {num} - size")
    return shingle_sets.select(
        "node",
        "size",
        "commonness",
        "shared",
        F.posexplode(prefix).alias("place", "ngram"),
    ).select("ngram", "node", "size", "commonness", max_peer_size.alias("reach"))


def _find_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that may have a match and add `pivot`, the n-gram's top one by `commonness`."""
    ngram_stats = postings.groupBy("ngram").agg(
        F.count("*").alias("count"),
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "best_case"
        ),
        F.max(F.struct("commonness", "node", "size", "reach")).alias("pivot"),
    )
    return (
        join_dimension(postings, ngram_stats.filter(F.col("count") > 1), "ngram")
        .filter(_passes_size_filter(F.col("best_case")))
        .select("ngram", "node", "size", "reach", "pivot")
    )


def _passes_size_filter(other: Column) -> Column:
    return (other["size"] <= F.col("reach")) & (F.col("size") <= other["reach"])


def _assign_hubs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node in `edges` with the highest-`commonness` node among itself and its peers."""
    candidates = edges.select("node", "peer").union(
        edges.select("node", "node").distinct()
    )
    scored = join_dimension(
        candidates, nodes.select(F.col("node").alias("peer"), "commonness"), "peer"
    )
    return scored.groupBy("node").agg(
        F.max(F.struct("commonness", "peer"))["peer"].alias("label")
    )


def _with_hub_label(df: DataFrame, hubs: DataFrame) -> DataFrame:
    return join_dimension(df, hubs, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _find_remaining_candidates(postings: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return candidate pairs from different hubs where neither node is the n-gram's pivot.

    One side of the join excludes the hub with the most postings for that n-gram, so members of
    that hub are never paired with each other.
    """
    postings = postings.filter(F.col("node") != F.col("pivot.node")).drop("pivot")
    postings = materialize(_with_hub_label(postings, hubs))
    multi_hub_ngrams = (
        postings.groupBy("ngram", "label")
        .count()
        .groupBy("ngram")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("major"),
            F.count("*").alias("hubs"),
        )
        .filter(F.col("hubs") > 1)
    )
    postings = materialize(
        join_dimension(postings, multi_hub_ngrams.drop("hubs"), "ngram")
    )
    minority_postings = postings.filter(F.col("label") != F.col("major")).select(
        "ngram", F.struct("node", "label", "size", "reach").alias("other")
    )
    return (
        tiled_join(minority_postings, postings.drop("major"), ["ngram"])
        .filter(
            (F.col("label") != F.col("other.label"))
            & _passes_size_filter(F.col("other"))
        )
        .select(F.least("node", "other.node"), F.greatest("node", "other.node"))
        .toDF("node", "peer")
    )
