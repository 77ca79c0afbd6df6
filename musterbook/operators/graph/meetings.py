"""Co-occurrence counts that avoid enumerating all pairs of a large group.

Users co-occur in channels, servers share members, and games share players. Almost all such
groups are small, and their pairs cost a bounded multiple of the input. The rest are *large
groups* (crowds): a stage with thousands of listeners, or an account that is on every server.
Nodes that belong to exactly the same large groups form a *cohort*, and co-occurrences in large
groups are counted between cohorts. A group of a million nodes whose membership never changes
then collapses to one row, and the counts remain exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.times import truncate_to_week
from musterbook.operators.graph.network import Network, symmetrize_edges
from musterbook.operators.joins import (
    TILE_ROWS,
    join_dimension,
    repartition_by_keys,
    get_shuffle_partition_count,
    tiled_join,
)
from musterbook.operators.presence import repartition_packed, sightings, pack_timestamps
from musterbook.scratch import materialize, materialize_counted

LARGE_GROUP_THRESHOLD = 128
# Maximum number of memberships for one place and week that are collected into a single row.
ROOM_ROWS = 50_000
ROOM_LOTS = 4096


def build_co_occurrence_network(
    df: DataFrame,
    node: str,
    occasion: Sequence[str],
    place: Sequence[str] = (),
    crowd_rows: int = LARGE_GROUP_THRESHOLD,
) -> Network:
    """Build a network linking the values of column `node` that share an occasion and place.

    An edge's weight is its number of distinct occasions, so co-occurring in two places at once
    counts once. If the occasion includes `datetime`, `last_met` is the latest shared timestamp.
    Groups of more than about `crowd_rows` rows are treated as large; this threshold affects only
    performance, never the edges. No column may contain nulls.
    """
    group = [*occasion, *place]
    memberships = df.select(F.col(node).alias("node"), *group)
    has_timestamp = "datetime" in occasion
    small_group_pairs, large_group_members = (
        _split_recurring_by_group_size if has_timestamp else _split_by_group_size
    )(memberships, group, crowd_rows)
    timestamp = F.col("datetime") if has_timestamp else F.lit(None).cast("timestamp")
    last_met = F.max(timestamp).alias("last_met")
    weight = F.count_distinct(*occasion) if place else F.count("*")
    agg_exprs = [weight.alias("weight"), last_met]

    if large_group_members is None:
        small_group_pairs = (
            _partition_by_pair(small_group_pairs, occasion)
            if has_timestamp
            else small_group_pairs
        )
        weight = _polls(occasion) if has_timestamp and place else weight
        pairs = small_group_pairs.groupBy("node", "peer").agg(
            weight.alias("weight"), last_met
        )
        return Network.without_cohorts(
            materialize(symmetrize_edges(pairs, "node", "peer"))
        )

    small_group_pairs = (
        sightings(small_group_pairs) if has_timestamp else small_group_pairs
    )
    cohorts = materialize(_assign_cohorts(large_group_members, occasion, group))
    large_group_pairs = _find_shared_large_groups(
        small_group_pairs.select("node", "peer").distinct(),
        large_group_members,
        cohorts,
        group,
    )
    co_occurrences = small_group_pairs.unionByName(
        large_group_pairs.withColumn("in_crowd", F.lit(True)), allowMissingColumns=True
    )
    if has_timestamp:
        weight = _polls(occasion)
        large_group_weight = _polls(occasion, F.col("in_crowd"))
    else:
        co_occurrences = co_occurrences.groupBy("node", "peer", *occasion).agg(
            F.bool_or("in_crowd").alias("in_crowd")
        )
        weight = F.count("*")
        large_group_weight = F.count_if("in_crowd")
    pairs = co_occurrences.groupBy("node", "peer").agg(
        weight.alias("weight"), last_met, large_group_weight.alias("crowd_weight")
    )
    return Network(
        materialize(symmetrize_edges(pairs, "node", "peer")),
        cohorts,
        partial(_build_cohort_pairs, large_group_members, group=group, tally=agg_exprs),
        _LargeGroupAggregator(large_group_members, cohorts, occasion, group),
    )


@dataclass(frozen=True)
class _LargeGroupAggregator:
    """Sums node values per large group and joins them back, linear in the memberships (`seats`)."""

    seats: DataFrame
    cohorts: DataFrame
    occasion: Sequence[str]
    group: Sequence[str]

    def messages(self, outgoing: DataFrame, tags: Sequence[str]) -> DataFrame:
        amount = F.sum("amount").alias("amount")
        grouped = (
            join_dimension(self.seats, outgoing, "node")
            .groupBy(*self.group, *tags)
            .agg(amount)
        )
        incoming = join_dimension(self.seats, grouped, self.group).select(
            "node", *tags, "amount"
        )
        if self._parties is None:
            return incoming
        members, overcounts = self._parties
        grouped = join_dimension(members, outgoing, "node").groupBy(
            F.col("party").alias("peer"), *tags
        )
        corrections = (
            join_dimension(overcounts, grouped.agg(amount), "peer")
            .groupBy("party", *tags)
            .agg(F.sum(-F.col("surplus") * F.col("amount")).alias("amount"))
        )
        return incoming.union(
            join_dimension(members, corrections, "party").select(
                "node", *tags, "amount"
            )
        )

    def reach(self) -> DataFrame:
        # Embed each cohort's size in its key so that pairs can be summed within their tiles.
        cohort_sizes = self.cohorts.groupBy("cohort").count()
        representatives = cohort_sizes.select(
            F.struct("cohort", "count"), "cohort"
        ).toDF("cohort", "node")
        return (
            _aggregate_representative_pairs(
                self.seats, representatives, self.group, [F.count("*").alias("weight")]
            )
            .groupBy(F.col("cohort.cohort").alias("cohort"))
            .agg(F.sum("peer_cohort.count").alias("reach"))
        )

    @cached_property
    def _parties(self) -> tuple[DataFrame, DataFrame] | None:
        """The overcount correction, if any, for nodes sharing several large groups on one occasion.

        A *party* is the set of nodes in the same two or more large groups at once. Returns each
        `node` with its `party`, and each `party` and `peer` with their `surplus`: the number of
        large groups they share beyond the first.
        """
        members, count = materialize_counted(
            self.seats.groupBy("node", *self.occasion)
            .agg(fingerprint(*self.group).alias("party"), F.count("*").alias("crowds"))
            .filter(F.col("crowds") > 1)
        )
        if not count:
            return None
        memberships = self.seats.join(members, ["node", *self.occasion]).select(
            "party", *self.group
        )
        overlap_network = build_co_occurrence_network(
            materialize(memberships.distinct()), "party", self.group
        ).at_least(2)
        self_loops = members.select("party", "party", F.col("crowds") - 1).distinct()
        overcounts = (
            overlap_network.links()
            .select("node", "peer", F.col("weight") - 1)
            .union(self_loops)
        )
        overcounts = materialize(overcounts.toDF("party", "peer", "surplus"))
        return members.select("node", "party"), overcounts


def fingerprint(*columns: str) -> Column:
    """Aggregate any number of distinct rows into an order-independent 128-bit hash."""
    return F.concat_ws(
        "-", *(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *columns))) for seed in (1, 2))
    )


def _polls(occasion: Sequence[str], counts: Column | bool = True) -> Column:
    """Count distinct timestamped occasions where `counts` is true, shuffling arrays, not rows."""
    occasion_key = F.struct(*occasion) if len(occasion) > 1 else F.col("datetime")
    return F.size(F.collect_set(F.when(F.lit(counts), occasion_key))).cast("long")


def _find_large_groups(df: DataFrame, group: Sequence[str], size: int) -> DataFrame:
    return df.groupBy(*group).count().filter(F.col("count") > size).drop("count")


def _split_by_group_size(
    seats: DataFrame, group: Sequence[str], crowd_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs in small groups and the distinct memberships of large groups, if any."""
    large_groups, count = materialize_counted(
        _find_large_groups(seats, group, crowd_rows)
    )
    if not count:
        return _build_small_group_pairs(seats, group), None
    seats = materialize(seats.distinct())
    small_group_pairs = _build_small_group_pairs(
        join_dimension(seats, large_groups, group, "left_anti"), group
    )
    return materialize(small_group_pairs), materialize(
        join_dimension(seats, large_groups, group, "left_semi")
    )


def _split_recurring_by_group_size(
    seats: DataFrame, group: Sequence[str], crowd_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Like `_split_by_group_size`, for memberships that recur across polls.

    Pairs are returned in `pack_timestamps` format. A *window* is one week of one place. Unskewed
    windows are shuffled as a single row, and skewed windows as one row per node.
    """
    window_keys = [*(name for name in group if name != "datetime"), "week"]
    seats = seats.withColumn("week", truncate_to_week())
    may_be_skewed = _build_skew_predicate(seats, window_keys, crowd_rows)
    if may_be_skewed is None:
        return _find_shared_timestamps(seats, window_keys), None
    unskewed_pairs = _find_shared_timestamps(seats.filter(~may_be_skewed), window_keys)
    packed = materialize(
        pack_timestamps(seats.filter(may_be_skewed), "node", *window_keys)
    )

    def build_packed_pairs(small_group_members: DataFrame) -> DataFrame:
        pairs_by_poll = _build_small_group_pairs(
            sightings(repartition_packed(small_group_members, *window_keys)),
            [*window_keys, "datetime"],
        )
        return materialize(
            unskewed_pairs.unionByName(
                pack_timestamps(pairs_by_poll, "node", "peer", *window_keys)
            )
        )

    # Only a window with more than `crowd_rows` nodes can contain a large group.
    large_windows, count = materialize_counted(
        _find_large_groups(packed, window_keys, crowd_rows)
    )
    if count:
        candidates = sightings(
            join_dimension(packed, large_windows, window_keys, "left_semi")
        )
        large_groups = pack_timestamps(
            _find_large_groups(candidates, [*window_keys, "datetime"], crowd_rows),
            *window_keys,
        )
        large_groups, count = materialize_counted(
            large_groups.withColumnRenamed("stamps", "crowded")
        )
    if not count:
        return build_packed_pairs(packed), None
    packed = join_dimension(packed, large_groups, window_keys, "left")
    large_group_timestamps = F.coalesce("crowded", F.array())
    small_group_members = packed.withColumn(
        "stamps", F.array_except("stamps", large_group_timestamps)
    )
    small_group_pairs = build_packed_pairs(
        small_group_members.filter(F.size("stamps") > 0)
    )
    large_group_members = sightings(
        packed.withColumn("stamps", F.array_intersect("stamps", large_group_timestamps))
    )
    return small_group_pairs, materialize(large_group_members.select("node", *group))


def _build_skew_predicate(
    seats: DataFrame, window_keys: Sequence[str], max_nodes: int
) -> Column | None:
    """Return a predicate matching windows with too many rows or nodes, or None if there are none.

    The predicate lists hash buckets, so it is short and needs no join. It only chooses between two
    exact pairing strategies, so approximate node counts and bucket collisions are harmless.
    """
    window_hash = F.xxhash64(*window_keys)
    is_skewed = (F.approx_count_distinct("node", 0.08) > max_nodes) | (
        F.count("*") > ROOM_ROWS
    )
    windows = seats.groupBy(window_hash.alias("hash")).agg(is_skewed.alias("is_busy"))
    skewed_buckets = (
        windows.filter("is_busy")
        .select(F.collect_set(F.pmod("hash", ROOM_LOTS)))
        .first()[0]
    )
    return (
        F.pmod(window_hash, ROOM_LOTS).isin(skewed_buckets) if skewed_buckets else None
    )


def _find_shared_timestamps(seats: DataFrame, window_keys: Sequence[str]) -> DataFrame:
    """Return the `stamps` shared by each `node` < `peer` pair, in windows known to be unskewed."""

    def pack_node_timestamps(node: Column) -> Column:
        timestamps = F.filter("stamps", lambda _, index: F.get("nodes", index) == node)
        return F.struct(
            node.alias("node"),
            F.sort_array(F.array_distinct(timestamps)).alias("stamps"),
        )

    # Parallel arrays collected from sorted rows consist of runs and compress to a few bytes per
    # membership. Sort by the hash first because long IDs with a common prefix are slow to sort.
    keys = ["room_hash", *window_keys]
    windows = (
        seats.withColumn("room_hash", F.hash(*window_keys))
        .sortWithinPartitions(*keys, "node", "datetime")
        .groupBy(*keys)
        .agg(
            F.collect_list("node").alias("nodes"),
            F.collect_list("datetime").alias("stamps"),
        )
        .withColumn(
            "members",
            F.transform(F.sort_array(F.array_distinct("nodes")), pack_node_timestamps),
        )
    )
    shared_timestamps = F.array_intersect("node.stamps", "peer.stamps")
    return (
        _explode_member_pairs(windows, window_keys)
        .filter(F.arrays_overlap("node.stamps", "peer.stamps"))
        .select(
            *window_keys,
            "node.node",
            F.col("peer.node").alias("peer"),
            shared_timestamps.alias("stamps"),
        )
    )


def _partition_by_pair(packed_pairs: DataFrame, occasion: Sequence[str]) -> DataFrame:
    """Repartition by pair and explode the packed timestamps into one row per co-occurrence.

    Range partitioning keeps a node's edges together while still spreading a hub over many tasks.
    """
    columns = [
        "node",
        "peer",
        *(name for name in occasion if name != "datetime"),
        "stamps",
    ]
    return sightings(
        repartition_packed(
            packed_pairs.select(*columns), "node", "peer", in_ranges=True
        )
    )


def _build_small_group_pairs(seats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return all pairs, with `node` < `peer`, in groups that are known to be small."""
    members = F.sort_array(F.collect_set("node")).alias("members")
    return _explode_member_pairs(seats.groupBy(*group).agg(members), group)


def _explode_member_pairs(groups: DataFrame, group: Sequence[str]) -> DataFrame:
    """Pair each `node` in a group's `members` array with every `peer` that follows it."""
    members = F.col("members")
    later_members = F.slice(members, F.col("index") + 2, F.size(members))
    nodes = groups.select(*group, members, F.posexplode(members).alias("index", "node"))
    return nodes.select(*group, "node", F.explode(later_members).alias("peer"))


def _assign_cohorts(
    crowd_seats: DataFrame, occasion: Sequence[str], group: Sequence[str]
) -> DataFrame:
    fingerprints = crowd_seats.groupBy("node").agg(
        fingerprint(*group).alias("crowds"),
        F.count_distinct(*occasion).alias("cohort_weight"),
    )
    cohort_ids = fingerprints.groupBy("crowds").agg(F.min("node").alias("cohort"))
    return join_dimension(fingerprints, cohort_ids, "crowds").select(
        "node", "cohort", "cohort_weight"
    )


def _build_cohort_pairs(
    crowd_seats: DataFrame,
    cohorts: DataFrame,
    group: Sequence[str],
    tally: Sequence[Column],
) -> DataFrame:
    """Build the edges between `cohorts`, representing each cohort by its smallest node."""
    representatives = cohorts.select("cohort", F.col("cohort").alias("node")).distinct()
    return _aggregate_representative_pairs(crowd_seats, representatives, group, tally)


def _aggregate_representative_pairs(
    crowd_seats: DataFrame,
    representatives: DataFrame,
    group: Sequence[str],
    tally: Sequence[Column],
) -> DataFrame:
    """Aggregate the large groups shared by each pair of cohorts, as a blocked matrix product.

    Cohorts are hashed into blocks, and each tile receives the memberships of two blocks. All
    co-occurrences of two cohorts are then counted in one task, so only memberships are shuffled,
    and no task holds more than a slice of any large group.
    """
    memberships = materialize(
        join_dimension(crowd_seats, representatives, "node").select("cohort", *group)
    )
    max_group_size = (
        memberships.groupBy(*group).count().agg(F.max("count")).first()[0] or 1
    )
    num_partitions = get_shuffle_partition_count(memberships)
    num_blocks = min(
        max_group_size, max(max_group_size // TILE_ROWS, 3 * isqrt(num_partitions))
    )

    block = F.pmod(F.hash("cohort"), num_blocks)
    low = F.least(block, "other_band")
    high = F.greatest(block, "other_band")
    pairs = (
        memberships.withColumn(
            "other_band", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
        .repartitionById(num_partitions, "tile")
        .groupBy("tile", (low == high).alias("is_one_band"), *group)
        .agg(
            F.collect_list(F.when(block == low, F.col("cohort"))).alias("cohorts"),
            F.collect_list(F.when(block == high, F.col("cohort"))).alias("peers"),
        )
        .withColumn("cohort", F.explode("cohorts"))
        .withColumn("peer_cohort", F.explode("peers"))
        .filter(~F.col("is_one_band") | (F.col("cohort") <= F.col("peer_cohort")))
        .groupBy("tile", "cohort", "peer_cohort")
        .agg(*tally)
    )
    return symmetrize_edges(pairs.drop("tile"), "cohort", "peer_cohort")


def _find_shared_large_groups(
    pairs: DataFrame, crowd_seats: DataFrame, cohorts: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Find the large groups each pair shares, joining from the node with fewer of them."""
    cohort_weights = cohorts.select("node", "cohort_weight")
    pairs = join_dimension(pairs, cohort_weights.toDF("node", "node_crowds"), "node")
    pairs = join_dimension(pairs, cohort_weights.toDF("peer", "peer_crowds"), "peer")
    endpoints = F.when(
        F.col("node_crowds") <= F.col("peer_crowds"), F.array("node", "peer")
    )
    endpoints = endpoints.otherwise(F.array("peer", "node"))
    candidates = tiled_join(
        materialize(
            pairs.select(endpoints[0].alias("node"), endpoints[1].alias("peer"))
        ),
        crowd_seats,
        ["node"],
    )
    peer_memberships = crowd_seats.withColumnRenamed("node", "peer")
    return join_dimension(
        candidates, peer_memberships, ["peer", *group], "left_semi"
    ).withColumns({"node": F.least("node", "peer"), "peer": F.greatest("node", "peer")})
