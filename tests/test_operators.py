"""Compare general-purpose operators with plain Python results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from musterbook.operators import periods
from musterbook.operators.joins import join_dimension, tiled_join
from musterbook.operators.presence import count_polls
from musterbook.operators.ranking import add_global_rank, top_n_per_group
from musterbook.operators.timelines import as_of_join, count_rolling_distinct
from tests.support import (
    at,
    to_multiset,
    columns,
    final_plan,
    make_dataframe,
    parse_date,
    sighting,
    values,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_allows_aqe_skew_join_with_aggregated_dimension(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    id_col = F.col("id")
    facts_df = spark.range(90_000).withColumn(
        "key", F.when(id_col % 3 > 0, id_col % 500).otherwise(0)
    )
    totals_df = facts_df.filter(F.col("key") != 7).groupBy("key").count()
    assert "skew=true" in final_plan(join_dimension(facts_df, totals_df, "key", how))


def test_join_dimension_matches_null_keys(spark):
    facts_df = columns(spark, key=["a", None, ""])
    dimension_df = columns(spark, key=[None, "b"], n=[1, 2])
    assert to_multiset(
        join_dimension(facts_df, dimension_df, "key", "left")
    ) == to_multiset([("a", None), (None, 1), ("", None)])


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = columns(spark, key=["hot"] * 40 + ["cold", "left only"], a=range(42))
    right_df = columns(spark, key=["hot"] * 30 + ["cold", "cold"], b=[*range(31), 30])
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    rows_per_partition = to_multiset(
        joined_df.select(F.spark_partition_id().alias("task"))
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [F.desc("id")], 2)
    assert to_multiset(top_df) == to_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "2, Partial" in final_plan(top_df)


def test_global_rank_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = add_global_rank(spark.range(500), "rank", [F.desc("id")])
    assert to_multiset(ranked_df) == to_multiset((i, 500 - i) for i in range(500))


def test_as_of_join_matches_latest_state_at_or_before_each_event(spark):
    events_df = columns(spark, key="aaab", datetime=[1, 5, 9, 9])
    states_df = columns(
        spark, key="aaac", since=[5, 7, 10, 1], value=["x", None, "z", "other"]
    )
    assert to_multiset(
        as_of_join(events_df, states_df, ["key"], "since")
    ) == to_multiset(
        [
            ("a", 1, None, None),
            ("a", 5, 5, "x"),
            ("a", 9, 7, None),
            ("b", 9, None, None),
        ]
    )


def test_rolling_distinct_count_matches_brute_force(spark):
    rng = random.Random(3)
    events = [(rng.choice("abcde"), rng.choice([*range(12), 30])) for _ in range(40)]
    events_df = columns(
        spark, key="k" * 40, member=[m for m, _ in events], step=[s for _, s in events]
    )

    def count_distinct_members(first, last):
        return len({member for member, step in events if first <= step <= last})

    steps = range(min(step for _, step in events), 34)
    expected = [
        (
            "k",
            step,
            count_distinct_members(step, step),
            count_distinct_members(step - 3, step),
        )
        for step in steps
    ]
    assert to_multiset(
        count_rolling_distinct(events_df, ["key"], "member", width=4)
    ) == to_multiset(expected)


def test_poll_counts_are_exact_for_off_schedule_timestamps(spark):
    rng = random.Random(5)
    delays = [timedelta(), timedelta(minutes=16), timedelta(microseconds=1)]
    starts = [at("04-01"), at("04-01").replace(year=1969)]
    events = [
        (
            rng.choice("ab"),
            start + timedelta(minutes=30 * rng.randrange(100)) + rng.choice(delays),
        )
        for start in starts * 400
    ]
    voice_df = make_dataframe(
        spark, "voice_users", [sighting(time, user) for user, time in events]
    )
    assert dict(count_polls(voice_df, "user_id").collect()) == Counter(
        user for user, _ in set(events)
    )


def test_date_filter_boundaries(spark):
    times = [
        "03-30 23:59:59.999999",
        "03-31",
        "04-06 23:59:59.999999",
        "04-07",
        "04-07 00:00:01",
    ]
    voice_df = make_dataframe(
        spark, "voice_users", [sighting(t, user=str(n)) for n, t in enumerate(times)]
    )

    def concat_user_ids(df):
        return "".join(values(df, "user_id"))

    assert (
        concat_user_ids(periods.filter_trailing_days(voice_df, parse_date("04-07")))
        == "123"
    )
    assert (
        concat_user_ids(
            periods.filter_between_dates(
                voice_df, parse_date("03-31"), parse_date("04-06")
            )
        )
        == "12"
    )
    assert (
        concat_user_ids(periods.filter_before_date(voice_df, parse_date("03-31")))
        == "0"
    )
    assert (
        concat_user_ids(
            periods.filter_on_dates(
                voice_df, [parse_date("03-30"), parse_date("04-06")]
            )
        )
        == "02"
    )
    assert concat_user_ids(periods.filter_latest_date(voice_df)) == "34"
