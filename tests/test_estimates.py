"""Check that sketch estimates match exact results within their error bounds."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from musterbook.plans.estimates import audiences
from musterbook.plans.estimates.capacity import run_approx_online_quantiles
from tests.support import at, query_duckdb, make_dataframe, parse_date, make_server_row


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def generate_voice_users(spark, server, day, start_id, count):
    return spark.range(start_id, start_id + count).select(
        F.lit(server).alias("server_id"),
        F.lit(at(day)).alias("datetime"),
        F.col("id").cast("string").alias("user_id"),
    )


def test_active_users(spark, table_dir):
    query = """
        SELECT server_id, days, count(DISTINCT user_id)
        FROM (SELECT *, unnest([1, 7, 30]) AS days FROM voice_users)
        WHERE datetime::DATE > (SELECT max(datetime)::DATE FROM voice_users) - days
        GROUP BY days, ROLLUP (server_id)
    """
    exact = {
        ("all" if server is None else "server", server, days): user_count
        for server, days, user_count in query_duckdb(table_dir, query)
    }
    rows = audiences.run_approx_active_users(spark, table_dir).collect()
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact, rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_support_custom_periods(spark, folder):
    table = audiences.daily_sketch_table(spark, folder)
    for day, start_id in [("04-01", 0), ("04-02", 100_000), ("04-03", 900_000)]:
        audiences.store_daily_sketches(
            table, generate_voice_users(spark, "away", day, start_id, 200_000)
        )
    assert table.read().select(F.max(F.length("users"))).first()[0] < 17_000
    rows = audiences.approx_active_users(
        table, periods=[2], last_date=parse_date("04-02")
    ).collect()
    assert [row.approx_users for row in rows] == pytest.approx([300_000] * 2, rel=0.05)


def test_audience_overlap(spark, table_dir):
    query = """
        SELECT faction, list(DISTINCT user_id)
        FROM voice_users JOIN server_full_info USING (server_id)
        WHERE season = (SELECT max(season) FROM server_full_info) AND faction IS NOT NULL
        GROUP BY faction ORDER BY faction
    """
    users = {faction: set(ids) for faction, ids in query_duckdb(table_dir, query)}
    rows = audiences.run_approx_audience_overlap(spark, table_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(users, 2))
    for a, b, *estimates in rows:
        union_size = len(users[a] | users[b])
        intersection_size = len(users[a] & users[b])
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.03 * union_size)
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    id_offsets = [("a", 0), ("b", 200_000), ("c", 900_000)]
    a, b, c = (
        generate_voice_users(spark, server, "04-01", start_id, 300_000)
        for server, start_id in id_offsets
    )
    servers_df = make_dataframe(
        spark, "server_full_info", [make_server_row(name, name) for name in "abc"]
    )
    rows = sorted(
        audiences.approx_audience_overlap(a.union(b).union(c), servers_df).collect()
    )
    assert [row.approx_either for row in rows] == pytest.approx(
        [5e5, 6e5, 6e5], rel=0.03
    )
    assert [row.approx_both for row in rows] == pytest.approx([1e5, 0, 0], rel=0.05)


def test_online_quantiles(spark, table_dir):
    query = """
        SELECT server_id, list(online ORDER BY online)
        FROM (SELECT server_id, count(DISTINCT user_id) AS online FROM voice_users
              GROUP BY server_id, datetime)
        GROUP BY server_id
    """
    online_counts = dict(query_duckdb(table_dir, query))
    rows = run_approx_online_quantiles(spark, table_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(v)) for key, v in online_counts.items()
    )
    for server, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in online_counts[server][max(min_rank - 1, 0) : max_rank]


def test_popular_games(spark, table_dir):
    query = """
        SELECT week, title, count(DISTINCT user_id)
        FROM (SELECT date_trunc('week', datetime)::DATE AS week, user_id,
              unnest(string_split(user_activity_name, ', ')) AS title FROM user_activity)
        WHERE title <> ''
        GROUP BY week, ROLLUP (title)
    """
    exact = {
        (week, title): player_count
        for week, title, player_count in query_duckdb(table_dir, query)
    }
    rows = audiences.run_approx_popular_games(spark, table_dir).collect()
    estimates = {row[:2]: row[2] for row in rows}

    def get_heavy_hitters(min_share):
        return {
            key
            for key in exact
            if key[1] and exact[key] >= min_share * exact[key[0], None]
        }

    assert get_heavy_hitters(0.03) <= estimates.keys() <= get_heavy_hitters(0.02)
    assert estimates == pytest.approx(
        {key: exact[key] for key in estimates}, rel=0.05, abs=2
    )
