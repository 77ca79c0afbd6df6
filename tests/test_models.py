"""Test that models beat simple baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook import Tables
from musterbook.operators.periods import filter_before_date
from musterbook.plans.models.factions import suggest_server_faction
from musterbook.plans.models.forecast import forecast_hourly_online
from musterbook.plans.models.lapse import predict_voice_lapse
from musterbook.plans.models.recommendations import recommend_games
from musterbook.plans.models.rhythms import cluster_server_rhythms
from tests.sample import EXCLUDED_USER_IDS, HOME_SERVER_ID, TRAINING_CUTOFF
from tests.support import (
    to_multiset,
    query_duckdb,
    make_dataframe,
    make_roster_row,
    playing,
    make_server_row,
    sighting,
    read_sql_file,
)

WEEK = timedelta(days=7)


@pytest.fixture(scope="module", params=["sample_dir", "large_sample_dir"])
def tables(spark, request):
    return Tables(spark, request.getfixturevalue(request.param))


def duplicate_and_reorder(df):
    """Duplicate every row and repartition to change the row order."""
    return df.union(df).repartition(5)


def perturb_rows_before_cutoff(df):
    return duplicate_and_reorder(filter_before_date(df, TRAINING_CUTOFF))


def test_forecast(tables):
    hourly_rows = query_duckdb(
        tables.folder, read_sql_file("musterbook.plans.voice", "hourly_online")
    )
    online_counts = Counter(
        {(server, hour): users for server, hour, users in hourly_rows}
    )
    rows = sorted(forecast_hourly_online(tables.voice, TRAINING_CUTOFF).collect())
    training_servers = {
        server for server, hour in online_counts if hour.date() < TRAINING_CUTOFF
    }
    assert Counter(row.server_id for row in rows) == dict.fromkeys(
        training_servers, 168
    )
    assert all(
        row.actual_users == online_counts[row[:2]] and row.predicted_users >= 0
        for row in rows
    )

    def compute_rmse(predicted):
        return np.sqrt(
            np.mean((np.array([row.actual_users for row in rows]) - predicted) ** 2)
        )

    last_week_counts = np.array(
        [online_counts[row.server_id, row.hour_start - WEEK] for row in rows]
    )
    model_rmse = compute_rmse([row.predicted_users for row in rows])
    assert model_rmse <= 0.8 * compute_rmse(last_week_counts)
    assert model_rmse < compute_rmse(
        last_week_counts.reshape(-1, 168).mean(axis=1).repeat(168)
    )

    rows_without_holdout = sorted(
        forecast_hourly_online(
            perturb_rows_before_cutoff(tables.voice), TRAINING_CUTOFF
        ).collect()
    )
    assert [row.predicted_users for row in rows_without_holdout] == [
        row.predicted_users for row in rows
    ]


def test_forecast_for_new_and_inactive_servers(spark):
    rows = [sighting(f"02-{day:02} 20:00", server="quiet") for day in range(1, 28)]
    voice_df = make_dataframe(
        spark, "voice_users", [*rows, sighting("03-30 23:30", server="new")]
    )
    forecasts = forecast_hourly_online(voice_df, TRAINING_CUTOFF).collect()
    nonzero_forecasts = [row for row in forecasts if row.predicted_users]
    assert to_multiset(
        (row.server_id, row.hour_start.hour) for row in nonzero_forecasts
    ) == {
        ("new", 23): 7,
        ("quiet", 20): 7,
    }
    assert all(
        row[3] == 1 if row.server_id == "new" else 0.1 < row[3] < 0.25
        for row in nonzero_forecasts
    )


def test_lapse_prediction(tables):
    query = f"""
        SELECT user_id, count(DISTINCT day) FILTER (day BETWEEN -7 AND -1) AS active_days,
            NOT bool_or(day BETWEEN 0 AND 6)
        FROM (SELECT user_id, datetime::DATE - DATE '{TRAINING_CUTOFF}' AS day FROM voice_users)
        GROUP BY user_id HAVING active_days > 0
    """
    rows = sorted(predict_voice_lapse(tables.voice, TRAINING_CUTOFF).collect())
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        query_duckdb(tables.folder, query)
    )

    lapsed_scores, retained_scores = (
        [row.lapse_score for row in rows if row.lapsed is label]
        for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(lapsed_scores, retained_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.72

    rows_without_holdout = sorted(
        predict_voice_lapse(
            perturb_rows_before_cutoff(tables.voice), TRAINING_CUTOFF
        ).collect()
    )
    assert [row.lapse_score for row in rows_without_holdout] == [
        row.lapse_score for row in rows
    ]


def test_lapse_prediction_without_training_examples(spark):
    voice_df = make_dataframe(
        spark, "voice_users", [sighting("03-30"), sighting("04-07")]
    )
    assert to_multiset(predict_voice_lapse(voice_df, TRAINING_CUTOFF)) == to_multiset(
        [("ann", 1, True, 0.5)]
    )


def test_lapse_prediction_trains_on_older_history(spark):
    # The only training examples are two February visits, each followed by a lapse.
    visit_dates = ["01-01", "02-04", "02-18", "03-30"]
    voice_df = make_dataframe(spark, "voice_users", map(sighting, visit_dates))
    assert to_multiset(predict_voice_lapse(voice_df, TRAINING_CUTOFF)) == to_multiset(
        [("ann", 1, True, 0.75)]
    )


def test_server_clustering_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("musterbook.plans.models.rhythms.MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_server_rhythms(Tables(spark, awkward_dir).voice)


def test_server_clustering_by_hourly_activity(tables):
    query = """
        SELECT server_id, hour(datetime), count(DISTINCT (user_id, datetime))
        FROM voice_users GROUP BY ALL
    """
    poll_counts = defaultdict(lambda: np.zeros(24))
    for server, hour, count in query_duckdb(tables.folder, query):
        poll_counts[server][hour] = count
    rows = cluster_server_rhythms(tables.voice).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (key, int(counts.sum())) for key, counts in poll_counts.items()
    )

    profiles = np.array([poll_counts[row.server_id] / row.user_polls for row in rows])
    clusters = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    rerun_df = cluster_server_rhythms(duplicate_and_reorder(tables.voice))
    assert to_multiset(
        rerun_df, "server_id", "user_polls", "cluster_id"
    ) == to_multiset(row[:3] for row in rows)


def test_server_clustering_with_fewer_profiles_than_clusters(spark):
    voice_df = make_dataframe(
        spark, "voice_users", [sighting("04-01", server=name) for name in "ab"]
    )
    assert to_multiset(cluster_server_rhythms(voice_df)) == to_multiset(
        [("a", 1, 0, 0.0), ("b", 1, 0, 0.0)]
    )


def test_game_recommendations(tables):
    query = f"""
        SELECT DISTINCT user_id, unnest(string_split(user_activity_name, ', ')),
            datetime < DATE '{TRAINING_CUTOFF}'
        FROM user_activity
    """
    training_titles = defaultdict(set)
    holdout_titles = defaultdict(set)
    for user, title, is_training in query_duckdb(tables.folder, query):
        (training_titles if is_training else holdout_titles)[user].add(title)
    player_counts = Counter(
        title for titles in training_titles.values() for title in titles
    )
    popular_titles = sorted(sorted(player_counts), key=player_counts.get, reverse=True)

    rows = sorted(recommend_games(tables.activity, TRAINING_CUTOFF).collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(training_titles), range(1, 6))
    )
    assert len({(row.user_id, row.title) for row in rows}) == len(rows)
    assert all(
        row.title in player_counts and row.title not in training_titles[row.user_id]
        for row in rows
    )
    assert all(b.place == 1 or a.score >= b.score for a, b in zip(rows, rows[1:]))

    def count_baseline_hits(user):
        unplayed = [
            title for title in popular_titles if title not in training_titles[user]
        ]
        return len(holdout_titles[user].intersection(unplayed[:5]))

    hits = sum(row.title in holdout_titles[row.user_id] for row in rows)
    assert hits >= 1.5 * sum(map(count_baseline_hits, training_titles))
    assert (
        sorted(
            recommend_games(
                perturb_rows_before_cutoff(tables.activity), TRAINING_CUTOFF
            ).collect()
        )
        == rows
    )


def test_recommendations_fall_back_to_popular_titles_when_no_rule_applies(spark):
    games_by_user = {"all": "A, B, C", "two": "A, B", "one": "B", "none": ", "}
    rows = [playing("03-01", user, games) for user, games in games_by_user.items()]
    activity_df = make_dataframe(
        spark, "user_activity", [*rows, playing("04-01", "one", "Unseen")]
    )
    assert to_multiset(
        recommend_games(activity_df, TRAINING_CUTOFF), "user_id", "place", "title"
    ) == to_multiset([("two", 1, "C"), ("one", 1, "A"), ("one", 2, "C")])


def test_faction_suggestions(tables):
    rows = suggest_server_faction(
        tables.roster, tables.servers, EXCLUDED_USER_IDS
    ).collect()
    assert all(row.suggested_faction and 0 <= row.confidence <= 1 for row in rows)
    assert np.mean([row[1] == row[2] for row in rows if row.known_faction]) >= 0.7

    relabelled_faction = F.when(
        F.col("server_id") == HOME_SERVER_ID, "Other"
    ).otherwise(F.col("faction"))
    servers_df = tables.servers.withColumn("faction", relabelled_faction)
    rerun_rows = suggest_server_faction(
        duplicate_and_reorder(tables.roster), servers_df, EXCLUDED_USER_IDS
    ).collect()
    original_row, relabelled_row = (
        row for row in rows + rerun_rows if row.server_id == HOME_SERVER_ID
    )
    assert (
        relabelled_row.known_faction == "Other"
        and original_row[2:] == relabelled_row[2:]
    )


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        ({}, [None, None, None]),
        ({"a": "Red"}, [None, "Red", "Red"]),
        ({"a": "Red", "b": "Blue"}, ["Blue", "Red", "Blue"]),
        ({"a": "Red", "b": "Red", "c": "Blue"}, ["Blue", "Blue", "Red"]),
    ],
)
def test_isolated_server_falls_back_to_most_common_faction_of_other_servers(
    spark, known, expected
):
    roster_df = make_dataframe(
        spark, "user_guild", [make_roster_row("04-05", name, name) for name in "abc"]
    )
    servers_df = make_dataframe(
        spark, "server_full_info", [make_server_row(*entry) for entry in known.items()]
    )
    rows = sorted(suggest_server_faction(roster_df, servers_df).collect())
    assert [row[2:] for row in rows] == [(faction, 0.0) for faction in expected]
