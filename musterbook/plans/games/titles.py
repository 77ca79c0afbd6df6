"""Game popularity, activity per server and player overlap between titles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.text import list_items
from musterbook.functions.times import truncate_to_week
from musterbook.operators.graph.meetings import build_co_occurrence_network
from musterbook.operators.graph.network import compute_overlaps
from musterbook.operators.joins import join_dimension
from musterbook.operators.presence import aggregate_attendance
from musterbook.plans.voice.retention import get_user_weeks_with_cohort
from musterbook.scratch import materialize
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables


def explode_game_titles(activity: DataFrame) -> DataFrame:
    """Explode each activity record into one (`datetime`, `user_id`, `title`) row per game.

    Games are stored as a delimited string, so a title containing the delimiter counts as two.
    """
    titles = F.explode(list_items("user_activity_name"))
    return activity.select("datetime", "user_id", titles.alias("title"))


def get_user_titles(activity: DataFrame) -> DataFrame:
    """Return distinct user-title pairs, materialized for reuse."""
    return materialize(
        explode_game_titles(activity).select("user_id", "title").distinct()
    )


def game_popularity(activity: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` titles by all-time distinct players."""
    order_by = [F.desc("player_count"), "title"]
    totals = aggregate_attendance(explode_game_titles(activity), "title").toDF(
        "title", "player_count", "player_polls"
    )
    # Each task computes a local top-N for the limit, so the global window sees only `count` rows.
    rank = F.row_number().over(Window.orderBy(*order_by))
    return totals.orderBy(*order_by).limit(count).select(rank.alias("place"), "*")


def member_games(activity: DataFrame) -> DataFrame:
    """Return the poll count and the first and last play times per user and title."""
    return (
        explode_game_titles(activity)
        .groupBy("user_id", "title")
        .agg(
            F.count_distinct("datetime").alias("poll_count"),
            F.min("datetime").alias("first_played"),
            F.max("datetime").alias("last_played"),
        )
    )


def game_weekly_trend(activity: DataFrame) -> DataFrame:
    """Compute weekly players, new players and week-over-week change for each title.

    The change is null for the first week of the history, because the previous week is unknown.
    """
    week = F.col("week_start")
    player_count = F.col("player_count")
    window = Window.partitionBy("title").orderBy(week)
    previous_week_count = F.when(
        F.lag(week).over(window) == F.date_sub(week, 7),
        F.lag(player_count).over(window),
    ).otherwise(0)
    earliest_week = activity.select(truncate_to_week(F.min("datetime"))).scalar()
    return (
        get_user_weeks_with_cohort(explode_game_titles(activity), "title")
        .groupBy("title", week)
        .agg(
            F.count("*").alias("player_count"),
            F.count_if(week == F.col("first_week")).alias("new_players"),
        )
        .withColumn("player_change", player_count - previous_week_count)
        .withColumn(
            "player_change", F.when(week > earliest_week, F.col("player_change"))
        )
    )


def games_in_voice(activity: DataFrame, voice: DataFrame) -> DataFrame:
    """Count players and player-poll pairs per server for titles played while in voice channels.

    Activity rows have no server ID, so it is taken from the matching voice row.
    """
    join_keys = ["user_id", "datetime"]
    voice_presence = voice.select("server_id", *join_keys).distinct()
    return (
        join_dimension(
            voice_presence, explode_game_titles(activity).distinct(), join_keys
        )
        .groupBy("server_id", "title")
        .agg(
            F.count_distinct("user_id").alias("player_count"),
            F.count("*").alias("player_polls"),
        )
    )


def game_affinity(activity: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return title pairs with shared players. A `lift` above 1 means above-chance overlap."""
    user_titles = get_user_titles(activity)
    network = build_co_occurrence_network(user_titles, "title", ["user_id"]).at_least(
        min_shared
    )
    total_players = user_titles.select(
        F.count_distinct("user_id").cast("double")
    ).scalar()
    lift = (
        F.col("shared")
        * total_players
        / (F.col("size_a").cast("double") * F.col("size_b"))
    )
    pairs = compute_overlaps(network, user_titles.groupBy("title").count()).withColumn(
        "lift", lift
    )
    return pairs.toDF(
        "title_a", "title_b", "shared_players", "players_a", "players_b", "lift"
    )


def run_game_popularity(
    spark: SparkSession,
    table_dir: str,
    count: int = 20,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Report the games with the most players."""
    return game_popularity(Tables(spark, table_dir, selection).activity, count)


def run_member_games(
    spark: SparkSession, table_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Report each member's games with poll counts and first and last play times."""
    return member_games(Tables(spark, table_dir, selection).activity)


def run_game_weekly_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report weekly players, new players and week-over-week change for each game."""
    return game_weekly_trend(Tables(spark, table_dir).activity)


def run_games_in_voice(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report the games played by users in each server's voice channels."""
    tables = Tables(spark, table_dir)
    return games_in_voice(tables.activity, tables.voice)


def run_game_affinity(
    spark: SparkSession, table_dir: str, min_shared: int = 3
) -> DataFrame:
    """Report pairs of games with shared players."""
    return game_affinity(Tables(spark, table_dir).activity, min_shared)
