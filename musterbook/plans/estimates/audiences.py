"""Approximate distinct user and player counts that shuffle sketches instead of user IDs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from musterbook.functions.times import day_of, truncate_to_week
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import EPOCH
from musterbook.operators.ranking import add_global_rank
from musterbook.plans.games.titles import explode_game_titles
from musterbook.plans.servers.seasons import get_server_factions
from musterbook.scratch import materialize, new_scratch_path
from musterbook.sources.schemas import DATE, STRING, make_schema
from musterbook.sources.store import SummaryTable
from musterbook.sources.tables import Tables

# A HyperLogLog of 2^14 registers takes at most 16 KiB and has a standard error of 0.8 percent.
HLL_PRECISION = 14

# A theta sketch of 2^16 hashes has a standard error of 0.4 percent.
THETA_PRECISION = 16

DAILY_SKETCH_SCHEMA = make_schema(server_id=STRING, users=BinaryType(), voice_date=DATE)


def _user_sketch() -> Column:
    # Sketches ignore empty strings, so hash the IDs to integers first.
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_PRECISION)


def daily_sketch_table(spark: SparkSession, path: str) -> SummaryTable:
    """Return the table of voice user sketches per server and date."""
    return SummaryTable(spark, path, DAILY_SKETCH_SCHEMA, "voice_date")


def store_daily_sketches(table: SummaryTable, voice: DataFrame) -> None:
    """Write or overwrite sketches for the dates in `voice`, which must contain complete days."""
    by_server_day = voice.groupBy("server_id", day_of().alias("voice_date"))
    table.replace_dates(by_server_day.agg(_user_sketch().alias("users")))


def approx_active_users(
    table: SummaryTable,
    periods: Sequence[int] = (1, 7, 30),
    last_date: date | None = None,
) -> DataFrame:
    """Estimate voice users per server and overall for trailing windows ending on `last_date`.

    Reads only the stored sketches. `last_date` defaults to the latest stored date.
    """
    last_date = last_date or max(table.dates(), default=EPOCH)
    dates = [last_date - timedelta(days=offset) for offset in range(max(periods))]
    scope = F.col("scope")
    period = F.col("period_days")
    return (
        table.read(dates)
        .withColumn("period_days", F.explode(F.lit(sorted(set(periods)))))
        .filter(F.datediff(F.lit(last_date), "voice_date") < period)
        .withColumn("scope", F.explode(F.lit(["server", "all"])))
        .groupBy(
            scope,
            F.when(scope == "server", F.col("server_id")).alias("server_id"),
            period,
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def approx_audience_overlap(voice: DataFrame, servers: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of voice users for each pair of factions.

    Each faction is first aggregated into a theta sketch, which unlike HyperLogLog supports
    intersection. The pairwise work is then linear in the number of output rows.
    """
    server_users = voice.select("server_id", "user_id").distinct()
    faction_sketches = (
        join_dimension(server_users, get_server_factions(servers), "server_id")
        .groupBy("faction")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), THETA_PRECISION).alias("users"))
    )
    ranked = add_global_rank(materialize(faction_sketches), "rank", ["faction"])
    pairs = ranked.filter(F.col("rank") > 1).select(
        F.col("faction").alias("faction_b"),
        F.col("users").alias("users_b"),
        F.explode(F.sequence(F.lit(1), F.col("rank") - 1)).alias("rank"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", THETA_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return join_dimension(
        pairs, ranked.toDF("faction_a", "users_a", "rank"), "rank"
    ).select(
        "faction_a",
        "faction_b",
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def approx_popular_games(activity: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Return titles whose estimated share of each week's players is at least `min_share`."""
    plays = explode_game_titles(activity).withColumn("week_start", truncate_to_week())
    estimate = F.hll_sketch_estimate(_user_sketch())
    title_counts = plays.groupBy("week_start", "title").agg(
        estimate.alias("approx_players")
    )
    weekly_totals = plays.groupBy("week_start").agg(estimate.alias("all_players"))
    return (
        join_dimension(title_counts, weekly_totals, "week_start")
        .filter(F.col("approx_players") >= min_share * F.col("all_players"))
        .drop("all_players")
    )


def run_approx_active_users(
    spark: SparkSession, table_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to `store_dir` and estimate 1-, 7- and 30-day active voice users."""
    table = daily_sketch_table(
        spark, store_dir or new_scratch_path(spark, "voice-sketches")
    )
    store_daily_sketches(table, Tables(spark, table_dir).voice)
    return approx_active_users(table)


def run_approx_audience_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the combined and shared voice audience of each pair of factions."""
    tables = Tables(spark, table_dir)
    return approx_audience_overlap(tables.voice, tables.servers)


def run_approx_popular_games(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each week's popular games by estimated player share."""
    return approx_popular_games(Tables(spark, table_dir).activity)
