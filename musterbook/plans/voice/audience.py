"""Voice audience metrics by week, time of day, category and faction."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import (
    day_of,
    from_epoch_hour,
    to_epoch_hour,
    start_of_day,
    today,
    truncate_to_week,
)
from musterbook.operators.joins import join_dimension, repartition_by_keys
from musterbook.operators.periods import filter_time_range
from musterbook.operators.presence import (
    aggregate_attendance,
    aggregate_attendance_from_bitmaps,
    build_poll_bitmaps,
    total_polls,
)
from musterbook.operators.ranking import top_n_per_group
from musterbook.plans.servers.seasons import filter_current_season, get_latest_factions
from musterbook.settings import configurable
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables


def weekly_voice(voice: DataFrame) -> DataFrame:
    """Aggregate attendance per server and week. Weeks start on Monday."""
    return aggregate_attendance(
        voice, "server_id", truncate_to_week().alias("week_start")
    )


def activity_pattern(voice: DataFrame) -> DataFrame:
    """Aggregate attendance per server, weekday (0 is Monday) and hour of day across all weeks."""
    return aggregate_attendance(
        voice,
        "server_id",
        F.weekday("datetime").alias("weekday_no"),
        F.hour("datetime").alias("hour_of_day"),
    )


def active_by_category(
    voice: DataFrame,
    servers: DataFrame,
    end: datetime,
    categories: Sequence[str] = ("faction", "language"),
) -> DataFrame:
    """Count users and servers active in voice in the 24 hours before `end`, per category value.

    `categories` are columns of the server list. A server with several values counts under each.
    """
    active_users = (
        filter_time_range(voice, end - timedelta(days=1), end)
        .select("server_id", "user_id")
        .distinct()
    )
    server_categories = (
        filter_current_season(servers)
        .unpivot("server_id", list(categories), "category", "category_value")
        .dropna()
        .distinct()
    )
    return (
        join_dimension(active_users, server_categories, "server_id")
        .groupBy("category", "category_value")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("server_id").alias("active_servers"),
        )
    )


def voice_rollup(voice: DataFrame, servers: DataFrame) -> DataFrame:
    """Roll up daily attendance per server, per faction and overall.

    Users are deduplicated at each level, so counts are not additive across levels.
    """
    # Pack each member's weekly bitmaps into one row to shuffle fewer rows. Partitioning by user
    # lets a single task compute all rollup levels for that user.
    weekly_bitmaps = (
        build_poll_bitmaps(voice, "server_id", "user_id")
        .groupBy("server_id", "user_id", truncate_to_week("page"))
        .agg(F.collect_list(F.struct("page", "polls")).alias("pages"))
    )
    level = F.col("rollup_level")
    return aggregate_attendance_from_bitmaps(
        repartition_by_keys(
            join_dimension(
                weekly_bitmaps, get_latest_factions(servers), "server_id", "left"
            ),
            "user_id",
        )
        .select("faction", "server_id", "user_id", F.inline("pages"))
        .withColumn("rollup_level", F.explode(F.lit(["server", "faction", "all"])))
        .groupBy(
            day_of("page").alias("voice_date"),
            level,
            F.when(level != "all", F.col("faction")).alias("faction"),
            F.when(level == "server", F.col("server_id")).alias("server_id"),
            "user_id",
            "page",
        )
        .agg(F.bit_or("polls").alias("polls"))
    )


def best_event_slots(
    voice: DataFrame, slot_hours: int = 2, top_n: int = 3
) -> DataFrame:
    """Return each server's top weekly time slots, ranked by distinct users summed over all weeks.

    Slots can start on any hour and may cross midnight, so the selected slots may overlap.
    """
    epoch_hour = to_epoch_hour()
    slot_start = from_epoch_hour(F.col("start"))
    slot_totals = (
        voice.withColumn(
            "start", F.explode(F.sequence(epoch_hour - (slot_hours - 1), epoch_hour))
        )
        .groupBy(
            "server_id",
            F.weekday(slot_start).alias("weekday_no"),
            F.hour(slot_start).alias("start_hour"),
        )
        .agg(F.count_distinct("start", "user_id").alias("total_turnout"))
    )
    order_by = [F.desc("total_turnout"), "weekday_no", "start_hour"]
    return top_n_per_group(slot_totals, ["server_id"], order_by, top_n).select(
        "server_id", "place", "weekday_no", "start_hour", "total_turnout"
    )


def voice_leaderboard(voice: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top users by poll count for each server and week."""
    weekly_activity = (
        build_poll_bitmaps(voice, "server_id", "user_id")
        .groupBy("server_id", truncate_to_week("page").alias("week_start"), "user_id")
        .agg(
            total_polls().alias("poll_count"),
            F.size(F.collect_set(day_of("page"))).cast("long").alias("active_days"),
        )
    )
    order_by = [F.desc("poll_count"), "user_id"]
    return top_n_per_group(
        weekly_activity, ["server_id", "week_start"], order_by, top_n
    ).select("server_id", "week_start", "place", "user_id", "poll_count", "active_days")


def run_weekly_voice(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Compute weekly voice audience and attendance per server."""
    return weekly_voice(Tables(spark, table_dir, only).voice)


def run_activity_pattern(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Compute each server's activity heat map by weekday and hour."""
    return activity_pattern(Tables(spark, table_dir, only).voice)


@configurable
def run_active_by_category(
    spark: SparkSession, table_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count the previous day's voice users by faction and by language."""
    tables = Tables(spark, table_dir)
    return active_by_category(
        tables.voice, tables.servers, start_of_day(as_of or today())
    )


def run_voice_rollup(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Count daily voice users per server, per faction and overall."""
    tables = Tables(spark, table_dir, only)
    return voice_rollup(tables.voice, tables.servers)


def run_best_event_slots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the three best weekly two-hour event slots for each server."""
    return best_event_slots(Tables(spark, table_dir).voice)


def run_voice_leaderboard(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Return the ten most active voice users per server and week."""
    return voice_leaderboard(Tables(spark, table_dir, only).voice)
