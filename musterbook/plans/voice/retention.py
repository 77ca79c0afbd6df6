"""Voice user retention and stickiness metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.times import day_of, truncate_to_week
from musterbook.operators.periods import get_latest_date
from musterbook.operators.timelines import count_rolling_distinct
from musterbook.sources.tables import Tables


def rolling_active_users(voice: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily active users, rolling active users over `window_days`, and their ratio.

    Returns a row for every date from a server's first to last voice date, including inactive ones.
    """
    epoch_day = F.col("step")
    daily_users = F.col("present")
    rolling_users = F.col("trailing")
    counts = count_rolling_distinct(
        voice.withColumn("step", F.unix_date(day_of())),
        ["server_id"],
        "user_id",
        window_days,
    )
    last_active_day = F.max(F.when(daily_users > 0, epoch_day)).over(
        Window.partitionBy("server_id")
    )
    return (
        counts.withColumn("last_step", last_active_day)
        .filter(epoch_day <= F.col("last_step"))
        .select(
            "server_id",
            F.date_from_unix_date(epoch_day).alias("voice_date"),
            daily_users.alias("daily_users"),
            rolling_users.alias("weekly_users"),
            F.try_divide(daily_users, rolling_users).alias("stickiness"),
        )
    )


def get_user_weeks_with_cohort(df: DataFrame, key: str) -> DataFrame:
    """Return one row per `key`, user and active week, with the user's `first_week` for that key."""
    user_weeks = df.groupBy(key, "user_id").agg(
        F.collect_set(truncate_to_week()).alias("weeks")
    )
    return user_weeks.select(
        key,
        F.array_min("weeks").alias("first_week"),
        F.explode("weeks").alias("week_start"),
    )


def voice_retention_cohorts(voice: DataFrame) -> DataFrame:
    """Compute weekly retention per server, with cohorts based on each user's first active week.

    Every cohort extends to the last week of the history. Weeks with no retained users report 0.
    """
    cohorts = (
        get_user_weeks_with_cohort(voice, "server_id")
        .groupBy("server_id", F.col("first_week").alias("cohort_week"), "week_start")
        .count()
        .groupBy("server_id", "cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_start", "count"))).alias(
                "users"
            )
        )
    )
    weeks = F.sequence(
        "cohort_week", F.lit(get_latest_date(voice)), F.expr("INTERVAL 7 DAYS")
    )
    return cohorts.select(
        "*", F.posexplode(weeks).alias("weeks_later", "week_start")
    ).select(
        "server_id",
        "cohort_week",
        "weeks_later",
        F.try_element_at("users", "cohort_week").alias("cohort_size"),
        F.zeroifnull(F.try_element_at("users", "week_start")).alias("retained_users"),
    )


def run_rolling_active_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count daily and rolling seven-day active voice users per server."""
    return rolling_active_users(Tables(spark, table_dir).voice)


def run_voice_retention_cohorts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new voice users."""
    return voice_retention_cohorts(Tables(spark, table_dir).voice)
