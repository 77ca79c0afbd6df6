"""Human-readable digests of each member's recent voice activity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import join_distinct
from musterbook.functions.times import day_of, today
from musterbook.operators.periods import filter_between_dates, filter_trailing_days
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

MEMBER_KEYS = ["user_id", "server_id"]


def _digest(time_format: str) -> Column:
    """Build an aggregate of distinct `time: channel` lines, skipping null channel names."""
    line = F.concat(F.date_format("datetime", time_format), F.lit(": "), "voice_name")
    return join_distinct(line, "\n")


def hourly_voice_digest(voice: DataFrame, day: date) -> DataFrame:
    """List the channels used in each hour of `day`, per active user and server."""
    return (
        filter_between_dates(voice, day, day)
        .groupBy(*MEMBER_KEYS)
        .agg(_digest("yyyy-MM-dd HH:00:00").alias("hourly_digest"))
    )


def daily_voice_digest(voice: DataFrame, as_of: date) -> DataFrame:
    """List the channels used on each day of the week up to `as_of`, per active user and server."""
    return (
        filter_trailing_days(voice, as_of)
        .groupBy(*MEMBER_KEYS)
        .agg(
            _digest("yyyy-MM-dd").alias("daily_digest"),
            day_of(F.max("datetime")).alias("last_voice"),
        )
    )


def member_voice_digest(voice: DataFrame, as_of: date) -> DataFrame:
    """Join the trailing week's daily digest with the previous day's hourly digest.

    The week ends at midnight at the start of `as_of`.
    """
    hourly_digest = hourly_voice_digest(voice, as_of - timedelta(days=1))
    return (
        daily_voice_digest(voice, as_of)
        .join(hourly_digest, MEMBER_KEYS, "left")
        .select(*MEMBER_KEYS, "hourly_digest", "daily_digest", "last_voice")
    )


@configurable
def run_member_voice_digest(
    spark: SparkSession, table_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarize each member's voice activity for the previous day and trailing week as text."""
    return member_voice_digest(Tables(spark, table_dir).voice, as_of or today())
