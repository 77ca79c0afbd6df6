"""Maintain a pre-aggregated daily voice summary so that charts avoid scanning the voice history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import day_of
from musterbook.ingest.snapshots import extract_voice_rows
from musterbook.operators.periods import get_distinct_dates, filter_on_dates
from musterbook.plans.voice.online import count_online_per_poll
from musterbook.scratch import materialize, new_scratch_path
from musterbook.sources.changes import changed_dates
from musterbook.sources.schemas import (
    LONG,
    DATE,
    STRING,
    VOICE_USERS_SCHEMA,
    make_schema,
)
from musterbook.sources.store import SummaryTable
from musterbook.sources.tables import Tables

DAILY_VOICE_SCHEMA = make_schema(
    server_id=STRING,
    voice_date=DATE,
    user_count=LONG,
    user_polls=LONG,
    channel_count=LONG,
    peak_users=LONG,
)


def daily_voice_table(spark: SparkSession, path: str) -> SummaryTable:
    """Open the daily voice summary table, partitioned by date."""
    return SummaryTable(spark, path, DAILY_VOICE_SCHEMA, "voice_date")


def daily_voice(voice: DataFrame) -> DataFrame:
    """Compute user, user-poll and channel counts and peak concurrent users per server and day."""
    group_keys = ["server_id", day_of().alias("voice_date")]
    distinct_counts = voice.groupBy(*group_keys).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("voice_id").alias("channel_count"),
    )
    poll_stats = (
        count_online_per_poll(voice)
        .groupBy(*group_keys)
        .agg(
            F.sum("online_users").alias("user_polls"),
            F.max("online_users").alias("peak_users"),
        )
    )
    return distinct_counts.join(poll_stats, ["server_id", "voice_date"]).select(
        *DAILY_VOICE_SCHEMA.names
    )


def refresh_daily_voice(
    table: SummaryTable, history: DataFrame, incoming: DataFrame
) -> list[date]:
    """Recompute the summary for the dates present in `incoming` and return those dates.

    Distinct counts are not additive, so these dates are reread from `history`. It must contain
    all earlier rows and may already include the incoming ones.
    """
    days = get_distinct_dates(incoming)
    existing_df, new_df = (
        df.select(*VOICE_USERS_SCHEMA.names)
        for df in (filter_on_dates(history, days), incoming)
    )
    table.replace_dates(
        daily_voice(existing_df.union(new_df).filter(F.isnotnull("user_id")))
    )
    return days


def run_daily_voice_refresh(
    spark: SparkSession, table_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the daily voice summary in `store_dir` from the landed polls.

    The summary is first backfilled from the history: all dates on the initial run, and only
    dates that loads have added or changed on later runs.
    """
    tables = Tables(spark, table_dir)
    table = daily_voice_table(
        spark, store_dir or new_scratch_path(spark, "daily-voice")
    )
    with changed_dates(tables.voice, f"{table.path}/_summarised") as days:
        table.replace_dates(daily_voice(filter_on_dates(tables.voice, days)), days)
    refresh_daily_voice(
        table,
        tables.voice,
        materialize(extract_voice_rows(tables.polls, tables.tracked)),
    )
    return table.read()
