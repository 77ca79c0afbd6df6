"""Summary metrics per server and across all collected data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.ordering import last_known
from musterbook.functions.times import day_of
from musterbook.plans.voice.online import count_online_per_poll
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables


def server_summary(sizes: DataFrame, voice: DataFrame) -> DataFrame:
    """Return each server's latest size, voice user and channel counts, peak and voice date range.

    If several polls tie for the peak, `peak_at` is the earliest one.
    """
    latest_sizes = sizes.groupBy("server_id").agg(
        last_known("member_count").alias("latest_size")
    )
    voice_counts = voice.groupBy("server_id").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("voice_id").alias("channel_count"),
    )
    peaks = (
        count_online_per_poll(voice)
        .groupBy("server_id")
        .agg(
            F.max("online_users").alias("peak_users"),
            F.min(F.struct(-F.col("online_users"), "datetime"))["datetime"].alias(
                "peak_at"
            ),
            day_of(F.min("datetime")).alias("first_voice_date"),
            day_of(F.max("datetime")).alias("last_voice_date"),
        )
    )
    return latest_sizes.join(
        voice_counts.join(peaks, "server_id"), "server_id", "full"
    ).fillna(0, ["user_count", "channel_count", "peak_users"])


def coverage_totals(voice: DataFrame, roster: DataFrame) -> DataFrame:
    """Count distinct servers, channels and members in voice, rosters and either, as one row."""

    def unpivot_ids(df: DataFrame, columns: list[str], is_voice: bool) -> DataFrame:
        return df.unpivot([], columns, "kind", "id").withColumn(
            "is_voice", F.lit(is_voice)
        )

    def count_ids(kind: str, condition: Column) -> Column:
        return F.count_if((F.col("kind") == kind) & condition)

    in_voice = F.col("heard")
    in_roster = F.col("listed")
    return (
        unpivot_ids(voice, ["server_id", "voice_id", "user_id"], is_voice=True)
        .union(unpivot_ids(roster, ["server_id", "user_id"], is_voice=False))
        .filter(F.isnotnull("id"))
        .groupBy("kind", "id")
        .agg(
            F.bool_or("is_voice").alias("heard"),
            F.bool_or(~F.col("is_voice")).alias("listed"),
        )
        .agg(
            count_ids("server_id", in_voice).alias("voice_servers"),
            count_ids("voice_id", in_voice).alias("voice_channels"),
            count_ids("user_id", in_voice).alias("voice_members"),
            count_ids("server_id", in_roster).alias("roster_servers"),
            count_ids("user_id", in_roster).alias("roster_members"),
            count_ids("server_id", in_voice | in_roster).alias("all_servers"),
            count_ids("user_id", in_voice | in_roster).alias("all_members"),
        )
    )


def run_server_summary(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Compute summary metrics for each server."""
    tables = Tables(spark, table_dir, only)
    return server_summary(tables.sizes, tables.voice)


def run_coverage_totals(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Count the distinct servers, channels and members in the collected data."""
    tables = Tables(spark, table_dir, only)
    return coverage_totals(tables.voice, tables.roster)
