"""Data quality audits for export files, collector feeds and duplicate or conflicting voice rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.polls import parse_channel_list
from musterbook.functions.times import day_of, further_apart, parse_poll_stamp
from musterbook.ingest.roster_lines import (
    audit_files,
    describe_lines,
    quarantined_lines,
)
from musterbook.ingest.rosters import quarantine_table
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import get_latest_date
from musterbook.scratch import materialize, new_scratch_path
from musterbook.sources.exports import archived_lines
from musterbook.sources.tables import Tables

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=30)


def roster_load_audit(archive: DataFrame) -> DataFrame:
    """Report whether each archived export would load, with its line counts by outcome."""
    return audit_files(describe_lines(archived_lines(archive))).drop("header_line")


def roster_quarantine(archive: DataFrame) -> DataFrame:
    """Return the archived export lines that a load rejects, with their location and reason."""
    lines_df = describe_lines(archived_lines(archive))
    invalid_files_df = audit_files(lines_df).filter(
        (F.col("file_status") == "bad_header")
        | (F.col("loaded_rows") < F.col("data_lines"))
    )
    return quarantined_lines(lines_df, materialize(invalid_files_df))


def audit_snapshots(
    polls: DataFrame,
    tracked_servers: DataFrame,
    late_after: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> DataFrame:
    """Count total records and each type of data quality issue per feed and arrival date."""
    is_late = further_apart(
        parse_poll_stamp(F.col("datetime")), "landed_at", late_after
    )
    poll_counts_df = polls.groupBy(
        "feed", day_of("landed_at").alias("landed_date"), "server_id", "datetime"
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(is_late).alias("late"),
        F.count_if(parse_channel_list(F.col("channels_json")).isNull()).alias("failed"),
    )
    tracked_keys_df = tracked_servers.select(
        "feed", "server_id", F.lit(True).alias("is_tracked")
    ).distinct()

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        join_dimension(poll_counts_df, tracked_keys_df, ["feed", "server_id"], "left")
        .groupBy("feed", "landed_date")
        .agg(
            F.sum("copies").alias("record_count"),
            count_records_where(parse_poll_stamp(F.col("datetime")).isNull()).alias(
                "bad_stamps"
            ),
            F.sum("late").alias("late_records"),
            F.sum(F.col("copies") - 1).alias("repeated_records"),
            F.sum("failed").alias("failed_channel_lists"),
            count_records_where(F.isnull("is_tracked")).alias("untracked_records"),
        )
    )


def voice_duplicate_audit(voice: DataFrame) -> DataFrame:
    """Count duplicate rows and cases of a user in multiple channels at once, per server and day."""
    return (
        voice.groupBy("server_id", "datetime", "user_id")
        .agg(
            F.count("*").alias("copies"), F.count_distinct("voice_id").alias("channels")
        )
        .groupBy("server_id", day_of().alias("voice_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("channels").alias("sightings"),
            F.sum(F.col("copies") - F.col("channels")).alias("surplus_rows"),
            F.count_if(F.col("channels") > 1).alias("split_user_polls"),
        )
    )


def export_freshness(roster: DataFrame) -> DataFrame:
    """Report the completeness and freshness of each server's daily exports.

    The overlap report compares only the latest date, so it omits servers with stale exports
    and is empty while the home server's export is stale.
    """
    latest_date = F.lit(get_latest_date(roster))
    return (
        roster.groupBy("server_id")
        .agg(
            day_of(F.min("datetime")).alias("first_export"),
            day_of(F.max("datetime")).alias("last_export"),
            F.count_distinct(day_of()).alias("export_days"),
        )
        .withColumn(
            "missed_days",
            F.datediff(latest_date, "first_export") + 1 - F.col("export_days"),
        )
        .withColumn("days_behind", F.datediff(latest_date, "last_export"))
    )


def run_export_freshness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report missed and stale member exports for each server."""
    return export_freshness(Tables(spark, table_dir).roster)


def run_roster_load_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report the load status of every archived export file."""
    return roster_load_audit(Tables(spark, table_dir).exports)


def run_roster_quarantine(
    spark: SparkSession, table_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write rejected lines from archived exports to a quarantine table and return them."""
    rejected_df = roster_quarantine(Tables(spark, table_dir).exports)
    table = quarantine_table(
        Tables(spark, store_dir or new_scratch_path(spark, "quarantine"))
    )
    table.append(
        rejected_df.withColumn("datetime", F.current_timestamp()), load_id="archive"
    )
    return table.read_load("archive").drop("datetime")


def run_snapshot_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report daily data quality metrics for each collector feed."""
    tables = Tables(spark, table_dir)
    return audit_snapshots(tables.polls, tables.tracked)


def run_voice_duplicate_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report duplicate and conflicting voice rows per server and day."""
    return voice_duplicate_audit(Tables(spark, table_dir).voice)
