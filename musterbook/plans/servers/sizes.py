"""Server sizes, growth and polling gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.defaults import MAX_POLL_GAP
from musterbook.functions.ordering import last_known
from musterbook.functions.times import day_of, further_apart, minutes_between
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables


def get_daily_closing_sizes(sizes: DataFrame) -> DataFrame:
    """Return the last non-null member count per server and date, omitting dates without one."""
    return (
        sizes.filter(F.isnotnull("member_count"))
        .groupBy("server_id", day_of().alias("size_date"))
        .agg(last_known("member_count").alias("closing_size"))
    )


def deduplicate_poll_sizes(sizes: DataFrame) -> DataFrame:
    """Return one non-null member count per server and poll, using the maximum if feeds conflict."""
    return (
        sizes.filter(F.isnotnull("member_count"))
        .groupBy("datetime", "server_id")
        .agg(F.max("member_count").alias("member_count"))
    )


def server_growth(sizes: DataFrame) -> DataFrame:
    """Return each server's daily closing size and its change since the previous date with data."""
    date_window = Window.partitionBy("server_id").orderBy("size_date")
    return get_daily_closing_sizes(sizes).withColumns(
        {
            "previous_date": F.lag("size_date").over(date_window),
            "size_change": F.col("closing_size")
            - F.lag("closing_size").over(date_window),
        }
    )


def roster_vs_reported_size(roster: DataFrame, sizes: DataFrame) -> DataFrame:
    """Reconcile each day's roster member count with the reported closing size.

    The difference consists of bots, which are dropped on load, and members missing from an export.
    """
    roster_counts = roster.groupBy("server_id", day_of().alias("roster_date")).agg(
        F.count_distinct("user_id").alias("roster_members")
    )
    reported_counts = get_daily_closing_sizes(sizes).toDF(
        "server_id", "roster_date", "reported_members"
    )
    return roster_counts.join(
        reported_counts, ["server_id", "roster_date"], "left"
    ).withColumn(
        "unlisted_members", F.col("reported_members") - F.col("roster_members")
    )


def poll_gaps(sizes: DataFrame, max_gap: timedelta = MAX_POLL_GAP) -> DataFrame:
    """Find gaps longer than `max_gap` between consecutive polls of a server.

    Every poll produces a size row, but an empty channel produces no voice row, so the size rows
    are needed to distinguish an outage from inactivity.
    """
    previous_poll = F.lag("gap_end").over(
        Window.partitionBy("server_id").orderBy("gap_end")
    )
    return (
        sizes.select("server_id", F.col("datetime").alias("gap_end"))
        .distinct()
        .select("server_id", previous_poll.alias("gap_start"), "gap_end")
        .filter(further_apart("gap_start", "gap_end", max_gap))
        .withColumn("gap_minutes", F.floor(minutes_between("gap_start", "gap_end")))
    )


def run_server_growth(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Compute daily closing sizes and their changes."""
    return server_growth(Tables(spark, table_dir, only).sizes)


def run_roster_vs_reported_size(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Compare the roster member count with the reported size, per server and day."""
    tables = Tables(spark, table_dir, only)
    return roster_vs_reported_size(tables.roster, tables.sizes)


def run_poll_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Collection outages per server."""
    return poll_gaps(Tables(spark, table_dir).sizes)
