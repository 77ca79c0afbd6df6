"""Online voice user counts by poll and by hour."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.times import from_epoch_hour, to_epoch_hour, truncate_to_hour
from musterbook.operators.timelines import as_of_join
from musterbook.plans.servers.sizes import deduplicate_poll_sizes
from musterbook.settings import configurable
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables


def count_online_per_poll(voice: DataFrame, *keys: str) -> DataFrame:
    """Count distinct users per server, poll and any additional `keys`, as `online_users`."""
    return voice.groupBy("server_id", *keys, "datetime").agg(
        F.count_distinct("user_id").alias("online_users")
    )


def hourly_online(voice: DataFrame) -> DataFrame:
    """Count distinct users per server and hour. Hours with no activity are omitted."""
    return voice.groupBy("server_id", truncate_to_hour().alias("hour_start")).agg(
        F.count_distinct("user_id").alias("online_users")
    )


def hourly_online_compare(voice: DataFrame, servers: Mapping[str, str]) -> DataFrame:
    """Pivot hourly user counts into one column per server, zero-filled over the full history.

    `servers` maps each output column name to a server ID.
    """
    hour_spine = (
        voice.agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
        .select(
            F.explode(F.sequence(to_epoch_hour("first"), to_epoch_hour("last"))).alias(
                "hour"
            )
        )
        .select(from_epoch_hour(F.col("hour")).alias("hour_start"))
    )
    pivot_columns = [
        F.max(F.when(F.col("server_id") == server_id, F.col("online_users"))).alias(
            name
        )
        for name, server_id in servers.items()
    ]
    hourly_counts = hourly_online(
        voice.filter(F.col("server_id").isin(*servers.values()))
    )
    return hour_spine.join(
        hourly_counts.groupBy("hour_start").agg(*pivot_columns), "hour_start", "left"
    ).fillna(0)


def voice_share_of_members(voice: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute voice users as a share of the latest reported member count as of each poll."""
    reported_sizes = deduplicate_poll_sizes(sizes).select(
        "server_id", "member_count", F.col("datetime").alias("size_at")
    )
    member_count = F.col("member_count")
    return as_of_join(
        count_online_per_poll(voice), reported_sizes, ["server_id"], since="size_at"
    ).withColumn(
        "online_share", F.when(member_count > 0, F.col("online_users") / member_count)
    )


def online_spikes(
    voice: DataFrame, baseline_days: int = 7, factor: int = 3, min_users: int = 5
) -> DataFrame:
    """Detect hours whose user count reaches both `min_users` and `factor` times the baseline.

    The baseline is the mean for the same hour over the previous `baseline_days` days, counting
    inactive hours as 0. A server needs a full baseline period before spikes are reported.
    """
    epoch_hour = to_epoch_hour("hour_start")
    online_users = F.col("online_users")
    baseline_total = F.col("earlier_total")
    baseline_hours = 24 * baseline_days
    baseline_window = (
        Window.partitionBy("server_id", F.hour("hour_start"))
        .orderBy(epoch_hour)
        .rangeBetween(-baseline_hours, -1)
    )
    return (
        hourly_online(voice)
        .withColumn(
            "first_hour", F.min(epoch_hour).over(Window.partitionBy("server_id"))
        )
        .withColumn(
            "earlier_total", F.zeroifnull(F.sum(online_users).over(baseline_window))
        )
        .filter(epoch_hour >= F.col("first_hour") + baseline_hours)
        # Compare integers so that floating-point division cannot drop an hour at the threshold.
        .filter(
            (online_users >= min_users)
            & (online_users * baseline_days >= baseline_total * factor)
        )
        .select(
            "server_id",
            "hour_start",
            online_users,
            (baseline_total / baseline_days).alias("usual_users"),
        )
    )


def run_hourly_online(
    spark: SparkSession, table_dir: str, only: Selection = SELECT_ALL
) -> DataFrame:
    """Count voice users per server and hour."""
    return hourly_online(Tables(spark, table_dir, only).voice)


@configurable
def run_hourly_online_compare(
    spark: SparkSession, table_dir: str, first_id: str, second_id: str
) -> DataFrame:
    """Compare hourly voice user counts for two servers."""
    servers = {"first_online": first_id, "second_online": second_id}
    return hourly_online_compare(Tables(spark, table_dir).voice, servers)


def run_voice_share_of_members(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the share of each server's members in voice at each poll."""
    tables = Tables(spark, table_dir)
    return voice_share_of_members(tables.voice, tables.sizes)


def run_online_spikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect hours in which a server's voice user count spikes above its baseline."""
    return online_spikes(Tables(spark, table_dir).voice)
