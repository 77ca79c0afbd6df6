"""Forecast of hourly online voice users for the next week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.times import (
    from_epoch_hour,
    to_epoch_hour,
    start_of_day,
    today,
)
from musterbook.operators.periods import filter_before_date
from musterbook.plans.voice.online import hourly_online
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

HOURS_PER_WEEK = 168
FULL_WEIGHT = 1_000_000

# Each hour of the week has few observations, so the hour-of-day average gets most of the weight.
WEEKDAY_SHARE = 0.25


def forecast_hourly_online(
    voice: DataFrame, cutoff: date, half_life_days: int = 14
) -> DataFrame:
    """Return predicted and actual online users per known server for the 168 hours from `cutoff`.

    The forecast blends two weighted averages of all history before the cutoff: one by hour of day
    and one by hour of week. Weights decay exponentially, halving every `half_life_days`. Hours
    with no activity count as 0, but hours before a server's first voice record are excluded.
    """
    start = start_of_day(cutoff)
    start_hour = to_epoch_hour(F.lit(start))
    servers = (
        filter_before_date(voice, cutoff)
        .groupBy("server_id")
        .agg((to_epoch_hour(F.min("datetime")) - start_hour).alias("first_hour"))
    )

    def decay_weight(hour_offset: Column) -> Column:
        """Return the weight as a positive integer, so that sums are order-independent."""
        return (
            F.floor(FULL_WEIGHT * F.pow(2.0, hour_offset / (24 * half_life_days))) + 1
        )

    hour_offset = to_epoch_hour("hour_start") - start_hour
    online_users = F.col("online_users")
    observed = (
        hourly_online(filter_before_date(voice, cutoff + timedelta(weeks=1)))
        .groupBy("server_id", F.pmod(hour_offset, HOURS_PER_WEEK).alias("slot"))
        .agg(
            F.sum(
                F.when(hour_offset < 0, online_users * decay_weight(hour_offset))
            ).alias("weighted_users"),
            F.sum(F.when(hour_offset >= 0, online_users)).alias("actual_users"),
        )
    )
    exposure = F.aggregate(
        F.sequence(
            F.col("slot").cast("long"),
            "first_hour",
            F.lit(-HOURS_PER_WEEK).cast("long"),
        ),
        F.lit(0).cast("long"),
        lambda acc, offset: acc + F.when(offset < 0, decay_weight(offset)).otherwise(0),
    )
    slots = (
        servers.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
        )
        .join(observed, ["server_id", "slot"], "left")
        .fillna(0)
        .withColumn("exposure", exposure)
    )

    hour_window = Window.partitionBy("server_id", F.pmod("slot", 24))
    hour_of_day_avg = F.zeroifnull(
        F.try_divide(
            F.sum("weighted_users").over(hour_window),
            F.sum("exposure").over(hour_window),
        )
    )
    hour_of_week_avg = F.coalesce(
        F.try_divide("weighted_users", "exposure"), hour_of_day_avg
    )
    return slots.select(
        "server_id",
        from_epoch_hour(start_hour + F.col("slot")).alias("hour_start"),
        "actual_users",
        (
            WEEKDAY_SHARE * hour_of_week_avg + (1 - WEEKDAY_SHARE) * hour_of_day_avg
        ).alias("predicted_users"),
    )


@configurable
def run_forecast_hourly_online(
    spark: SparkSession, table_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Forecast one week of hourly online voice users, alongside the actual values."""
    return forecast_hourly_online(Tables(spark, table_dir).voice, cutoff or today())
