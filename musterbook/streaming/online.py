"""Streaming counts of users in voice channels."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterbook.functions.times import (
    day_of,
    from_epoch_hour,
    to_epoch_hour,
    truncate_to_hour,
)
from musterbook.operators.joins import join_dimension
from musterbook.operators.timelines import count_rolling_distinct
from musterbook.plans.servers.seasons import get_server_factions
from musterbook.sources.schemas import LONG, STRING, TIMESTAMP, make_schema
from musterbook.sources.tables import Tables
from musterbook.streaming.deliveries import (
    Delivery,
    LiveTable,
    RevisableTable,
    start_foreach_batch,
)

DAY = timedelta(days=1)


class HourlyOnline(RevisableTable):
    """Distinct user counts per server and hour, including the current hour and late data."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._users = self._history(
            "users", make_schema(datetime=TIMESTAMP, server_id=STRING, user_id=STRING)
        )
        self._hours = self._summary(
            "hours",
            make_schema(server_id=STRING, hour_start=TIMESTAMP, online_users=LONG),
        )

    def deliver(self, df: DataFrame, load_id: str) -> None:
        super().deliver(df.withColumn("datetime", truncate_to_hour()), load_id)

    def read(self) -> DataFrame:
        return self._hours.read()

    def _update(self, batch: Delivery) -> None:
        self._users.append_unseen(batch.rows, batch.nearby(self._users), batch.load_id)
        # Rows are already deduplicated by user, server and hour, so a plain count is a distinct count.
        hourly_counts = (
            self._users.read(batch.dates)
            .groupBy("server_id", F.col("datetime").alias("hour_start"))
            .agg(F.count("user_id").alias("online_users"))
        )
        self._hours.replace_dates(hourly_counts.withColumn("day", day_of("hour_start")))


class ActiveByFaction(RevisableTable):
    """Distinct user counts per faction over a 24-hour window that slides hourly.

    Each row is attributed to the factions its server has in `table_dir` at processing time.
    """

    def __init__(self, spark: SparkSession, folder: str, table_dir: str):
        super().__init__(spark, folder)
        self._table_dir = table_dir
        self._users = self._history(
            "users", make_schema(datetime=TIMESTAMP, faction=STRING, user_id=STRING)
        )
        self._windows = self._summary(
            "windows",
            make_schema(faction=STRING, window_end=TIMESTAMP, active_users=LONG),
        )

    def read(self) -> DataFrame:
        return self._windows.read()

    def _update(self, batch: Delivery) -> None:
        visitors = batch.rows.select(
            truncate_to_hour().alias("datetime"), "server_id", "user_id"
        )
        factions = get_server_factions(Tables(self.spark, self._table_dir).servers)
        user_hours = join_dimension(visitors.distinct(), factions, "server_id")
        self._users.append(user_hours, batch.load_id)

        # A row affects windows ending on its date or the next, and each needs a one-day lookback.
        affected_dates = {*batch.dates, *(day + DAY for day in batch.dates)}
        users = self._users.read(
            {*affected_dates, *(day - DAY for day in affected_dates)}
        )
        counts = count_rolling_distinct(
            users.withColumn("step", to_epoch_hour()), ["faction"], "user_id", width=24
        )
        windows = (
            counts.filter(F.col("trailing") > 0)
            .withColumnRenamed("trailing", "active_users")
            .withColumn("window_end", from_epoch_hour(F.col("step") + 1))
            .withColumn("day", day_of("window_end"))
        )
        self._windows.replace_dates(windows.filter(F.col("day").isin(*affected_dates)))


class FinalizedHourlyOnline(LiveTable):
    """Append-only distinct user counts per server and hour.

    An hour is finalized once the stream sees a poll `lateness` past its end, and rows arriving
    after that may be dropped. This keeps the state small and lets consumers read the table as a
    stream. A backlog is processed as one micro-batch, so its rows cannot make each other late.
    Use `HourlyOnline` for exact counts.
    """

    has_watermark = True

    def __init__(self, spark: SparkSession, folder: str, lateness: str = "1 hour"):
        super().__init__(spark, folder)
        self._lateness = lateness
        self._hours = self._history(
            "hours",
            make_schema(datetime=TIMESTAMP, server_id=STRING, online_users=LONG),
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Aggregate in two stages to spread a busy server's users across state store partitions.
        hourly_counts = (
            stream.withWatermark("datetime", self._lateness)
            .groupBy(F.window("datetime", "1 hour"), "server_id", "user_id")
            .count()
            .groupBy("window", "server_id")
            .agg(F.count("user_id").alias("online_users"))
            .withColumn("datetime", F.col("window.start"))
        )
        return start_foreach_batch(
            hourly_counts, self._hours.append, self._progress_dir, interval
        )

    def read(self) -> DataFrame:
        hour_start = F.col("datetime").alias("hour_start")
        return self._hours.read().select("server_id", hour_start, "online_users")


def count_dropped_user_hours(query: StreamingQuery) -> int:
    """Count the user-hours dropped by the watermark across `query.recentProgress`.

    Spark partially aggregates each task's rows by user, server and hour before dropping them.
    """
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    return sum(operator.numRowsDroppedByWatermark for operator in operators)
