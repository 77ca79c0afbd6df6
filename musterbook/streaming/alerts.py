"""Streaming alerts for sudden changes in a server's member count."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension
from musterbook.plans.servers.sizes import deduplicate_poll_sizes
from musterbook.scratch import materialize
from musterbook.sources.schemas import (
    LONG,
    SERVER_INFO_SCHEMA,
    STRING,
    TIMESTAMP,
    make_schema,
)
from musterbook.streaming.deliveries import Delivery, RevisableTable

ALERT_SCHEMA = make_schema(
    server_id=STRING,
    datetime=TIMESTAMP,
    member_count=LONG,
    previous_at=TIMESTAMP,
    previous_count=LONG,
    size_change=LONG,
)


class SizeAlerts(RevisableTable):
    """Polls where a server's size changed by at least `min_change` members and `min_percent` percent.

    Late records are applied in event-time order, which can add or retract an alert. The state holds
    each server's last known size at the end of every date, so a micro-batch recomputes its servers
    from its earliest date onward and needs only one preceding partition, however long a server had
    no data. Only changed partitions are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_change: int = 10,
        min_percent: int = 5,
    ):
        super().__init__(spark, folder)
        abs_change = F.abs("size_change")
        self._is_alert = (abs_change >= min_change) & (
            abs_change * 100 >= F.col("previous_count") * min_percent
        )
        self._sizes = self._history("sizes", SERVER_INFO_SCHEMA)
        self._last_known = self._summary("last_known", SERVER_INFO_SCHEMA)
        self._alerts = self._summary("alerts", ALERT_SCHEMA)

    def input(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        return read_table("server_info")

    def deliver(self, batch_df: DataFrame, load_id: str) -> None:
        super().deliver(batch_df.filter(F.isnotnull("member_count")), load_id)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _update(self, batch: Delivery) -> None:
        self._sizes.append(deduplicate_poll_sizes(batch.rows), batch.load_id)
        stored_dates = self._sizes.dates()
        start_index = stored_dates.index(batch.dates[0])
        lookback_days = stored_dates[:start_index][-1:]
        days = stored_dates[start_index:]
        sizes_df = (
            self._sizes.read(days)
            .select(*SERVER_INFO_SCHEMA.names)
            .union(self._last_known.read(lookback_days))
        )
        # A new date partition requires forward-filling the last known size of every server.
        has_new_date = not set(days) <= set(self._last_known.dates())
        affected_df = sizes_df if has_new_date else self._sizes.read_load(batch.load_id)
        servers_df = affected_df.select("server_id").distinct()
        sizes_df = (
            sizes_df
            if has_new_date
            else join_dimension(sizes_df, servers_df, "server_id", "left_semi")
        )

        server_window = Window.partitionBy("server_id").orderBy("datetime")
        day, next_day = F.col("day"), F.col("next_day")
        is_last_poll_of_day = ~day.eqNullSafe(next_day)
        candidates_df = materialize(
            deduplicate_poll_sizes(sizes_df)
            .withColumn("day", day_of())
            .withColumn("next_day", F.lead(day).over(server_window))
            .withColumn("previous_at", F.lag("datetime").over(server_window))
            .withColumn("previous_count", F.lag("member_count").over(server_window))
            .withColumn("size_change", F.col("member_count") - F.col("previous_count"))
            .filter(self._is_alert | is_last_poll_of_day)
        )
        self._alerts.revise(candidates_df.filter(self._is_alert), servers_df, days)

        forward_fill_days = F.filter(
            F.lit(days),
            lambda fill_day: (fill_day >= day)
            & (next_day.isNull() | (fill_day < next_day)),
        )
        self._last_known.revise(
            candidates_df.withColumn("day", F.explode(forward_fill_days)),
            servers_df,
            days,
        )
