"""Streaming sessionization of voice activity into visits, which late data can extend or merge."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.defaults import MAX_POLL_GAP
from musterbook.functions.times import day_of, further_apart
from musterbook.operators.joins import join_dimension, repartition_by_keys
from musterbook.operators.presence import sightings
from musterbook.scratch import materialize
from musterbook.sources.schemas import (
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    make_schema,
)
from musterbook.streaming.deliveries import Delivery, RevisableTable
from musterbook.streaming.stays import PACKED_VOICE_SCHEMA, PackedTimestampTable

_VISIT_FIELDS = {
    "user_id": STRING,
    "server_id": STRING,
    "first_poll": TIMESTAMP,
    "last_poll": TIMESTAMP,
}
VISIT_SCHEMA = make_schema(**_VISIT_FIELDS, poll_count=LONG, channel_count=LONG)
VISIT_STATE_SCHEMA = make_schema(
    **_VISIT_FIELDS, poll_count=LONG, channels=STRING_ARRAY
)

_VISITOR_KEYS = ["user_id", "server_id"]


class VoiceVisits(RevisableTable):
    """Continuous voice sessions (visits) per user and server, including those still open.

    The state holds the observations and each visit's running totals at the end of each day it
    spans. A micro-batch recomputes only its own visitors from its earliest date onward, resumes
    their ongoing visits from the previous day's state, and rewrites the partitions that change.
    The only stored arrays are a day's polls and a visit's channels (at most those of one server).
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seats = PackedTimestampTable(
            self.spark, f"{folder}/seats", PACKED_VOICE_SCHEMA
        )
        self._by_day = self._summary("visits_by_day", VISIT_STATE_SCHEMA)
        self._visits = self._summary("visits", VISIT_SCHEMA)

    def read(self) -> DataFrame:
        return self._visits.read()

    def _update(self, batch: Delivery) -> None:
        self._seats.add(batch.rows, batch.load_id)
        previous_day = batch.dates[0] - timedelta(days=1)
        days = [day for day in self._seats.dates() if day > previous_day]
        visitors = materialize(
            self._seats.read_load(batch.load_id).select(*_VISITOR_KEYS).distinct()
        )

        def filter_to_batch_visitors(df: DataFrame) -> DataFrame:
            return join_dimension(df, visitors, _VISITOR_KEYS, "left_semi")

        previous_state = self._by_day.read([previous_day]).withColumn(
            "stamps", F.array("last_poll")
        )
        channels = F.array_compact(F.array("voice_id")).alias("channels")
        packed = self._seats.read(days).select(*_VISITOR_KEYS, "stamps", channels)
        packed = filter_to_batch_visitors(
            packed.unionByName(previous_state, allowMissingColumns=True)
        )
        # Repartition by visitor before exploding the timestamps to avoid shuffling one row per poll.
        daily_state = materialize(
            _merge_segments_by_day(
                _build_visit_segments(
                    sightings(repartition_by_keys(packed, *_VISITOR_KEYS))
                )
            )
        )
        self._by_day.revise(daily_state, visitors, days)

        # Visits are partitioned by end date, so an extended one leaves the previous day's partition.
        channel_count = F.size("channels").cast("long")
        visits = daily_state.filter("is_last_day").withColumn(
            "channel_count", channel_count
        )
        self._visits.revise(
            visits.withColumn("day", day_of("last_poll")),
            visitors,
            [previous_day, *days],
        )


def _build_visit_segments(seats: DataFrame) -> DataFrame:
    """Build one segment per visitor and poll, keeping the totals of any stored visit ending there."""
    return seats.groupBy(*_VISITOR_KEYS, F.col("datetime").alias("last_poll")).agg(
        F.flatten(F.collect_list("channels")).alias("channels"),
        F.min(F.coalesce("first_poll", "datetime")).alias("first_poll"),
        F.max(F.coalesce("poll_count", F.lit(1))).alias("poll_count"),
    )


def _merge_segments_by_day(segments: DataFrame) -> DataFrame:
    """Merge non-overlapping segments into visits, with one row of running totals per day."""
    visitor_window = Window.partitionBy(*_VISITOR_KEYS).orderBy("last_poll")
    is_new_visit = further_apart(
        F.lag("last_poll").over(visitor_window), "first_poll", MAX_POLL_GAP
    )
    visit_window = Window.partitionBy(*_VISITOR_KEYS, "visit").orderBy("day")
    cumulative_channels = F.flatten(F.collect_set("channels").over(visit_window))
    return (
        segments.withColumn("is_new_visit", is_new_visit)
        .withColumn("visit", F.count_if("is_new_visit").over(visitor_window))
        .groupBy(*_VISITOR_KEYS, "visit", day_of("last_poll").alias("day"))
        .agg(
            F.min("first_poll").alias("first_poll"),
            F.max("last_poll").alias("last_poll"),
            F.sum("poll_count").alias("poll_count"),
            F.flatten(F.collect_set("channels")).alias("channels"),
        )
        .withColumns(
            {
                "first_poll": F.min("first_poll").over(visit_window),
                "poll_count": F.sum("poll_count").over(visit_window),
                "channels": F.sort_array(F.array_distinct(cumulative_channels)),
                "is_last_day": F.isnull(F.lead("day").over(visit_window)),
            }
        )
    )
