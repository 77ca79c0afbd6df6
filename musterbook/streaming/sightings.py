"""Live tables of voice observations: deduplicated, joined with games, and latest per user."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterbook.functions.ordering import latest_struct
from musterbook.operators.joins import join_dimension
from musterbook.session import execute_concurrently
from musterbook.sources.schemas import (
    LOAD_ID,
    PARTITION_DATE,
    STRING,
    TIMESTAMP,
    VOICE_USERS_SCHEMA,
    make_schema,
)
from musterbook.sources.store import KeyedTable
from musterbook.streaming.deliveries import (
    Delivery,
    LiveTable,
    RevisableTable,
    start_foreach_batch,
)
from musterbook.streaming.stays import (
    PACKED_VOICE_SCHEMA,
    PACKED_GAME_SCHEMA,
    PackedTimestampTable,
)

GAME_IN_VOICE_SCHEMA = make_schema(
    datetime=TIMESTAMP,
    user_id=STRING,
    server_id=STRING,
    voice_id=STRING,
    user_activity_name=STRING,
)
LAST_SEEN_SCHEMA = make_schema(
    user_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    server_id=STRING,
    voice_id=STRING,
    voice_name=STRING,
)


class DistinctVoice(RevisableTable):
    """Voice rows deduplicated across all feeds. The table doubles as the deduplication state."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rows = self._history("voice", VOICE_USERS_SCHEMA)

    def read(self) -> DataFrame:
        return self._rows.read().select(*VOICE_USERS_SCHEMA.names)

    def _update(self, batch: Delivery) -> None:
        self._rows.append_unseen(batch.rows, batch.nearby(self._rows), batch.load_id)


class GamesInVoice(RevisableTable):
    """Games played in voice channels, from joining voice and game rows on user and poll time.

    The two streams are unioned so that they share a checkpoint. Either side may arrive first.
    Each side is stored and joined as daily arrays of poll times, and only matches are exploded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seats = PackedTimestampTable(
            self.spark, f"{folder}/seats", PACKED_VOICE_SCHEMA
        )
        self._games = PackedTimestampTable(
            self.spark, f"{folder}/games", PACKED_GAME_SCHEMA
        )
        self._matches = self._history("matches", GAME_IN_VOICE_SCHEMA)

    def input(self, open_table: Callable[[str], DataFrame]) -> DataFrame:
        voice = open_table("voice_users").withColumn("is_voice", F.lit(True))
        games = open_table("user_activity").withColumn("is_voice", F.lit(False))
        return voice.unionByName(games, allowMissingColumns=True)

    def read(self) -> DataFrame:
        return self._matches.read().select(*GAME_IN_VOICE_SCHEMA.names)

    def _update(self, batch: Delivery) -> None:
        load_id = batch.load_id
        is_voice = F.col("is_voice")

        def update_join_state(
            table: PackedTimestampTable, df: DataFrame, side: str
        ) -> DataFrame:
            table.add(df, load_id)
            polls_in_range = F.filter(
                "stamps", lambda ts: (ts >= batch.start) & (ts < batch.end)
            )
            is_new = (F.col(LOAD_ID) == load_id).alias(f"is_new_{side}")
            packed = table.read(batch.dates).filter(F.size(polls_in_range) > 0)
            return packed.select(
                *table.keys,
                PARTITION_DATE,
                polls_in_range.alias(f"{side}_polls"),
                is_new,
            )

        state_updates = {
            "seats": partial(
                update_join_state, self._seats, batch.rows.filter(is_voice), "seat"
            ),
            "games": partial(
                update_join_state, self._games, batch.rows.filter(~is_voice), "game"
            ),
        }
        voice, games = execute_concurrently(self.spark, state_updates).values()
        matches = (
            join_dimension(voice, games, ["user_id", PARTITION_DATE])
            .filter(F.col("is_new_seat") | F.col("is_new_game"))
            .withColumn(
                "datetime", F.explode(F.array_intersect("seat_polls", "game_polls"))
            )
        )
        self._matches.append_unseen(matches, batch.nearby(self._matches), load_id)


class LastSeen(LiveTable):
    """Each user's first and last voice timestamps, with their latest server and channel.

    The state is one row per user regardless of history length, so it is kept in Spark's state
    store. Update mode emits only the users in each micro-batch, and only those are upserted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark, f"{folder}/last_seen", LAST_SEEN_SCHEMA, ["user_id"]
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        channel_columns = ("server_id", "voice_id", "voice_name")
        latest = latest_struct(*channel_columns)
        users = stream.groupBy("user_id").agg(
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            *(latest[name].alias(name) for name in channel_columns),
        )
        return start_foreach_batch(
            users, self._upsert, self._progress_dir, interval, "update"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updates: DataFrame, _: str) -> None:
        self._table.upsert(updates)
