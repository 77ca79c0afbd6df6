"""Streaming state that packs a day's observations into one row with an array of timestamps."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from musterbook.functions.times import day_of
from musterbook.operators.presence import pack_timestamps
from musterbook.sources.schemas import STRING, TIMESTAMP, make_schema
from musterbook.sources.store import HistoryTable

_TIMESTAMP_FIELDS = {"datetime": TIMESTAMP, "stamps": ArrayType(TIMESTAMP)}
PACKED_VOICE_SCHEMA = make_schema(
    **_TIMESTAMP_FIELDS, user_id=STRING, server_id=STRING, voice_id=STRING
)
PACKED_GAME_SCHEMA = make_schema(
    **_TIMESTAMP_FIELDS, user_id=STRING, user_activity_name=STRING
)


class PackedTimestampTable(HistoryTable):
    """Distinct timestamps (`stamps`) and their minimum (`datetime`) per load, date and `keys`."""

    @property
    def keys(self) -> list[str]:
        """The grouping columns shared by all observations in a packed row."""
        return [name for name in self.schema.names if name not in _TIMESTAMP_FIELDS]

    def add(self, df: DataFrame, load_id: str) -> None:
        """Pack individual observations and append them to the table."""
        packed = pack_timestamps(df, *self.keys, day_of()).withColumn(
            "datetime", F.array_min("stamps")
        )
        # Skip the rebalance: the aggregation's shuffle has already sized the partitions to the data.
        self.append(packed, load_id, rebalance=False)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the packed rows for `days`, treating a row without `stamps` as one observation."""
        return (
            super()
            .read(days)
            .withColumn("stamps", F.coalesce("stamps", F.array("datetime")))
        )
