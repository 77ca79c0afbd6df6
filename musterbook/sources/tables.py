"""Access to the tables in a community's data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.session import configure_session
from musterbook.sizing import scale_partitions_to_table
from musterbook.sources.schemas import LOAD_ID, RAW_TABLE_SCHEMAS, STORED_TABLE_SCHEMAS
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.store import HistoryTable


class Tables:
    """Tables at `<folder>/<name>.parquet`: single files, plain directories or history tables.

    A table's file listing is cached on first use, so all results built from one `Tables` instance
    see the same snapshot, even during concurrent loads. History tables also expose their partition
    date, which the filters in `musterbook.operators.periods` use for partition pruning.
    `only` applies dashboard filters to the four poll and roster history tables.
    """

    def __init__(self, spark: SparkSession, folder: str, only: Selection = SELECT_ALL):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._only = only
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of table `name`."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a stored or raw table with its declared schema."""
        if name not in self._opened:
            reader = self.spark.read.schema(
                (STORED_TABLE_SCHEMAS | RAW_TABLE_SCHEMAS)[name]
            )
            self._opened[name] = scale_partitions_to_table(
                reader.parquet(self.path(name))
            ).drop(LOAD_ID)
        return self._opened[name]

    def history(self, name: str, schema: StructType | None = None) -> HistoryTable:
        """Return table `name` as a load target. `schema` is optional for the five stored tables."""
        return HistoryTable(
            self.spark, self.path(name), schema or STORED_TABLE_SCHEMAS[name]
        )

    @property
    def voice(self) -> DataFrame:
        """`voice_users`: the users in each voice channel at each poll."""
        return self._only.of(self.read("voice_users"))

    @property
    def activity(self) -> DataFrame:
        """`user_activity`: the games each user was playing at each poll."""
        return self._only.of(self.read("user_activity"))

    @property
    def sizes(self) -> DataFrame:
        """`server_info`: each server's reported member count at each poll."""
        return self._only.of(self.read("server_info"))

    @property
    def servers(self) -> DataFrame:
        """`server_full_info`: each server's metadata, faction and clan by season."""
        return self.read("server_full_info")

    @property
    def roster(self) -> DataFrame:
        """`user_guild`: each server's members and their roles at each daily load."""
        return self._only.of(self.read("user_guild"))

    @property
    def exports(self) -> DataFrame:
        """`roster_files`: an archive of member exports, one row per file."""
        return self.read("roster_files")

    @property
    def polls(self) -> DataFrame:
        """`server_polls`: raw records, one per feed, poll and server."""
        return self.read("server_polls")

    @property
    def tracked(self) -> DataFrame:
        """`tracked_servers`: the servers whose voice channels each feed records."""
        return self.read("tracked_servers")
