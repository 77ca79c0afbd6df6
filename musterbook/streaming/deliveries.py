"""Shared helpers and base classes for reading streams and processing micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from musterbook.functions.times import day_of
from musterbook.operators.periods import filter_time_range
from musterbook.scratch import scratch_scope
from musterbook.session import configure_session
from musterbook.sizing import (
    TASK_ROWS,
    apply_read_limits,
    ensure_min_shuffle_partitions,
)
from musterbook.sources.schemas import STORED_TABLE_SCHEMAS
from musterbook.sources.store import HistoryTable, SummaryTable
from musterbook.sources.watching import file_stream_reader


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, limit_batch_size: bool = False
) -> DataFrame:
    """Stream rows of table `name` from Parquet files arriving under `source_dir`.

    The directory may be the stored table itself, so that a job consumes new loads. A backlog is read
    as a single micro-batch unless `limit_batch_size` is set; see `file_stream_reader`.
    """
    reader = file_stream_reader(apply_read_limits(spark), limit_batch_size).schema(
        STORED_TABLE_SCHEMAS[name]
    )
    return reader.option("recursiveFileLookup", "true").parquet(source_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler(batch_df, load_id)` for each micro-batch. A replay has the same rows and id."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids alone would collide between two streams that append to the same table.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class Delivery:
    """A micro-batch with its load id, dates, event-time range and row count."""

    rows: DataFrame
    load_id: str
    dates: list[date]
    start: datetime
    end: datetime
    count: int

    @classmethod
    def of(cls, batch_df: DataFrame, load_id: str) -> "Delivery | None":
        """Build a `Delivery` from `batch_df`, or return None if it is empty."""
        epoch_seconds = F.unix_seconds("datetime")
        daily_stats_df = batch_df.groupBy(day_of()).agg(
            F.min(epoch_seconds), F.max(epoch_seconds) + 1, F.count("*")
        )
        if not (daily_stats := sorted(daily_stats_df.collect())):
            return None
        dates, starts, ends, counts = zip(*daily_stats)
        start, end = (
            datetime.fromtimestamp(s, timezone.utc) for s in (starts[0], ends[-1])
        )
        return cls(batch_df, load_id, list(dates), start, end, sum(counts))

    def nearby(self, table: HistoryTable) -> DataFrame:
        """Read the rows of `table` within this micro-batch's dates and event-time range."""
        return filter_time_range(table.read(self.dates), self.start, self.end)


class LiveTable(ABC):
    """A table maintained by a streaming query, with its state and checkpoint in `folder`."""

    has_watermark = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder
        self._progress_dir = f"{folder}/progress"

    def input(self, read_table: Callable[[str], DataFrame]) -> DataFrame:
        """Return this table's input, using `read_table` to read stored tables by name."""
        return read_table("voice_users")

    @abstractmethod
    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that updates this table from `stream_df`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last micro-batch."""

    def _history(self, name: str, schema: StructType) -> HistoryTable:
        return HistoryTable(self.spark, f"{self.folder}/{name}", schema)

    def _summary(self, name: str, schema: StructType) -> SummaryTable:
        return SummaryTable(
            self.spark, f"{self.folder}/{name}", schema, date_column="day"
        )


class RevisableTable(LiveTable):
    """A streaming table that stays exact with arbitrarily late data.

    A watermark would drop late rows, and without one Spark's state store would keep the full
    history on the executors. State is kept in date-partitioned tables instead, and a micro-batch
    reads and rewrites only the partitions that it can affect. Every step is idempotent, so an
    interrupted micro-batch can be safely replayed.
    """

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            stream_df, self.deliver, self._progress_dir, interval
        )

    def deliver(self, batch_df: DataFrame, load_id: str) -> None:
        """Process one batch from the stream or from a backfill."""
        if batch := Delivery.of(batch_df, load_id):
            # A streaming micro-batch uses its own SparkSession, so configure both sessions.
            for session in (self.spark, batch_df.sparkSession):
                ensure_min_shuffle_partitions(session, batch.count // TASK_ROWS)
            self._update(batch)

    @abstractmethod
    def _update(self, batch: Delivery) -> None:
        """Apply `batch` to the state and result tables."""
