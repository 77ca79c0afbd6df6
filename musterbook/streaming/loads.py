"""Streaming ingestion. Each micro-batch runs the batch code, so both modes produce the same rows."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from musterbook.ingest.rosters import RunTimes, load_rosters
from musterbook.ingest.snapshots import append_polls
from musterbook.publish.report import publish_overlap_report
from musterbook.scratch import materialize
from musterbook.sources.exports import watch_exports
from musterbook.sources.polls import read_poll_stream
from musterbook.sources.tables import Tables
from musterbook.streaming.deliveries import start_foreach_batch
from musterbook.upkeep.server_list import upsert_polled_details, open_server_list


def stream_snapshots(
    spark: SparkSession,
    landing_dir: str,
    tracked: DataFrame | str,
    table_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming poll record to the voice, game and size tables exactly once.

    A failure between the three writes is safe: the micro-batch is replayed with the same load ID.
    If `tracked` is the path of a Parquet table, it is reread for each micro-batch. Each server's
    latest metadata is staged for the next server list merge.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        tracked_df = (
            spark.read.parquet(tracked) if isinstance(tracked, str) else tracked
        )
        tables = Tables(spark, table_dir)
        polls = materialize(batch_df)
        append_polls(polls, tracked_df, tables, load_id)
        upsert_polled_details(open_server_list(tables), polls)

    checkpoint_dir = f"{table_dir}/progress/snapshots"
    return start_foreach_batch(
        read_poll_stream(spark, landing_dir), process_batch, checkpoint_dir, interval
    )


def stream_rosters(
    spark: SparkSession,
    export_dir: str,
    table_dir: str,
    run_at: RunTimes = None,
    interval: str | None = None,
    after_load: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Load each export that arrives in `export_dir` exactly once, then call `after_load`."""

    def process_batch(*_: object) -> None:
        # The stream only signals a directory change; the audit table determines which files to load.
        load_rosters(spark, export_dir, table_dir, run_at)
        if after_load:
            after_load()

    checkpoint_dir = f"{table_dir}/progress/rosters"
    return start_foreach_batch(
        watch_exports(spark, export_dir), process_batch, checkpoint_dir, interval
    )


def stream_report_refresh(
    spark: SparkSession,
    export_dir: str,
    table_dir: str,
    home_id: str,
    excluded_ids: Sequence[str],
    report_dir: str | None = None,
    run_at: RunTimes = None,
    interval: str | None = None,
    as_of: Callable[[], date] | None = None,
) -> StreamingQuery:
    """Load exports as they arrive and republish the report after every micro-batch.

    `as_of` is called on each refresh to get the end date of the report week. If it is omitted,
    the roster's date is used.
    """

    def publish() -> None:
        tables = Tables(spark, table_dir)
        publish_overlap_report(
            tables, home_id, excluded_ids, report_dir, as_of=as_of and as_of()
        )

    return stream_rosters(
        spark, export_dir, table_dir, run_at, interval, after_load=publish
    )
