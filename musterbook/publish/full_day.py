"""End-to-end daily pipeline: load polls and exports, merge the server list, and publish."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.times import today
from musterbook.ingest.rosters import RosterLoad, RunTimes, load_rosters
from musterbook.publish.report import PublishedReport, publish_overlap_report
from musterbook.sources.tables import Tables
from musterbook.streaming.loads import stream_snapshots
from musterbook.upkeep.server_list import merge_server_details, open_server_list


def full_day_run(
    spark: SparkSession,
    landing_dir: str,
    export_dir: str,
    table_dir: str,
    tracked_servers: DataFrame | str,
    home_id: str,
    excluded_ids: Sequence[str] = (),
    as_of: date | None = None,
    report_dir: str | None = None,
    run_at: RunTimes = None,
) -> tuple[RosterLoad, PublishedReport]:
    """Ingest all landed data and publish the overlap report for `as_of` (default: today).

    The report uses the merged server list: polled names and languages plus manually set factions
    and clans. Every step is idempotent, so the job is safe to rerun after a success or failure.
    """
    stream_snapshots(spark, landing_dir, tracked_servers, table_dir).awaitTermination()
    roster_load = load_rosters(spark, export_dir, table_dir, run_at)
    tables = Tables(spark, table_dir)
    server_list = open_server_list(tables)
    merge_server_details(server_list, tables.servers)
    report = publish_overlap_report(
        tables,
        home_id,
        excluded_ids,
        report_dir,
        as_of=as_of or today(),
        servers=server_list.read(),
    )
    return roster_load, report
