"""Publish the overlap report as a sheet, standalone or as the last step of the daily run."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.times import as_utc
from musterbook.ingest.rosters import RosterLoad, RunTimes, load_rosters
from musterbook.operators.periods import filter_latest_date
from musterbook.plans.overlap.report import overlap_report, run_overlap_report
from musterbook.scratch import new_scratch_path
from musterbook.session import execute_concurrently
from musterbook.settings import configurable
from musterbook.sources.sheet import read_sheet, write_sheet
from musterbook.sources.store import VersionedFolder
from musterbook.sources.tables import Tables
from musterbook.upkeep.first_voice import refresh_first_voice
from musterbook.upkeep.profiles import refresh_profiles

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Placeholder for null dates in the sheet.
NULL_DATE_TEXT = "None"

# The sheet is sorted by overlap count, then by these columns, then by all remaining columns.
SORT_COLUMNS = (
    "server2_name",
    "voice_yesterday_hour_utc",
    "voice_last_7_days_utc",
    "user_name",
    "user_id",
    "server2_server_id",
)


@dataclass(frozen=True)
class PublishedReport:
    """A published report's typed `rows`, output directory, run label, row count and preview."""

    rows: DataFrame
    folder: str
    run_label: str | None
    row_count: int
    preview: list[Row]

    def read_back(self) -> DataFrame:
        """Read the published sheet, including row numbers and the run label."""
        return read_sheet(
            self.rows.sparkSession, self.folder, format_as_sheet(self.rows).schema
        )


def format_as_sheet(report: DataFrame) -> DataFrame:
    """Cast date columns to strings and sort the report by shared member count, descending."""
    other_columns = [name for name in report.columns if name not in SORT_COLUMNS]
    tiebreakers = [F.asc_nulls_last(name) for name in (*SORT_COLUMNS, *other_columns)]
    formatted_dates = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(NULL_DATE_TEXT))
        for name, dtype in report.dtypes
        if dtype == "date"
    }
    return report.withColumns(formatted_dates).orderBy(
        F.desc("count_common_server"), *tiebreakers
    )


def publish_overlap_report(
    tables: Tables,
    home_id: str,
    excluded_ids: Sequence[str],
    report_dir: str | None = None,
    run_at: datetime | None = None,
    as_of: date | None = None,
    servers: DataFrame | None = None,
    keep_state: bool = True,
) -> PublishedReport:
    """Compute the report from `tables` and replace the published sheet.

    Output goes to `report_dir`, by default `overlap_report` in the table directory. The run label
    is `run_at`, by default the latest roster load time. Rows, sheet and label are committed
    atomically, so a failure leaves the previous version intact. `servers` overrides the manually
    maintained server list.

    With `keep_state`, incremental state is stored alongside the report, so the next run reads
    only the last week and any dates that have changed.
    """
    output_dir = report_dir or f"{tables.folder}/overlap_report"
    state = {}
    roster, voice = tables.roster, tables.voice
    if keep_state:
        refresh_tasks = {
            "profiles": partial(refresh_profiles, roster, f"{output_dir}/profiles"),
            "first_heard": partial(
                refresh_first_voice, voice, f"{output_dir}/first_voice"
            ),
        }
        state = execute_concurrently(tables.spark, refresh_tasks)
    servers = tables.servers if servers is None else servers
    report = overlap_report(
        roster, servers, voice, home_id, excluded_ids, as_of, **state
    )
    label = _run_label(roster, run_at)
    with VersionedFolder(tables.spark, output_dir).next_version() as version_dir:
        report.write.mode("overwrite").parquet(f"{version_dir}/rows")
        stored_report = tables.spark.read.schema(report.schema).parquet(
            f"{version_dir}/rows"
        )
        row_count = write_sheet(format_as_sheet(stored_report), version_dir, label)
    preview = format_as_sheet(stored_report).take(PREVIEW_ROWS)
    log.info(
        "Published %d rows to %s as of %s, starting with:",
        row_count,
        version_dir,
        label,
    )
    for row in preview:
        log.info("%s", row)
    return PublishedReport(stored_report, version_dir, label, row_count, preview)


def _run_label(roster: DataFrame, run_at: datetime | None) -> str | None:
    if run_at is not None:
        return f"{as_utc(run_at):%Y-%m-%d %H:%M}"
    latest_load_time = F.date_format(F.max("datetime"), "yyyy-MM-dd HH:mm")
    return filter_latest_date(roster).select(latest_load_time).first()[0]


def get_published_folder(spark: SparkSession, report_dir: str) -> str:
    """Return the current report version's directory, which contains `sheet`, `label` and `rows`."""
    return VersionedFolder(spark, report_dir).current()


def read_published_rows(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the typed rows of the latest report published in `report_dir`."""
    return spark.read.parquet(f"{get_published_folder(spark, report_dir)}/rows")


def daily_run(
    spark: SparkSession,
    export_dir: str,
    table_dir: str,
    home_id: str,
    excluded_ids: Sequence[str],
    report_dir: str | None = None,
    run_at: RunTimes = None,
    as_of: date | None = None,
) -> tuple[RosterLoad, PublishedReport]:
    """Load the new exports, then republish the report from the stored tables.

    The reporting week ends at `as_of`, which defaults to the latest roster date. The job is
    idempotent, so it is safe to rerun after a success or a failure at any point.
    """
    roster_load = load_rosters(spark, export_dir, table_dir, run_at)
    tables = Tables(spark, table_dir)
    return roster_load, publish_overlap_report(
        tables, home_id, excluded_ids, report_dir, as_of=as_of
    )


@configurable
def run_overlap_report_publish(
    spark: SparkSession,
    table_dir: str,
    home_id: str,
    excluded_ids: Sequence[str] = (),
    as_of: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish the overlap report as a sorted sheet in `store_dir` and read it back."""
    tables = Tables(spark, table_dir)
    report_dir = store_dir or new_scratch_path(spark, "report")
    return publish_overlap_report(
        tables,
        home_id,
        excluded_ids,
        report_dir,
        as_of=as_of,
        keep_state=store_dir is not None,
    ).read_back()


@configurable
def run_overlap_report_preview(
    spark: SparkSession,
    table_dir: str,
    home_id: str,
    excluded_ids: Sequence[str] = (),
    as_of: date | None = None,
    count: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first `count` rows of the formatted report without publishing it."""
    return format_as_sheet(
        run_overlap_report(spark, table_dir, home_id, excluded_ids, as_of)
    ).limit(count)
