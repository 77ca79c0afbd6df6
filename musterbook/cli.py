"""Load community activity into a folder of tables, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from musterbook.catalog import discover_jobs
from musterbook.functions.times import today
from musterbook.ingest.rosters import load_rosters
from musterbook.plans.stored.runner import stored_query
from musterbook.publish.full_day import full_day_run
from musterbook.publish.report import daily_run
from musterbook.session import build_session
from musterbook.settings import read_settings, get_job_settings, use_settings
from musterbook.sources.schemas import STORED_TABLE_SCHEMAS
from musterbook.sources.selection import Selection
from musterbook.sources.tables import Tables
from musterbook.streaming.loads import (
    stream_report_refresh,
    stream_rosters,
    stream_snapshots,
)
from musterbook.streaming.online import count_dropped_user_hours
from musterbook.streaming.registry import LIVE_TABLES, start_live_table
from musterbook.upkeep.history import import_history

log = logging.getLogger(__name__)

_VALUE_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(",") if text else [],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        if args.settings:
            use_settings(read_settings(args.settings))
        if args.command == "run":
            args.set = _parse_job_arguments(discover_jobs()[args.job], dict(args.set))
        if "home" in args:
            _resolve_report_options(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    args.action(build_session(), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report or maintenance job by name."""
    _write_or_show(
        discover_jobs()[args.job](spark, args.tables, **args.set), args.output
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL file over the five stored tables."""
    _write_or_show(
        stored_query(Tables(spark, args.tables), args.file, dict(args.set)), args.output
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy existing history into the date-partitioned layout."""
    source = Tables(spark, args.source)
    target = Tables(spark, args.tables)
    for name, count in import_history(source, target, args.names).items():
        print(f"{name}: {count} rows")


def _load_polls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append newly landed poll records to the voice, game and size tables."""
    tracked_path = _resolve_tracked_path(spark, args)
    stream_snapshots(
        spark, args.landing, tracked_path, args.tables, args.every
    ).awaitTermination()


def _load_rosters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new member exports to the roster history."""
    if args.every:
        stream_rosters(
            spark, args.exports, args.tables, args.run_at, args.every
        ).awaitTermination()
    else:
        load_rosters(spark, args.exports, args.tables, args.run_at)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new member exports, then republish the overlap report."""
    job_args = (
        spark,
        args.exports,
        args.tables,
        args.home,
        args.exclude,
        args.report,
        args.run_at,
    )
    if args.every:
        query = stream_report_refresh(
            *job_args, args.every, lambda: args.as_of or today()
        )
        query.awaitTermination()
    else:
        daily_run(*job_args, args.as_of or today())


def _run_full_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load polls and exports, merge the server list, and republish the overlap report."""
    paths = (
        args.landing,
        args.exports,
        args.tables,
        _resolve_tracked_path(spark, args),
    )
    full_day_run(
        spark, *paths, args.home, args.exclude, args.as_of, args.report, args.run_at
    )


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table from newly loaded rows."""
    tables = Tables(spark, args.tables)
    query = start_live_table(args.name, tables, args.store, args.every)
    query.awaitTermination()
    if dropped_count := count_dropped_user_hours(query):
        log.warning("%d user-hours came too late and were dropped.", dropped_count)


def _resolve_tracked_path(spark: SparkSession, args: argparse.Namespace) -> str:
    return args.tracked or Tables(spark, args.tables).path("tracked_servers")


def _resolve_report_options(args: argparse.Namespace) -> None:
    site_settings = get_job_settings(daily_run)
    args.home = args.home or site_settings.get("home_id")
    args.exclude = (
        site_settings.get("excluded_ids", ()) if args.exclude is None else args.exclude
    )
    if not args.home:
        raise ValueError("name the home server with --home or as home_id in --settings")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _parse_job_arguments(
    job: Callable[..., DataFrame], settings: dict[str, str]
) -> dict[str, object]:
    """Parse each setting according to its type annotation on the job or on `Selection`."""
    job_params = dict(list(inspect.signature(job).parameters.items())[2:])
    filter_params = (
        dict(inspect.signature(Selection).parameters) if "only" in job_params else {}
    )
    parsers = {}
    for name, param in (job_params | filter_params).items():
        param_type = param.annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        if param_type in _VALUE_PARSERS:
            parsers[name] = _VALUE_PARSERS[param_type]
    if unknown := sorted(settings.keys() - parsers.keys()):
        raise ValueError(f"unknown settings {unknown}; this job takes {list(parsers)}")
    required = {
        name for name, param in job_params.items() if param.default is param.empty
    }
    if missing := sorted(required - settings.keys() - get_job_settings(job).keys()):
        raise ValueError(f"this job needs the settings {missing}")
    arguments = {name: parsers[name](text) for name, text in settings.items()}
    if filter_args := {
        name: arguments.pop(name) for name in filter_params if name in arguments
    }:
        arguments["only"] = Selection(**filter_args)
    return arguments


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    job_options = argparse.ArgumentParser(add_help=False)
    job_options.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    job_options.add_argument(
        "--output", help="new Parquet folder for the result; else it is previewed"
    )

    trigger_options = argparse.ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--every", help='keep running at this interval, such as "30 minutes"'
    )

    export_options = argparse.ArgumentParser(add_help=False)
    export_options.add_argument(
        "--exports", required=True, help="folder of member export files"
    )
    export_options.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="UTC stamp of the new rows; else each file's modification time",
    )

    poll_options = argparse.ArgumentParser(add_help=False)
    poll_options.add_argument(
        "--landing", required=True, help="folder of JSON Lines poll records"
    )
    poll_options.add_argument(
        "--tracked", help="Parquet table of feed and server_id, if kept elsewhere"
    )

    report_options = argparse.ArgumentParser(add_help=False)
    report_options.add_argument("--home", help="id of the home server")
    report_options.add_argument("--exclude", nargs="*", metavar="USER_ID")
    report_options.add_argument(
        "--as-of", type=date.fromisoformat, help="end of the week; else today"
    )
    report_options.add_argument(
        "--report", help="folder of the report; else overlap_report in --tables"
    )

    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` accepts.")

    def add_command(
        name: str, action: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.add_argument(
            "--tables", required=True, help="folder of the stored tables"
        )
        subparser.add_argument("--settings", help="TOML file with the site's settings")
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run_job, job_options).add_argument(
        "job", choices=discover_jobs(), metavar="JOB"
    )
    add_command("sql", _run_sql, job_options).add_argument("file")

    import_parser = add_command("import", _import_history)
    import_parser.add_argument(
        "--source", required=True, help="folder of <name>.parquet tables"
    )
    import_parser.add_argument(
        "--names",
        nargs="+",
        choices=STORED_TABLE_SCHEMAS,
        default=list(STORED_TABLE_SCHEMAS),
    )

    add_command("load-polls", _load_polls, poll_options, trigger_options)
    add_command("load-rosters", _load_rosters, export_options, trigger_options)
    add_command("daily", _run_daily, export_options, report_options, trigger_options)
    add_command("full-day", _run_full_day, poll_options, export_options, report_options)

    live_parser = add_command("live", _run_live, trigger_options)
    live_parser.add_argument("name", choices=LIVE_TABLES)
    live_parser.add_argument(
        "--store", help="folder of the live table; else live/NAME in --tables"
    )
    return parser
