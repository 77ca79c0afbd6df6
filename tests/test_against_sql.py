"""Check that each job with a reference SQL file matches that query's result in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from musterbook.catalog import discover_jobs
from musterbook.publish.report import (
    run_overlap_report_preview,
    run_overlap_report_publish,
)
from tests.support import assert_matches, connect_duckdb, read_sql_file

JOBS = discover_jobs()
PACKAGES = {name: inspect.getmodule(job).__package__ for name, job in JOBS.items()}
JOBS_WITH_SQL = [
    name for name in JOBS if (files(PACKAGES[name]) / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, table_dir):
    """Yield a comparison future per job, run concurrently because small jobs leave cores idle."""

    def compare(name):
        connection = connect_duckdb(table_dir)
        assert_matches(
            JOBS[name](spark, table_dir),
            connection.sql(read_sql_file(PACKAGES[name], name)),
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare, name) for name in JOBS_WITH_SQL}


def connect_sheet_database(table_dir):
    connection = connect_duckdb(table_dir)
    for package, name in [
        ("plans.overlap", "overlap_report"),
        ("publish", "report_sheet"),
    ]:
        connection.sql(read_sql_file(f"musterbook.{package}", name)).create(name)
    return connection


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_published_sheet_matches_reference_sql(spark, table_dir):
    connection = connect_sheet_database(table_dir)
    assert_matches(
        run_overlap_report_publish(spark, table_dir), connection.table("report_sheet")
    )


def test_preview_returns_first_rows_of_sheet(spark, sample_dir):
    connection = connect_sheet_database(sample_dir)
    expected = connection.sql(read_sql_file("musterbook.publish", "report_preview"))
    assert_matches(run_overlap_report_preview(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_WITH_SQL, "dashboard_refresh"})
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
