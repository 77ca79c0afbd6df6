"""Test the physical plans of reports when no table is small enough to broadcast."""

import inspect
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrameWriter
from musterbook.catalog import discover_jobs
from musterbook.plans.overlap import report as overlap
from musterbook.scratch import materialize
from musterbook.session import execute_concurrently
from tests.support import final_plan

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if ".plans." in inspect.getmodule(job).__name__
}
FORBIDDEN_OPERATORS = (
    "Broadcast",
    "CartesianProduct",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def test_plans_have_no_forced_broadcast_cross_join_or_python_udf(
    spark, awkward_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = ContextVar("plans")
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.get().append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    def find_forbidden_operators(report):
        """Return the forbidden operators in a report's intermediate and final plans."""
        plans.set([])
        plan_text = final_plan(report(spark, awkward_dir)) + "".join(plans.get())
        return [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    violations = execute_concurrently(
        spark,
        {
            name: partial(find_forbidden_operators, job)
            for name, job in REPORT_JOBS.items()
        },
    )
    assert violations == {name: [] for name in REPORT_JOBS}


def test_filters_and_projections_are_pushed_down_to_scan(spark, awkward_dir):
    plan = final_plan(REPORT_JOBS["active_by_category"](spark, awkward_dir))
    scan = next(line for line in plan.splitlines() if "voice_users.parquet" in line)
    assert "GreaterThanOrEqual(datetime,2025-04-06" in scan
    assert (
        "ReadSchema: struct<datetime:timestamp,user_id:string,server_id:string>" in scan
    )


def find_file_scans(plan, table=""):
    return [line for line in plan.splitlines() if "FileScan" in line and table in line]


def test_overlap_report_scans_full_voice_history_once(spark, awkward_dir, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(overlap, "materialize", record_plan_and_materialize)
    record_plan_and_materialize(overlap.run_overlap_report(spark, awkward_dir))
    voice_scans = find_file_scans("".join(plans), "voice_users.parquet")
    assert sum("GreaterThanOrEqual(datetime" not in scan for scan in voice_scans) == 1
