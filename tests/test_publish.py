"""Tests for sheet publishing, the daily batch and streaming runs, and dashboards."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterbook import Tables
from musterbook.plans.voice.online import run_hourly_online
from musterbook.publish import dashboards, report
from musterbook.sources import sheet
from musterbook.streaming.loads import stream_rosters
from tests.awkward import NAMES
from tests.support import (
    at,
    to_multiset,
    columns,
    make_export_text,
    fail_once,
    capture_write_plans,
    values,
    write_files,
)


def read_sheet_rows(folder):
    """Read the sheet's CSV files without Spark, as an external consumer would."""
    rows = []
    for part_file in sorted(Path(folder, "sheet").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def make_member_exports(tag, *users):
    return {f"members-{server}-{tag}.txt": make_export_text(*users) for server in "12"}


def test_sheet_round_trips_edge_case_values(spark, folder):
    texts = [
        *NAMES,
        "\r",
        "end\\",
        '""',
        "#",
        "\t",
        "null",
        "1234567890123456789",
        "я" * 50_000,
    ]
    df = columns(spark, text=texts, n=range(1, len(texts) + 1))
    assert sheet.write_sheet(df.orderBy("n"), folder, "label") == len(texts)
    assert [row["text"] for row in read_sheet_rows(folder)] == [
        text or "" for text in texts
    ]
    assert to_multiset(sheet.read_sheet(spark, folder, df.schema)) == to_multiset(
        (n, text or None, n, "label") for n, text in enumerate(texts, 1)
    )


def test_multi_file_sheet_preserves_order_and_is_fully_overwritten(
    spark, folder, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sheet, "ROWS_PER_FILE", 10)
    df = spark.range(200).orderBy(F.desc("id"))
    sheet.write_sheet(df, folder, "long")
    numbered_df = sheet.read_sheet(spark, folder, df.schema)
    assert to_multiset(numbered_df) == to_multiset(
        (200 - n, n, "long") for n in range(200)
    )
    sheet.write_sheet(spark.range(1), folder, "short")
    assert read_sheet_rows(folder) == [{"id": "0"}]


def test_roster_stream_ingests_each_file_once(spark, folder):
    def ingest_files(file_contents):
        exports_dir = write_files(f"{folder}/exports", file_contents)
        stream_rosters(spark, exports_dir, folder, at("04-06")).awaitTermination()

    ingest_files(
        {
            "a.txt": make_export_text("a", "a"),
            "bad.txt": "x",
            "c.log": make_export_text("c"),
        }
    )
    ingest_files({"[b] 03:00.txt": make_export_text("b"), "empty.txt": ""})
    ingest_files(
        {
            "_c.txt": make_export_text("c"),
            ".d.txt": make_export_text("d"),
            "a.txt": make_export_text("e"),
        }
    )
    ingest_files({})
    assert values(Tables(spark, folder).roster, "user_id") == list("aabcde")


def test_dashboard_refresh_is_atomic(
    spark, folder, awkward_dir, empty_dir, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    manifest = dashboards.run_dashboard_refresh(spark, awkward_dir, folder).collect()
    for name in ("voice_users", "user_guild"):
        assert "".join(plans).count(f"{name}.parquet") == 1
    assert {row.tab for row in manifest} == {"all_servers", "one_server", "one_member"}
    for row in manifest:
        assert (
            dashboards.read_dataset(spark, folder, row.dataset).count()
            == row.row_count
            > 0
        )

    fail_once(monkeypatch, dashboards, "_store")
    with pytest.raises(OSError):
        dashboards.run_dashboard_refresh(spark, empty_dir, folder)
    published_df = dashboards.read_dataset(spark, folder, "hourly_online")
    assert to_multiset(published_df) == to_multiset(
        run_hourly_online(spark, awkward_dir)
    )

    dashboards.run_dashboard_refresh(spark, empty_dir, folder)
    assert dashboards.read_dataset(spark, folder, "hourly_online").count() == 0
