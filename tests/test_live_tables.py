"""Test that live tables match their reference SQL in any arrival order and recover from failure."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from musterbook import Tables
from musterbook.sources.store import HistoryTable, KeyedTable, SummaryTable
from musterbook.streaming.alerts import SizeAlerts
from musterbook.streaming.online import count_dropped_user_hours
from musterbook.streaming.registry import open_live_table, start_live_table
from musterbook.streaming.visits import VoiceVisits
from tests.support import (
    assert_matches,
    at,
    to_multiset,
    connect_duckdb,
    fail_once,
    make_dataframe,
    sighting,
    size,
    read_sql_file,
)

INPUT_TABLES = ("voice_users", "user_activity", "server_info")

# The last write of each job, where the test injects a failure.
LAST_WRITES = {
    "hourly_online": (SummaryTable, "replace_dates", "/hours"),
    "active_by_faction": (SummaryTable, "replace_dates", "/windows"),
    "distinct_voice": (HistoryTable, "append", "/voice"),
    "matched_games": (HistoryTable, "append", "/matches"),
    "last_seen": (KeyedTable, "upsert", "/last_seen"),
    "voice_visits": (SummaryTable, "replace_dates", "/visits"),
    "size_alerts": (SummaryTable, "replace_dates", "/last_known"),
}


def split_into_batches(rows):
    """Return three batches: most older rows, newer rows, then late arrivals plus duplicates."""
    rng = random.Random(2)
    rng.shuffle(rows)
    older_rows = [row for row in rows if row["datetime"].date() < at("04-05").date()]
    newer_rows = [row for row in rows if row["datetime"].date() >= at("04-05").date()]
    late_rows = [
        row for row in older_rows[::3] if row["datetime"].date() >= at("03-30").date()
    ]
    on_time_rows = [row for row in older_rows if row not in late_rows]
    return [on_time_rows, newer_rows, late_rows + newer_rows[:20]]


@pytest.mark.parametrize("name", LAST_WRITES)
def test_matches_sql_despite_late_rows_duplicates_and_restart(
    spark, folder, awkward_dir, monkeypatch, name
):
    target = Tables(spark, folder)
    target.history("server_full_info").append(Tables(spark, awkward_dir).servers, "all")
    batches = {
        source: split_into_batches(
            pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()
        )
        for source in INPUT_TABLES
    }

    def process_available_data():
        start_live_table(name, target).awaitTermination()

    for batch_id in range(3):
        for source in INPUT_TABLES:
            target.history(source).append(
                make_dataframe(spark, source, batches[source][batch_id]), f"n{batch_id}"
            )
        if batch_id == 1:
            table_cls, method, suffix = LAST_WRITES[name]
            fail_once(
                monkeypatch,
                table_cls,
                method,
                lambda table, *_: table.path.endswith(suffix),
            )
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                process_available_data()
        process_available_data()

    package = (
        "musterbook.plans.voice" if name == "hourly_online" else "musterbook.streaming"
    )
    connection = connect_duckdb(awkward_dir)
    assert_matches(
        open_live_table(name, target).read(),
        connection.sql(read_sql_file(package, name)),
    )


@pytest.mark.parametrize("name", [name for name in LAST_WRITES if name != "last_seen"])
def test_batch_replay_is_idempotent(spark, folder, awkward_dir, name):
    tables = Tables(spark, awkward_dir)
    table = open_live_table(name, tables, folder)
    table.deliver(table.input(tables.read), "only")
    first_result = to_multiset(table.read())
    table.deliver(table.input(tables.read), "only")
    assert first_result and to_multiset(table.read()) == first_result


def test_late_event_merges_two_visits_across_midnight(spark, folder):
    visits = VoiceVisits(spark, folder)
    visits.deliver(
        make_dataframe(
            spark, "voice_users", map(sighting, ["04-01 23:30", "04-02 01:00"])
        ),
        "a",
    )
    assert visits.read().count() == 2
    visits.deliver(
        make_dataframe(spark, "voice_users", [sighting("04-02 00:15", channel="2")]),
        "b",
    )
    assert to_multiset(visits.read()) == to_multiset(
        [("ann", "away", at("04-01 23:30"), at("04-02 01:00"), 3, 2)]
    )


def test_late_size_record_retracts_alert_after_long_gap(spark, folder):
    alerts = SizeAlerts(spark, folder)
    rows = [size("03-01", 100), size("03-10", 1, "other"), size("04-01", 110)]
    for batch_id, row in enumerate(rows):
        alerts.deliver(make_dataframe(spark, "server_info", [row]), str(batch_id))
    assert to_multiset(alerts.read()) == to_multiset(
        [("away", at("04-01"), 110, at("03-01"), 100, 10)]
    )
    alerts.deliver(make_dataframe(spark, "server_info", [size("03-20", 105)]), "late")
    assert alerts.read().count() == 0


@pytest.mark.parametrize(
    "kind, source, row",
    [
        (VoiceVisits, "voice_users", sighting),
        (
            SizeAlerts,
            "server_info",
            lambda time: size(time, 100 * at(time).day + at(time).hour),
        ),
    ],
)
def test_late_row_does_not_rewrite_unaffected_partitions(
    spark, folder, kind, source, row
):
    def list_later_partition_files():
        return set(Path(folder).glob("*/day=2025-04-0[3-5]/*.parquet"))

    table = kind(spark, folder)
    table.deliver(
        make_dataframe(spark, source, [row(f"04-0{day} 10:00") for day in range(1, 6)]),
        "first",
    )
    files_before = list_later_partition_files()
    result_before = to_multiset(table.read())
    table.deliver(make_dataframe(spark, source, [row("04-01 20:00")]), "late")
    assert to_multiset(table.read()) != result_before
    assert files_before and list_later_partition_files() == files_before


def test_closed_hours_accept_rows_within_watermark_and_are_never_revised(spark, folder):
    tables = Tables(spark, folder)
    batches = [
        [sighting("04-01 10:00"), sighting("04-01 10:30"), sighting("04-01 11:59")],
        [sighting("04-01 10:30", "late"), sighting("04-01 12:00")],
        [sighting("04-01 10:30", "too late"), sighting("04-01 12:30")],
    ]
    for batch_id, rows in enumerate(batches):
        tables.history("voice_users").append(
            make_dataframe(spark, "voice_users", rows), f"n{batch_id}"
        )
        query = start_live_table("closed_hours", tables)
        query.awaitTermination()
        assert count_dropped_user_hours(query) == (batch_id == 2)
    closed_hours_df = open_live_table("closed_hours", tables).read()
    assert to_multiset(closed_hours_df) == to_multiset([("away", at("04-01 10:00"), 2)])


def test_closed_hours_process_long_backlog_without_data_loss(
    spark, folder, awkward_dir, monkeypatch
):
    monkeypatch.setattr("musterbook.sources.watching.FILES_PER_DELIVERY", 1)
    tables = Tables(spark, folder)
    voice_df = Tables(spark, awkward_dir).voice
    tables.history("voice_users").append(
        voice_df.filter("datetime >= '2025-04-05'"), "later"
    )
    tables.history("voice_users").append(
        voice_df.filter("datetime < '2025-04-05'"), "earlier"
    )
    start_live_table("closed_hours", tables).awaitTermination()
    connection = connect_duckdb(awkward_dir)
    expected = connection.sql(read_sql_file("musterbook.streaming", "closed_hours"))
    assert_matches(open_live_table("closed_hours", tables).read(), expected)


def test_interval_trigger_keeps_processing_new_loads(spark, folder):
    tables = Tables(spark, folder)
    history = tables.history("voice_users")
    history.append(make_dataframe(spark, "voice_users", []), "none")
    query = start_live_table("hourly_online", tables, interval="1 second")
    try:
        for count, user in enumerate(["ann", "bob"], 1):
            history.append(
                make_dataframe(spark, "voice_users", [sighting("04-01 10:30", user)]),
                user,
            )
            query.processAllAvailable()
            hourly_df = open_live_table("hourly_online", tables).read()
            assert to_multiset(hourly_df) == to_multiset(
                [("away", at("04-01 10:00"), count)]
            )
    finally:
        query.stop()
