"""Tests for batch and streaming ingestion of landed poll records. All records are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from musterbook import Tables
from musterbook.ingest.audits import audit_snapshots
from musterbook.ingest.snapshots import (
    SNAPSHOT_TABLES,
    load_snapshots,
    get_poll_quarantine_table,
    extract_voice_rows,
)
from musterbook.plans.voice.channels import voice_channel_catalog
from musterbook.sources.store import HistoryTable
from musterbook.streaming.loads import stream_snapshots
from tests.support import (
    at,
    to_multiset,
    fail_once,
    make_dataframe,
    make_poll_row,
    values,
    write_files,
)

CHANNELS = [
    {"id": "1", "type": 2, "name": " Lobby "},
    {"id": "2", "type": 2, "name": "Empty"},
    {"id": "3", "type": 13, "name": "Stage"},
]
ACTIVITIES = [
    ("playing", " Go "),
    ("listening", "Radio"),
    ("playing", " "),
    ("playing", "Chess"),
]


def make_poll_json_line(**overrides):
    defaults = {
        "member_count": 7,
        "channels_json": json.dumps(CHANNELS),
        "voice_states": [{"channel_id": n, "member_ids": [f"in-{n}"]} for n in "134"],
        "members": [
            {
                "user_id": "ann",
                "activities": [{"type": t, "name": n} for t, n in ACTIVITIES],
            },
            {"user_id": "bob", "activities": None},
        ],
    }
    return json.dumps(make_poll_row(**defaults | overrides), default=str) + "\n"


@pytest.fixture
def tracked(spark):
    return make_dataframe(
        spark, "tracked_servers", [{"feed": "one", "server_id": "away"}] * 2
    )


def count_snapshot_rows(spark, folder):
    return [Tables(spark, folder).read(name).count() for name in SNAPSHOT_TABLES]


def test_poll_record_populates_three_tables(spark, folder, tracked):
    landing_dir = write_files(f"{folder}/landing", {"a.json": make_poll_json_line()})
    poll_time = at("04-07 10:00")
    assert to_multiset(
        load_snapshots(spark, landing_dir, tracked, folder).rows
    ) == to_multiset(
        [
            ("voice_users", poll_time, "in-1", "away", " Lobby ", "1", None, None),
            ("user_activity", poll_time, "ann", None, None, None, "Go, Chess", None),
            ("server_info", poll_time, None, "away", None, None, None, 7),
        ]
    )


def test_loads_partial_records_and_quarantines_malformed_records(
    spark, folder, tracked
):
    lines = [
        make_poll_json_line(),
        make_poll_json_line(),
        make_poll_json_line(feed="two"),
        make_poll_json_line(channels_json=None),
    ]
    malformed_lines = [
        make_poll_json_line(stamp="2025-04-07 10:00"),
        '{"feed": "cut off\n',
    ]
    write_files(f"{folder}/landing/feeds", {"a.json": "".join(lines + malformed_lines)})
    rows_added = load_snapshots(spark, f"{folder}/landing", tracked, folder).rows_added
    assert rows_added == {
        "voice_users": 2,
        "user_activity": 4,
        "server_info": 4,
        "unreadable_polls": 2,
    }
    assert to_multiset(
        get_poll_quarantine_table(Tables(spark, folder)).read(),
        "stamp",
        "unparsed_line",
    ) == to_multiset([("2025-04-07 10:00", None), (None, '{"feed": "cut off')])


def test_channels_json_with_trailing_content_yields_no_channels(spark, tracked):
    suffixes = ["}", "}junk", ',"x":1', "]", "]junk", ',"x"', ",[]"]
    voice_states = [{"channel_id": "1", "member_ids": ["ann"]}]
    rows = [
        make_poll_row(
            channels_json=json.dumps(CHANNELS) + suffix, voice_states=voice_states
        )
        for suffix in suffixes
    ]
    polls_df = make_dataframe(spark, "server_polls", rows)
    assert (
        extract_voice_rows(polls_df, tracked).count()
        == voice_channel_catalog(polls_df).count()
        == 0
    )
    assert values(audit_snapshots(polls_df, tracked), "failed_channel_lists") == [
        len(suffixes)
    ]


def test_running_stream_picks_up_new_tracked_servers(spark, folder, tracked):
    tracked_dir = f"{folder}/tracked"
    landing_dir = write_files(f"{folder}/landing", {"a.json": make_poll_json_line()})
    tracked.limit(0).write.parquet(tracked_dir)
    query = stream_snapshots(
        spark, landing_dir, tracked_dir, folder, interval="1 second"
    )
    try:
        query.processAllAvailable()
        tracked.write.mode("append").parquet(tracked_dir)
        write_files(landing_dir, {"b.json": make_poll_json_line()})
        query.processAllAvailable()
    finally:
        query.stop()
    assert count_snapshot_rows(spark, folder) == [1, 2, 2]


def test_empty_input_creates_empty_readable_tables(spark, folder, tracked):
    result = load_snapshots(
        spark, write_files(f"{folder}/landing", {}), tracked, folder
    )
    assert result.rows.count() == 0
    assert count_snapshot_rows(spark, folder) == [0, 0, 0]


@pytest.mark.parametrize("table", SNAPSHOT_TABLES)
def test_stream_recovers_from_partial_write_without_loss_or_duplicates(
    spark, folder, tracked, monkeypatch, table
):
    def ingest_files(file_contents):
        landing_dir = write_files(f"{folder}/landing", file_contents)
        stream_snapshots(spark, landing_dir, tracked, folder).awaitTermination()

    ingest_files({"a.json": make_poll_json_line()})
    fail_once(
        monkeypatch, HistoryTable, "append", lambda target, *_: table in target.path
    )
    with pytest.raises(StreamingQueryException):
        ingest_files(
            {
                "b.json": make_poll_json_line()
                + make_poll_json_line(stamp="01-01-2025 00:00")
            }
        )
    ingest_files({})
    assert count_snapshot_rows(spark, folder) == [3, 3, 3]


def test_glob_characters_in_filename_fail_stream_without_duplicating_rows(
    spark, folder, tracked
):
    landing_dir = write_files(
        f"{folder}/landing",
        {"a.json": make_poll_json_line(), "[b].json": make_poll_json_line()},
    )
    with pytest.raises(StreamingQueryException, match="Rename this file"):
        stream_snapshots(spark, landing_dir, tracked, folder).awaitTermination()
    Path(landing_dir, "[b].json").rename(Path(landing_dir, "b.json"))
    stream_snapshots(spark, landing_dir, tracked, folder).awaitTermination()
    assert count_snapshot_rows(spark, folder) == [2, 2, 2]
