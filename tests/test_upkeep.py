"""Tests that merges and refreshes are idempotent and independent of run order."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterbook import Tables
from musterbook.operators.periods import filter_before_date
from musterbook.plans.members.profiles import member_profiles
from musterbook.upkeep import profiles, server_list, voice_summary
from tests.support import (
    to_multiset,
    make_dataframe,
    make_roster_row,
    parse_date,
    make_poll_row,
    make_server_row,
    sighting,
    values,
    write_tables,
)


def test_profile_upsert_is_idempotent_and_order_independent(spark, folder, awkward_dir):
    roster_df = Tables(spark, awkward_dir).roster
    older_df = filter_before_date(roster_df, parse_date("04-01"))
    table = profiles.profile_table(spark, folder)
    for batch_df in (roster_df.exceptAll(older_df), older_df, older_df):
        profiles.upsert_profiles(table, batch_df)
    assert sorted(table.read().collect()) == sorted(
        member_profiles(roster_df).collect()
    )


def test_profile_upsert_backfills_missed_days(spark, folder, awkward_dir):
    roster_df = Tables(spark, awkward_dir).roster
    profiles.upsert_profiles(
        profiles.profile_table(spark, folder),
        filter_before_date(roster_df, parse_date("03-25")),
    )
    result_df = profiles.run_member_profile_upsert(spark, awkward_dir, folder)
    assert to_multiset(result_df) == to_multiset(
        profiles.format_profiles(member_profiles(roster_df))
    )


def test_server_merge_preserves_other_seasons_and_is_idempotent(
    spark, folder, awkward_dir
):
    table = server_list.server_table(spark, folder)
    is_other_season = ~F.col("season").eqNullSafe(3)
    first_run_df = server_list.run_server_dimension_merge(spark, awkward_dir, folder)
    assert set(values(first_run_df, "merge_action")) == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert to_multiset(table.read().filter(is_other_season)) == to_multiset(
        Tables(spark, awkward_dir).servers.filter(is_other_season)
    )

    stored_rows = to_multiset(table.read())
    second_run_df = server_list.run_server_dimension_merge(spark, awkward_dir, folder)
    assert set(values(second_run_df, "merge_action")) == {"unchanged"}
    assert to_multiset(table.read()) == stored_rows


def test_server_merge_with_null_season_is_idempotent(spark, folder):
    table = server_list.server_table(spark, folder)
    manual_df = make_dataframe(
        spark, "server_full_info", [make_server_row(season=None)]
    )
    polls_df = make_dataframe(spark, "server_polls", [make_poll_row(server="new")])
    for _ in range(2):
        server_list.upsert_polled_details(table, polls_df)
        server_list.merge_server_details(table, manual_df)
    assert values(table.read(), "server_id") == ["away", "new"]


def test_server_merge_applies_later_manual_edits_and_preserves_polled_details(
    spark, folder
):
    def run_merge(manual_rows, poll_rows):
        input_dir = write_tables(
            f"{folder}/given", server_full_info=manual_rows, server_polls=poll_rows
        )
        return server_list.run_server_dimension_merge(
            spark, input_dir, f"{folder}/store"
        )

    run_merge([make_server_row()], [make_poll_row(server_name="Polled")])
    result_df = run_merge(
        [make_server_row(), make_server_row(faction="Blue", season=3)], []
    )
    assert to_multiset(result_df, "season", "faction", "server_name") == to_multiset(
        [(3, "Blue", "Polled")]
    )
    stored_df = server_list.server_table(spark, f"{folder}/store").read()
    assert to_multiset(stored_df, "season", "server_name") == to_multiset(
        [(2, "Away"), (3, "Polled")]
    )


@pytest.fixture(params=["plain", "stored"])
def add_load(request, spark, folder):
    """Return a function that appends rows to a named table, stored as plain Parquet or a history table."""
    tables = Tables(spark, f"{folder}/tables")
    load_counter = itertools.count()
    for name in ("server_polls", "tracked_servers"):
        make_dataframe(spark, name, []).write.parquet(tables.path(name))

    def append_rows(name, rows):
        if request.param == "plain":
            make_dataframe(spark, name, rows).write.mode("append").parquet(
                tables.path(name)
            )
        else:
            tables.history(name).append(
                make_dataframe(spark, name, rows), f"n{next(load_counter)}"
            )
        return tables.folder

    return append_rows


def test_profile_upsert_applies_late_data_and_writes_only_affected_members(
    spark, folder, add_load
):
    def run_upsert(rows):
        return profiles.run_member_profile_upsert(
            spark, add_load("user_guild", rows), store_dir
        )

    store_dir = f"{folder}/store"
    names_by_day = {"04-03": "A", "04-05": "B"}
    run_upsert(
        [
            make_roster_row("04-05", "eve"),
            *(
                make_roster_row(day, user_display_name=n)
                for day, n in names_by_day.items()
            ),
        ]
    )
    result_df = run_upsert(
        [
            make_roster_row("04-03", user_display_name="LATE"),
            make_roster_row("04-03", "bob"),
        ]
    )
    assert to_multiset(result_df, "user_id", "display_names") == to_multiset(
        [("ann", "A, B, LATE"), ("bob", None), ("eve", None)]
    )
    latest_change_dir = max(Path(store_dir).glob("*/_changes/change=*"))
    assert values(spark.read.parquet(str(latest_change_dir)), "user_id") == [
        "ann",
        "bob",
    ]


def test_voice_summary_includes_late_data(spark, folder, add_load):
    def run_refresh(rows):
        return voice_summary.run_daily_voice_refresh(
            spark, add_load("voice_users", rows), store_dir
        )

    store_dir = f"{folder}/store"
    run_refresh(map(sighting, ["04-01", "04-02", "04-03"]))
    unaffected_files = list(Path(store_dir).glob("voice_date=2025-04-0[23]/*"))
    result_df = run_refresh([sighting("04-01", "bob")])
    assert [row.user_count for row in result_df.orderBy("voice_date").collect()] == [
        2,
        1,
        1,
    ]
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_voice_refresh_overwrites_only_partitions_with_new_rows(spark, folder):
    existing_df = make_dataframe(
        spark, "voice_users", [sighting("04-01"), sighting("04-02")]
    )
    rows = [
        sighting("04-02"),
        sighting("04-02 10:00", channel="2"),
        sighting("04-03", "bob"),
    ]
    new_df = make_dataframe(spark, "voice_users", [*rows, sighting("04-04", user=None)])
    table = voice_summary.daily_voice_table(spark, folder)
    voice_summary.refresh_daily_voice(table, existing_df, existing_df)
    unaffected_files = list(Path(folder, "voice_date=2025-04-01").iterdir())

    for _ in range(2):
        voice_summary.refresh_daily_voice(table, existing_df, new_df)
        assert to_multiset(table.read().drop("server_id")) == to_multiset(
            [
                (parse_date("04-01"), 1, 1, 1, 1),
                (parse_date("04-02"), 1, 2, 2, 1),
                (parse_date("04-03"), 1, 1, 1, 1),
            ]
        )
    assert all(file.exists() for file in unaffected_files)
