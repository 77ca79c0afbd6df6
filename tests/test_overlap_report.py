"""Test the overlap report's business rules, using one member per rule."""

import pytest

from musterbook import Tables
from musterbook.operators.periods import filter_latest_date
from musterbook.plans.members.profiles import member_profiles
from musterbook.plans.overlap.report import overlap_report
from tests.sample import HOME_SERVER_ID
from tests.support import (
    at,
    to_multiset,
    make_dataframe,
    make_roster_row,
    parse_date,
    make_server_row,
    sighting,
)

LOAD_TIME = "01-30 06:00"


def make_overlapping_listings(user, server="away", roles="Member", **overrides):
    return [
        make_roster_row(LOAD_TIME, user, "home"),
        make_roster_row(LOAD_TIME, user, server, roles, **overrides),
    ]


@pytest.fixture
def report(spark):
    def build_report(roster, voice=(), servers=(make_server_row(),), **options):
        return overlap_report(
            make_dataframe(spark, "user_guild", roster),
            make_dataframe(spark, "server_full_info", servers),
            make_dataframe(spark, "voice_users", voice),
            "home",
            **options,
        )

    return build_report


def test_voice_activity_filters_members_and_populates_summaries(report):
    voice = [
        sighting("01-29 10:00", "regular"),
        sighting("01-29 10:30", "regular"),
        sighting("01-25", "regular", name="Raid"),
        sighting("01-29", "home only", server="home"),
        sighting("01-23 00:00", "first instant"),
        sighting("01-30 00:00", "last instant"),
        sighting("01-22 23:59", "too early"),
        sighting("01-30 00:01", "too late"),
        sighting("01-29", "unnamed", name=None),
    ]
    roster = [
        row for event in voice for row in make_overlapping_listings(event["user_id"])
    ]
    result_df = report(
        roster + make_overlapping_listings("space", roles=" "),
        [*voice, sighting("01-29", "space")],
    )
    column_names = (
        "user_id",
        "voice_yesterday_hour_utc",
        "voice_last_7_days_utc",
        "last_voice",
    )
    weekly_summary = "2025-01-25: Raid\n2025-01-29: Lobby"
    assert to_multiset(result_df, *column_names) == to_multiset(
        [
            (
                "regular",
                "2025-01-29 10:00:00: Lobby",
                weekly_summary,
                parse_date("01-29"),
            ),
            ("home only", None, None, None),
            ("first instant", None, "2025-01-23: Lobby", parse_date("01-23")),
            ("last instant", None, "2025-01-30: Lobby", parse_date("01-30")),
            ("unnamed", None, None, parse_date("01-29")),
            ("space", "2025-01-29 00:00:00: Lobby", None, None),
        ]
    )
    assert to_multiset(result_df, "min_date_info_server2_at") == {
        (parse_date("01-22"),): 6
    }


def test_requires_roles_on_both_servers_and_current_server_faction(report):
    servers = [
        make_server_row(),
        make_server_row("neutral", None),
        make_server_row("gone", season=1),
    ]
    roster = [
        *make_overlapping_listings("kept"),
        *make_overlapping_listings("collector"),
        *make_overlapping_listings(None),
        *make_overlapping_listings("no role", roles=""),
        *make_overlapping_listings("unknown role", roles=None),
        *make_overlapping_listings("neutral", "neutral"),
        *make_overlapping_listings("gone", "gone"),
        make_roster_row(LOAD_TIME, "guest at home", "home", ""),
        make_roster_row(LOAD_TIME, "guest at home"),
    ]
    result_df = report(roster, servers=servers, excluded_ids=["collector"])
    assert to_multiset(result_df, "user_id", "user_name") == to_multiset(
        [("kept", " \n ")]
    )


def test_report_is_empty_when_home_server_export_is_stale(report):
    assert (
        report(
            [*make_overlapping_listings("ann"), make_roster_row("01-31", "ann")]
        ).count()
        == 0
    )


def test_count_groups_by_server_name_before_final_deduplication(report):
    server_names = {"a": "Twin", "b": "Twin", "c": None}
    servers = [
        make_server_row(server, server_name=name)
        for server, name in server_names.items()
    ]
    roster = [
        *make_overlapping_listings("ann", "a", joined_at=at("01-01 10:00")),
        *make_overlapping_listings("ann", "a", joined_at=at("01-01 11:00")),
        *make_overlapping_listings("bob", "b"),
        *make_overlapping_listings("bob", "b"),
        *make_overlapping_listings("bob", "b", "Officer"),
        *make_overlapping_listings("eve", "c"),
    ]
    assert to_multiset(
        report(roster, servers=servers * 2), "user_id", "count_common_server"
    ) == to_multiset([("ann", 4), ("bob", 4), ("bob", 4), ("eve", 0)])


def test_names_come_from_all_servers_and_dates(report):
    roster = [
        *make_overlapping_listings(
            "ann", user_name="loses the tie", user_display_name="b"
        ),
        make_roster_row(LOAD_TIME, "ann", "another", user_name="new", avatar="picture"),
        make_roster_row("01-01", "ann", "a", user_name="old", user_display_name="B, a"),
    ]
    assert to_multiset(report(roster), "user_name", "avatar") == to_multiset(
        [("new\nB, a, b", "picture")]
    )


def test_as_of_date_shifts_weekly_window_but_not_yesterday(report):
    voice = [sighting("01-29"), sighting("02-09")]
    result_df = report(
        make_overlapping_listings("ann"), voice, as_of=parse_date("02-10")
    )
    assert to_multiset(
        result_df, "voice_yesterday_hour_utc", "voice_last_7_days_utc"
    ) == to_multiset([("2025-01-29 00:00:00: Lobby", "2025-02-09: Lobby")])


def test_report_is_unaffected_by_duplicates_row_order_and_precomputed_profiles(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    inputs = (tables.roster, tables.servers, tables.voice)
    expected = to_multiset(overlap_report(*inputs, HOME_SERVER_ID))
    duplicated_inputs = (df.union(df).repartition(3) for df in inputs)
    assert to_multiset(overlap_report(*duplicated_inputs, HOME_SERVER_ID)) == expected

    latest_roster_df = filter_latest_date(tables.roster)
    profiles_df = member_profiles(tables.roster)
    assert (
        to_multiset(
            overlap_report(
                latest_roster_df, *inputs[1:], HOME_SERVER_ID, profiles=profiles_df
            )
        )
        == expected
    )
