"""Test each report against a small, hand-computed example. 03-31 and 04-07 are Mondays."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from musterbook import Selection, Tables
from musterbook.catalog import discover_jobs
from musterbook.plans.voice.drilldown import DrilldownRequest, answer
from tests.sample import COMPARED_SERVER_ID, EXCLUDED_USER_IDS
from tests.sample import HOME_SERVER_ID as HOME
from tests.support import (
    HEADER,
    at,
    to_multiset,
    make_roster_row,
    member_line,
    parse_date,
    playing,
    make_poll_row,
    make_server_row,
    sighting,
    size,
    write_tables,
)

(COLLECTOR,) = EXCLUDED_USER_IDS
CASES = {}


def register_case(name, *expected, **tables):
    CASES[name] = tables, expected


def heard(time, user_ids, server="away", channel="1", name="Lobby"):
    """Build one `voice_users` row for each single-letter ID in `user_ids`."""
    return [sighting(time, user_id, server, channel, name) for user_id in user_ids]


def listed(time, user_ids, server="away", roles="Member", **overrides):
    return [
        make_roster_row(time, user_id, server, roles, **overrides)
        for user_id in user_ids
    ]


def make_activity_rows(time, user_ids, games):
    return [playing(time, user_id, games) for user_id in user_ids]


# Voice

register_case(
    "hourly_online",
    ("away", at("04-01 10:00"), 2),
    ("away", at("04-01 11:00"), 1),
    voice_users=heard("04-01 10:00", "aa")
    + heard("04-01 10:59", "ab")
    + heard("04-01 11:00", "a"),
)
register_case(
    "hourly_online_compare",
    (at("04-01 10:00"), 2, 1),
    (at("04-01 11:00"), 0, 0),
    (at("04-01 12:00"), 0, 0),
    voice_users=heard("04-01 10:30", "aab", HOME)
    + heard("04-01 10:00", "a", COMPARED_SERVER_ID)
    + heard("04-01 12:00", "c"),
)
register_case(
    "active_by_category",
    ("faction", "Red", 2, 2),
    ("language", "ru", 1, 1),
    voice_users=heard("04-06", "a", "x")
    + heard("04-06 23:59", "ab")
    + heard("04-07", "c"),
    server_full_info=[
        make_server_row(),
        make_server_row("x", language="ru"),
        make_server_row("x", "O", 1),
    ],
)
register_case(
    "activity_pattern",
    ("away", 0, 20, 2, 3),
    ("away", 6, 0, 1, 1),
    voice_users=heard("03-31 20:00", "aab")
    + heard("04-07 20:30", "a")
    + heard("04-06", "a"),
)
register_case(
    "weekly_voice",
    ("away", parse_date("03-31"), 2, 3),
    ("away", parse_date("04-07"), 1, 1),
    voice_users=heard("03-31", "ab")
    + heard("03-31", "a", channel="2")
    + heard("04-06 23:59", "a")
    + heard("04-07", "a"),
)
register_case(
    "best_event_slots",
    ("away", 1, 6, 23, 3),
    ("away", 2, 0, 0, 2),
    ("away", 3, 6, 22, 2),
    voice_users=heard("04-06 23:30", "ab") + heard("04-07 00:30", "bc"),
)
register_case(
    "voice_rollup",
    (parse_date("04-01"), "server", "Red", "x", 2, 2),
    (parse_date("04-01"), "server", "Red", "y", 1, 1),
    (parse_date("04-01"), "server", None, "away", 2, 2),
    (parse_date("04-01"), "faction", "Red", None, 2, 2),
    (parse_date("04-01"), "faction", None, None, 2, 2),
    (parse_date("04-01"), "all", None, None, 3, 4),
    voice_users=heard("04-01", "ab", "x")
    + heard("04-01", "a", "y")
    + heard("04-01 10:00", "ac"),
    server_full_info=[make_server_row("x"), make_server_row("y")],
)
register_case(
    "voice_leaderboard",
    ("away", parse_date("03-31"), 1, "z", 2, 2),
    *(
        ("away", parse_date("03-31"), rank, user_id, 1, 1)
        for rank, user_id in enumerate("abcdefghi", 2)
    ),
    voice_users=heard("04-01", "zjihgfedcbaaa") + heard("04-02", "z"),
)
register_case(
    "channel_load",
    ("away", "1", "New", 3, 4, 2.0),
    ("away", "2", None, 1, 1, 1.0),
    voice_users=heard("04-01", "aabcd")
    + heard("04-02", "a", name="New")
    + heard("04-03", "a", name=None)
    + heard("04-03", "a", channel="2", name=None),
)
register_case(
    "channel_transitions",
    ("away", "1", "10", 2, 2),
    voice_users=heard("04-01 10:00", "ab")
    + heard("04-01 10:45", "ab", channel="10")
    + heard("04-01 10:45", "a", channel="9")
    + heard("04-01 11:31", "a"),
)
register_case(
    "voice_sessions",
    ("a", "away", "1", at("04-01 23:30"), at("04-02 00:15"), 2),
    ("a", "away", "1", at("04-02 01:01"), at("04-02 01:01"), 1),
    voice_users=heard("04-01 23:30", "aa")
    + heard("04-02 00:15", "a")
    + heard("04-02 01:01", "a"),
)
register_case(
    "voice_companions",
    ("a", 1, "c", 2, at("04-02")),
    ("a", 2, "b", 1, at("04-01")),
    ("b", 1, "a", 1, at("04-01")),
    ("b", 2, "c", 1, at("04-01")),
    ("c", 1, "a", 2, at("04-02")),
    ("c", 2, "b", 1, at("04-01")),
    voice_users=heard("04-01", "abc")
    + heard("04-01", "ab", "x")
    + heard("04-02", "ac"),
)
register_case(
    "voice_share_of_members",
    ("away", at("04-01"), 1, None, None, None),
    ("away", at("04-04"), 2, 8, at("04-02"), 0.25),
    ("away", at("04-05"), 1, 0, at("04-05"), None),
    voice_users=heard("04-01", "a") + heard("04-04", "ab") + heard("04-05", "a"),
    server_info=[
        size("04-02", 7),
        size("04-02", 8),
        size("04-03", None),
        size("04-05", 0),
    ],
)
register_case(
    "online_spikes",
    ("away", at("04-07 20:00"), 6, 2.0),
    voice_users=heard("03-31 20:00", "abcdefg")
    + heard("04-03 20:00", "abcdefg")
    + heard("04-07 20:00", "abcdef")
    + heard("04-07 21:00", "abcd"),
)
register_case(
    "rolling_active_users",
    ("away", parse_date("04-01"), 2, 2, 1.0),
    *(("away", parse_date(f"04-0{day}"), 0, 2, 0.0) for day in range(2, 8)),
    ("away", parse_date("04-08"), 0, 0, None),
    ("away", parse_date("04-09"), 1, 1, 1.0),
    voice_users=heard("04-01", "aab") + heard("04-09", "a"),
)
register_case(
    "voice_retention_cohorts",
    ("away", parse_date("03-24"), 0, 2, 2),
    ("away", parse_date("03-24"), 1, 2, 0),
    ("away", parse_date("03-24"), 2, 2, 1),
    ("away", parse_date("04-07"), 0, 1, 1),
    voice_users=heard("03-30", "ab") + heard("04-07", "ac"),
)
register_case(
    "member_voice_digest",
    (
        "a",
        "away",
        "2025-04-06 10:00:00: X",
        "2025-03-31: Lobby\n2025-04-06: X",
        parse_date("04-06"),
    ),
    ("b", "away", None, None, parse_date("04-07")),
    voice_users=heard("03-31", "a")
    + heard("04-06 10:30", "a", name="X")
    + heard("04-07", "b", name=None)
    + heard("04-07 00:01", "c"),
)
DRILLDOWN_TABLES = {
    "voice_users": heard("03-24", "aab")
    + heard("04-05 23:00", "a", "x", "2")
    + heard("04-06", "a", HOME),
    "user_guild": listed("04-01", "a", user_name="зорька")
    + listed("04-01", "b", "x", user_name="ЗОР"),
    "server_full_info": [
        make_server_row(language="ru"),
        make_server_row("x", language="de"),
    ],
}
register_case(
    "dashboard_drilldown",
    *(
        ("servers", item_id, 2, 1, 1, 2, 2, at("03-24"), at("03-24"))
        for item_id in ("away", None)
    ),
    ("server", None, 0, 0, 0, 0, 0, None, None),
    *(
        ("member", item_id, 1, 2, 2, 2, 1, at("03-24"), at("04-05 23:00"))
        for item_id in ("a", None)
    ),
    **DRILLDOWN_TABLES,
)

# Servers

register_case(
    "coverage_totals",
    (1, 2, 2, 2, 2, 2, 3),
    voice_users=heard("04-01", "aab") + heard("04-01", "a", channel="2"),
    user_guild=listed("04-01", "bc") + listed("04-01", [None], "unknown_server"),
)
register_case(
    "server_summary",
    ("away", None, 3, 2, 2, at("04-01"), parse_date("04-01"), parse_date("04-03")),
    ("x", 5, 0, 0, 0, None, None, None),
    voice_users=heard("04-01", "aab") + heard("04-03", "bc", channel="2"),
    server_info=[
        size("04-01", 9, "x"),
        size("04-02", 5, "x"),
        size("04-03", None, "x"),
    ],
)
register_case(
    "server_growth",
    ("away", parse_date("04-01"), 8, None, None),
    ("away", parse_date("04-04"), 5, parse_date("04-01"), -3),
    server_info=[size("04-01", 9), size("04-01 12:00", 7), size("04-01 12:00", 8)]
    + [size("04-02", None), size("04-04", 5)],
)
register_case(
    "roster_vs_reported_size",
    ("away", parse_date("04-01"), 3, 2, -1),
    ("away", parse_date("04-02"), 0, None, None),
    user_guild=listed("04-01", "ab")
    + listed("04-01 12:00", "bc")
    + listed("04-02", [None]),
    server_info=[size("04-01", 9), size("04-01 20:00", 2)],
)
register_case(
    "poll_gaps",
    ("away", at("04-01 10:45"), at("04-01 11:30:59"), 45),
    server_info=[
        size("04-01 10:00", 1),
        size("04-01 10:45", None),
        size("04-01 11:30:59", 1),
    ],
)
register_case(
    "faction_switches",
    ("away", 3, "Blue", 1, "Red"),
    server_full_info=[
        make_server_row("away", faction, season)
        for season, faction in [
            (1, "Red"),
            (2, None),
            (3, "Red"),
            (3, "Blue"),
            (4, "Blue"),
        ]
    ],
)

# Members

register_case(
    "member_summary",
    ("a", "new", 2, 2, 1, at("04-01"), at("04-01")),
    ("b", "old", 0, 0, 0, None, None),
    ("c", None, 0, 1, 1, at("04-01"), at("04-01")),
    user_guild=listed("04-01", "ab", user_name="old")
    + listed("04-02", "a", user_name="new")
    + listed("04-02", "a", "x", user_name="loses the tie"),
    voice_users=heard("04-01", "ac") + heard("04-01", "a", "x"),
)
register_case(
    "member_search",
    ("a", "away", at("03-24"), at("04-05 23:00"), 2),
    user_guild=listed("03-24", "a", user_name="Дозор")
    + listed("04-05 23:00", "a", user_display_name="зОр")
    + listed("04-06", "b", user_name="зор")
    + listed("04-01", "c", "x", user_name="зор"),
    server_full_info=[
        make_server_row(language="ru"),
        make_server_row("x", language="RU"),
    ],
)
register_case(
    "name_history",
    ("a", "user_name", "n", at("04-01"), at("04-03"), 2),
    ("a", "user_display_name", "n", at("04-03"), at("04-03"), 1),
    user_guild=listed("04-01", "a", user_name="n")
    + listed("04-03", "a", "x", user_name="n", user_display_name="n"),
)
register_case(
    "home_role_holders",
    *[(parse_date("04-01"), "a", " ", HOME, None, None)] * 2,
    user_guild=listed("04-01", ["a", "a", None, COLLECTOR], HOME, " ")
    + listed("04-01", "b", HOME, "")
    + listed("04-02", "c"),
)
register_case(
    "role_headcounts",
    ("away", "A", 2, 0.5),
    ("away", "a", 1, 0.25),
    user_guild=listed("04-01 12:00", "a", roles="A, A, a")
    + listed("04-01 12:00", ["b", None], roles="A")
    + listed("04-01 12:00", "cd", roles=" ")
    + listed("04-01", "e"),
)
register_case(
    "role_history",
    ("away", "ann", at("04-01"), "A", at("04-03"), at("04-04")),
    ("away", "ann", at("04-04"), "", at("04-04"), at("04-05")),
    ("away", "ann", at("04-05"), "A", at("04-05"), None),
    user_guild=[
        make_roster_row(f"04-0{day}", roles=roles)
        for day, roles in enumerate(["A", None, "A", "", "A"], 1)
    ],
)
register_case(
    "membership_changes",
    ("away", parse_date("04-04"), "a", "left", parse_date("04-01")),
    ("away", parse_date("04-04"), "c", "joined", parse_date("04-01")),
    user_guild=listed("04-01", "ab")
    + listed("04-02", "z", "x")
    + listed("04-04", "bc"),
)
register_case(
    "member_moves",
    ("away", "x", 1, parse_date("04-09"), parse_date("04-09")),
    user_guild=listed("04-01", "abz")
    + listed("04-02", "z")
    + listed("04-01", "z", "x")
    + listed("04-09", "az", "x")
    + listed("04-10", "abz", "x"),
)
register_case(
    "inactive_role_holders",
    ("away", "b", at("03-23 23:59"), False),
    ("away", "c", None, True),
    user_guild=listed("04-05", "abc") + listed("04-05", "d", "silent"),
    voice_users=heard("03-24", "a")
    + heard("03-23 23:59", "b")
    + heard("04-07", "b")
    + heard("04-01", "c", "x"),
)
register_case(
    "newcomer_activation",
    ("away", parse_date("03-31"), 3, 2, 3.0),
    user_guild=listed("04-05", "abc", joined_at=at("04-01 18:00"))
    + listed("04-05", "d", joined_at=at("04-03")),
    voice_users=heard("04-01", "a") + heard("04-07", "abd") + heard("04-08", "c"),
)
register_case(
    "voice_guests",
    ("away", parse_date("04-02"), 2, 1),
    ("away", parse_date("04-03"), 1, 0),
    user_guild=listed("04-02", "a") + listed("04-03", "b"),
    voice_users=heard("04-01", "z") + heard("04-02", "ab") + heard("04-03 10:00", "b"),
)

# Overlap

OVERLAP_TABLES = {
    "user_guild": listed("04-05", [*"abcd", COLLECTOR], HOME)
    + listed("04-05", [*"abc", COLLECTOR])
    + listed("04-05", "ae", "x")
    + listed("04-05", "d", "x", ""),
    "server_full_info": [make_server_row(), make_server_row("x", "Blue")],
    "voice_users": heard("03-01", "ab") + heard("04-04", "a"),
}
register_case("cross_faction_members", ("a", 2, 2, "Blue, Red"), **OVERLAP_TABLES)
register_case(
    "overlap_trend",
    (parse_date("04-05"), "Red", 3, 1, 4),
    (parse_date("04-05"), "Blue", 1, 1, 4),
    **OVERLAP_TABLES,
)
register_case(
    "overlap_by_server",
    ("away", 3, 1, 1, 1, parse_date("03-01")),
    ("x", 1, 0, 0, 1, None),
    **OVERLAP_TABLES,
)
register_case(
    "server_overlap_matrix",
    (HOME, "away", 3, 4, 3, 0.75),
    (HOME, "x", 1, 4, 2, 0.2),
    ("away", "x", 1, 3, 2, 0.25),
    **OVERLAP_TABLES,
)
register_case(
    "overlap_changes",
    ("away", parse_date("04-03"), "a", "ended", parse_date("04-01")),
    ("away", parse_date("04-03"), "b", "began", parse_date("04-01")),
    user_guild=listed("04-01", "ab", HOME)
    + listed("04-03", "b", HOME)
    + listed("04-01", "a")
    + listed("04-02", "z")
    + listed("04-03", "ab"),
)

# Games

register_case(
    "game_popularity",
    (1, "Go", 2, 3),
    (2, "Chess", 1, 1),
    (3, "go", 1, 1),
    user_activity=make_activity_rows("04-01", "aab", "Go, Go")
    + make_activity_rows("04-02", "a", "go, Go, , Chess"),
)
register_case(
    "member_games",
    ("a", "Go", 2, at("04-01"), at("04-02")),
    ("a", "Chess", 1, at("04-02"), at("04-02")),
    user_activity=make_activity_rows("04-01", "aa", "Go")
    + make_activity_rows("04-02", "a", "Go, Chess"),
)
register_case(
    "game_weekly_trend",
    ("Go", parse_date("03-17"), 2, 2, None),
    ("Go", parse_date("03-31"), 2, 1, 2),
    ("Go", parse_date("04-07"), 1, 0, -1),
    user_activity=make_activity_rows("03-23", "ab", "Go")
    + make_activity_rows("04-01", "ac", "Go")
    + make_activity_rows("04-07", "b", "Go"),
)
register_case(
    "game_affinity",
    ("A", "B", 3, 4, 3, 1.5),
    user_activity=make_activity_rows("04-01", "abc", "B, A")
    + make_activity_rows("04-02", "d", "A")
    + make_activity_rows("04-02", "abef", "C"),
)
register_case(
    "games_in_voice",
    ("away", "Go", 1, 1),
    ("x", "Go", 1, 1),
    user_activity=make_activity_rows("04-01", "aa", "Go")
    + make_activity_rows("04-01 00:01", "b", "Go"),
    voice_users=heard("04-01", "ab") + heard("04-01", "a", "x"),
)

# Ingestion

register_case(
    "voice_duplicate_audit",
    ("away", parse_date("04-01"), 4, 3, 1, 1),
    voice_users=heard("04-01", "ab")
    + heard("04-01", "a", name="X")
    + heard("04-01", "b", channel="2"),
)
register_case(
    "export_freshness",
    ("away", parse_date("04-01"), parse_date("04-03"), 2, 3, 2),
    ("x", parse_date("04-05"), parse_date("04-05"), 1, 0, 0),
    user_guild=listed("04-01", "ab") + listed("04-03", "a") + listed("04-05", "a", "x"),
)
register_case(
    "collected_volumes",
    ("voice_users", parse_date("04-06"), 3, 2),
    ("server_info", parse_date("03-01"), 1, 1),
    voice_users=heard("04-06", "aa") + heard("04-06 23:59", "a") + heard("04-07", "a"),
    server_info=[size("02-28 23:59", 1), size("03-01", 1)],
)
register_case(
    "server_metadata_load",
    *[(at("04-07 10:00"), "away", " N ", "ru", None, None, None)] * 2,
    server_polls=[
        *[make_poll_row(server_name=" N ", locale="ru")] * 2,
        make_poll_row("31-04-2025 10:00"),
    ],
)
CHANNELS = '[{"id": "1", "type": 2, "name": "A"}, {"id": "2", "type": 2}, {"id": "3", "type": 0}]'
register_case(
    "voice_channel_catalog",
    ("away", "1", "A", at("04-07 10:30"), 2, 1),
    ("away", "2", None, at("04-07 10:30"), 2, 0),
    server_polls=[
        make_poll_row(
            channels_json=CHANNELS,
            voice_states=[{"channel_id": "1", "member_ids": ["a"]}],
        ),
        make_poll_row("07-04-2025 10:30", channels_json=CHANNELS),
    ],
)
BOT = member_line("b", flags="VERIFIED_BOT")
LONG = member_line("c") + "\t"
EXPORTS = [
    {"file_name": name, "run_at": at("04-06"), "file_text": text}
    for name, text in [
        ("a.txt", f"{HEADER}\n\nshort\n{BOT}\n{LONG}"),
        ("b.txt", "x"),
        ("c", "x"),
    ]
]
register_case(
    "roster_load_audit",
    ("a.txt", "loaded", 3, 1, 1, 1, 1),
    ("b.txt", "bad_header", 0, 0, 0, 0, 0),
    ("c", "ignored", 0, 0, 0, 0, 0),
    roster_files=EXPORTS,
)
register_case(
    "roster_quarantine",
    ("a.txt", 4, "bot", BOT),
    ("a.txt", 5, "too_long", LONG),
    ("b.txt", 1, "bad_header", "x"),
    roster_files=EXPORTS,
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a result future per case, run concurrently because small jobs leave cores idle."""
    base_dir = tmp_path_factory.mktemp("by-hand")
    jobs = discover_jobs()

    def run_case(name):
        return to_multiset(
            jobs[name](spark, write_tables(base_dir / name, **CASES[name][0]))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(results, name):
    assert results[name].result() == to_multiset(CASES[name][1])


def test_drilldown_filters_apply_to_any_tab(spark, folder):
    requests = [
        DrilldownRequest("servers", text="зорька"),
        DrilldownRequest(
            "server", Selection(first_date=parse_date("04-01"), user_ids=["b"])
        ),
        DrilldownRequest("member", languages=["de"]),
    ]
    result_df = answer(
        Tables(spark, write_tables(folder, **DRILLDOWN_TABLES)), requests
    )
    assert to_multiset(
        result_df.dropna(subset="item_id"), "tab", "item_id"
    ) == to_multiset(
        [("servers", "away"), ("servers", "x"), ("servers", HOME), ("member", "a")]
    )
