"""Synthetic edge-case tables with ties, nulls, duplicates, boundary times and malformed text."""

import json
import random
from datetime import timedelta

from tests.sample import COMPARED_SERVER_ID, EXCLUDED_USER_IDS, HOME_SERVER_ID
from tests.support import (
    HEADER,
    at,
    make_roster_row,
    playing,
    make_poll_row,
    make_server_row,
    sighting,
    size,
)

SERVERS = [HOME_SERVER_ID, COMPARED_SERVER_ID, "9", "10", "unknown_server", ""]
FACTIONS = {"9": ["Red"], "10": ["red"], "": [""]}
USERS = [*EXCLUDED_USER_IDS, *map(str, range(5, 18))]
# U+FF25 sorts before the emoji by code point, but after it in UTF-16.
NAMES = [
    None,
    "",
    " ",
    "a, b",
    "A",
    "a",
    "Зоря",
    "дозор",
    "Ｅ",
    "🛡",
    ' "q" \\ ',
    "x\ny",
    "x\r\ny",
]
ROLES = [
    None,
    "",
    " ",
    "Member",
    "Member",
    "Member, Officer",
    "Member, Member,  ",
    ", a",
]
GAMES = [
    "",
    ", ",
    "Go",
    "go",
    "Go, Go",
    "Go, Chess",
    "Chess,  Go",
    "Ｅ, 🛡",
    "Tag, , Go",
]
DAYS = [
    "03-16",
    "03-17",
    "03-23",
    "03-24",
    "03-29",
    "03-30",
    "03-31",
    "04-04",
    "04-05",
    "04-06",
]
MINUTES = [0, 0, 1, 30, 45, 90, 135.01, 23 * 60 + 30, 23 * 60 + 59.99, 24 * 60]
RAW_TIMESTAMPS = [
    "07-04-2025 00:00",
    "07-04-2025 10:00",
    "08-04-2025 00:30",
    "31-04-2025 10:00",
    "7-4-2025 10:00",
    "07-04-2025 10:00 ",
    "",
]


def generate_edge_case_tables(seed):
    """Generate rows for all eight tables by sampling from small sets of values."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(days=DAYS):
        return at(choice(days)) + timedelta(minutes=choice(MINUTES))

    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    def random_list(factory, max_length):
        return maybe_null([factory() for _ in range(rng.randint(0, max_length))])

    def generate_with_duplicates(count, factory):
        rows = [factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def random_voice_row():
        user = choice(USERS[:-1])
        server = choice(SERVERS[: rng.randint(1, 5)])
        is_churned = (USERS.index(user) + SERVERS.index(server)) % 4 == 0
        timestamp = random_timestamp(DAYS[:3] if is_churned else DAYS)
        return sighting(
            timestamp, user, server, choice(["2", "2", "2", "10"]), choice(NAMES)
        )

    def random_roster_row():
        return make_roster_row(
            at(choice([*DAYS[2:-1], DAYS[-2]]))
            + timedelta(hours=choice([0, 1, 1, 23])),
            choice([None, *USERS]),
            choice(SERVERS[: rng.randint(1, 6)]),
            choice(ROLES),
            user_name=choice(NAMES),
            user_display_name=choice([None, None, choice(NAMES)]),
            avatar=choice(NAMES[:5]),
            joined_at=choice([None, random_timestamp(DAYS[:1]), random_timestamp()]),
        )

    def random_server_row():
        server = choice(SERVERS[1:] + SERVERS)
        return make_server_row(
            server,
            choice([None, *FACTIONS.get(server, ["Red", "red", ""]) * 3]),
            choice([None, 1, 2, 3, 3]),
            datetime=at(choice(DAYS[:2])),
            server_name=choice(NAMES[:5]),
            language=choice([None, "ru", "RU", "en-US"]),
            clan_name=choice(NAMES),
        )

    def random_channel():
        fields = {
            "id": choice(["2", "10", None]),
            "type": choice([2, 2, 2, "2", 0, None]),
        }
        return choice(
            [
                fields,
                fields | {"name": choice(NAMES)},
                fields | {"name": choice(NAMES)},
                None,
                7,
            ]
        )

    def random_voice_state():
        member_ids = random_list(lambda: choice([None, *USERS]), 3)
        return maybe_null(
            {"channel_id": choice(["2", "10", None]), "member_ids": member_ids}
        )

    def random_member():
        def random_activity():
            return {
                "type": choice(["playing", "playing", "Playing", None]),
                "name": choice(NAMES),
            }

        return maybe_null(
            {
                "user_id": choice([None, *USERS]),
                "activities": random_list(random_activity, 3),
            }
        )

    def random_poll_row():
        channels_json = json.dumps([random_channel() for _ in range(rng.randint(0, 5))])
        return make_poll_row(
            choice(RAW_TIMESTAMPS),
            choice([*SERVERS[:4], "new"]),
            choice(["one", "two"]),
            server_name=choice(NAMES[:5]),
            locale=choice([None, "ru"]),
            member_count=choice([None, 5]),
            channels_json=choice(
                [
                    *[channels_json] * 6,
                    channels_json[:-1],
                    channels_json + "]",
                    '{"type": 2}',
                    "",
                    None,
                ]
            ),
            voice_states=random_list(random_voice_state, 4),
            members=random_list(random_member, 3),
            landed_at=at(choice(["04-07 10:30", "04-07 10:30:01", "04-08 00:00"])),
        )

    def random_export_line():
        values = [
            "7",
            "NA",
            " NA",
            "null",
            "",
            '"open',
            "я ",
            "\u2003",
            "\ufeff",
            "a b",
        ]
        fields = [choice(values) for _ in range(12)]
        fields[4] = choice(
            ["1 - b,2-@everyone, ٤٢\u00a0-\u2003B", "1 - 2-x,,", "@everyone", "None"]
        )
        fields[6] = choice(
            ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 ", "29.02.2024"]
        )
        fields[9] = choice(
            ["", "", "X_VERIFIED_BOT", "BOT_HTTP_INTERACTIONS", "verified_bot"]
        )
        return "\t".join(fields[: choice([0, 1, 2, 10, 11, 11, 11, 12])])

    def random_export_row(index):
        header = choice(
            [
                HEADER,
                HEADER,
                HEADER.replace("j", "VERIFIED_BOT"),
                HEADER + "\t",
                "a",
                "",
            ]
        )
        lines = [
            *choice([[], ["", " "]]),
            header,
            *(random_export_line() for _ in range(choice([0, 12]))),
        ]
        name_template = choice(
            ["m-42-{}.txt", "m-x-{} +100%.txt", "[m]{}.txt", "m--{}.txt", "m-1-{}.TXT"]
        )
        return {
            "file_name": name_template.format(index),
            "run_at": random_timestamp(DAYS[-2:]),
            "file_text": choice(["", "\ufeff"])
            + choice(["\n", "\r\n", "\r"]).join(lines),
        }

    return {
        "voice_users": generate_with_duplicates(3000, random_voice_row),
        "user_activity": generate_with_duplicates(
            150, lambda: playing(random_timestamp(), choice(USERS), choice(GAMES))
        ),
        "server_info": generate_with_duplicates(
            300,
            lambda: size(
                random_timestamp(),
                choice([None, 0, 9, 10, 200, 209, 210]),
                choice(SERVERS[1:]),
            ),
        ),
        "server_full_info": generate_with_duplicates(30, random_server_row),
        "user_guild": generate_with_duplicates(700, random_roster_row),
        "roster_files": [random_export_row(index) for index in range(50)],
        "server_polls": generate_with_duplicates(300, random_poll_row),
        "tracked_servers": generate_with_duplicates(
            10, lambda: {"feed": choice(["one", "two"]), "server_id": choice(SERVERS)}
        ),
    }
