"""Site settings for the synthetic community in the sample tables."""

from datetime import date

from musterbook import Selection

HOME_SERVER_ID = "700000000000000001"
COMPARED_SERVER_ID = "700000000000000002"
EXCLUDED_USER_IDS = ("900000000000000009",)
REPORT_DATE = date(2025, 4, 7)
TRAINING_CUTOFF = date(2025, 3, 31)

_SEARCH = {"text": "ЗОР", "languages": ("ru", "en-US")}
_SEARCH_DATES = {"first_date": date(2025, 3, 24), "last_date": date(2025, 4, 5)}

SETTINGS = {
    "home_id": HOME_SERVER_ID,
    "excluded_ids": EXCLUDED_USER_IDS,
    "cutoff": TRAINING_CUTOFF,
    "active_by_category": {"as_of": REPORT_DATE},
    "inactive_role_holders": {"as_of": REPORT_DATE},
    "member_voice_digest": {"as_of": REPORT_DATE},
    "hourly_online_compare": {
        "first_id": HOME_SERVER_ID,
        "second_id": COMPARED_SERVER_ID,
    },
    "dashboard_refresh": {"compared_ids": (HOME_SERVER_ID, COMPARED_SERVER_ID)},
    "dashboard_drilldown": {**_SEARCH, "only": Selection(**_SEARCH_DATES)},
    "member_search": {**_SEARCH, **_SEARCH_DATES},
    "collected_volumes": {
        "first_date": date(2025, 3, 1),
        "last_date": date(2025, 4, 6),
    },
}
