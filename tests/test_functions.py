"""Test column expressions on edge-case inputs."""

from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from musterbook.functions.polls import voice_channels
from musterbook.functions.text import contains_ignore_case, list_items, strip
from musterbook.functions.times import parse_export_date, parse_poll_stamp


@pytest.fixture(scope="module")
def check(spark):
    def assert_expression_results(expression, cases):
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(cases), pa.string())})
        )
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect()) == cases
        )

    return assert_expression_results


def test_export_date_parsing_is_strict(check):
    invalid = ["2023-02-29", "2024-2-9", "2024-02-29 ", "2024-02-29\n"]
    invalid += ["+12024-01-01", "0000-01-01"]
    check(
        parse_export_date,
        {"2024-02-29": datetime(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_poll_timestamp_parsing_is_day_first_and_strict(check):
    invalid = [
        "31-04-2025 10:00",
        "2025-04-07 18:30",
        "07-04-2025 24:00",
        "07-04-2025 9:00",
        "",
    ]
    valid = {"07-04-2025 18:30": datetime(2025, 4, 7, 18, 30)}
    check(parse_poll_stamp, valid | dict.fromkeys(invalid))


def test_voice_channels_require_valid_json_array_and_numeric_type(check):
    # The malformed payloads are synthetic test data.
    cases = {
        '[{"id": "1", "type": 2}, {"id": "2", "type": 13}, {"id": "3"}]': ["1"],
        '[7, null, {"id": "1", "type": "2"}, {"id": 1234567890123456789, "type": 2.0}]': [
            "1234567890123456789"
        ],
        '[{"id": "1", "type": 0, "type": 2}]': ["1"],
        " [] ": [],
        '{"id": "1", "type": 2}': None,
        '[{"id": "1", "type": 2}, {"id": ': None,
        '[{"id": "1", "type": 2}] and more': None,
        "[{'id': '1', 'type': 2}]": None,
        None: None,
    }
    check(lambda payload: voice_channels(payload)["id"], cases)


def test_list_items_are_distinct_and_untrimmed(check):
    check(list_items, {"a, a, , A,  b,c": ["a", "A", " b,c"], "": [], None: None})


def test_search_text_is_literal_and_ignores_case(check):
    cases = {"доЗор.%": True, "дозор!%": False, None: None}
    check(lambda text: contains_ignore_case(text, "ЗОР.%"), cases)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(categories=["Zs", "Zl", "Cc", "Cf", "Ll"])), min_size=20
    )
)
def test_strip_matches_python_str_strip(check, texts):
    check(strip, {text: text.strip() for text in texts})
