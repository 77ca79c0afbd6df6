"""Expressions that parse the nested fields of a raw poll record."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.text import strip

# Type values that identify voice channels and game activities.
VOICE_CHANNEL_TYPE = 2
GAME_ACTIVITY_TYPE = "playing"

_CHANNEL_LIST_SCHEMA = "array<struct<id:string, type:variant, name:string>>"
_END_SENTINEL = uuid.uuid4().hex


def parse_channel_list(payload: Column) -> Column:
    """Parse the channels in a payload, returning null unless it is exactly one JSON array.

    Parsing as a variant preserves the valid elements of an array that also has invalid ones, and
    rejects a standalone error object, which `from_json` would wrap in an array. The parser ignores
    trailing content, so a random sentinel is appended and must directly follow the first value.
    """

    def extract_channels(parsed_json: Column) -> Column:
        is_single_value = (
            F.try_variant_get(parsed_json, "$[1]", "string") == _END_SENTINEL
        )
        return F.when(
            is_single_value,
            F.try_variant_get(parsed_json, "$[0]", _CHANNEL_LIST_SCHEMA),
        )

    wrapped_json = F.concat(F.lit("["), payload, F.lit(f',"{_END_SENTINEL}"]'))
    # Bind the JSON to a lambda argument so it is parsed only once, although it is used twice.
    return F.transform(F.array(F.try_parse_json(wrapped_json)), extract_channels)[0]


def voice_channels(payload: Column) -> Column:
    """Return the voice channels in a payload. The channel type must be a JSON number."""
    return F.filter(
        parse_channel_list(payload),
        lambda channel: F.to_json(channel["type"]) == str(VOICE_CHANNEL_TYPE),
    )


def extract_game_names(activities: Column) -> Column:
    """Return a member's trimmed, non-blank game names, preserving order and duplicates."""
    games = F.filter(
        activities, lambda activity: activity["type"] == GAME_ACTIVITY_TYPE
    )
    names = F.transform(games, lambda activity: strip(activity["name"]))
    return F.filter(names, lambda name: name != "")
