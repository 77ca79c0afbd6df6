"""Store each user's first voice activity per server so that reports avoid a full history scan."""

from pyspark.sql import DataFrame

from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_on_dates
from musterbook.plans.overlap.report import first_voice
from musterbook.plans.voice.digests import MEMBER_KEYS
from musterbook.sources.changes import changed_dates
from musterbook.sources.schemas import STRING, TIMESTAMP, make_schema
from musterbook.sources.store import KeyedTable

FIRST_VOICE_SCHEMA = make_schema(user_id=STRING, server_id=STRING, datetime=TIMESTAMP)


def refresh_first_voice(voice: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh the `first_voice` table at `path` from the changed dates and return it.

    As with profiles, deletes are not propagated: use a new `path` after removing history rows.
    """
    table = KeyedTable(voice.sparkSession, path, FIRST_VOICE_SCHEMA, MEMBER_KEYS)
    with changed_dates(voice, f"{path}/merged") as days:
        if days:
            incoming = first_voice(filter_on_dates(voice, days))
            existing = join_dimension(table.read(), incoming, MEMBER_KEYS, "left_semi")
            table.upsert(first_voice(incoming.unionByName(existing)))
    return table.read()
