"""Registry of live tables by name. Each one streams from its stored source table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from musterbook.sources.tables import Tables
from musterbook.streaming.alerts import SizeAlerts
from musterbook.streaming.deliveries import LiveTable, read_table_stream
from musterbook.streaming.online import (
    ActiveByFaction,
    FinalizedHourlyOnline,
    HourlyOnline,
)
from musterbook.streaming.sightings import DistinctVoice, GamesInVoice, LastSeen
from musterbook.streaming.visits import VoiceVisits

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "hourly_online": HourlyOnline,
    "closed_hours": FinalizedHourlyOnline,
    "active_by_faction": ActiveByFaction,
    "distinct_voice": DistinctVoice,
    "matched_games": GamesInVoice,
    "last_seen": LastSeen,
    "voice_visits": VoiceVisits,
    "size_alerts": SizeAlerts,
}


def open_live_table(name: str, tables: Tables, folder: str | None = None) -> LiveTable:
    """Open the live table `name` in `folder`, which defaults to `<tables.folder>/live/<name>`."""
    table_cls = LIVE_TABLES[name]
    folder = folder or f"{tables.folder}/live/{name}"
    if table_cls is ActiveByFaction:
        return ActiveByFaction(tables.spark, folder, tables.folder)
    return table_cls(tables.spark, folder)


def start_live_table(
    name: str, tables: Tables, folder: str | None = None, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the live table `name` as loads add files to `tables`."""
    table = open_live_table(name, tables, folder)

    def read_source_stream(source: str) -> DataFrame:
        return read_table_stream(
            tables.spark, tables.path(source), source, not table.has_watermark
        )

    return table.start(table.input(read_source_stream), interval)
