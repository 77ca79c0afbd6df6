"""Cross-server member profiles, name history, summaries and search."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.ordering import latest_struct
from musterbook.functions.text import contains_ignore_case
from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_between_dates, get_latest_date
from musterbook.operators.presence import count_polls
from musterbook.plans.members.roles import filter_valid_members
from musterbook.plans.servers.seasons import get_matching_server_ids
from musterbook.settings import configurable
from musterbook.sources.schemas import STRING, STRING_ARRAY, TIMESTAMP, make_schema
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables

# `server_id` is the source of the name and avatar, kept as a tiebreaker for later merges.
PROFILE_SCHEMA = make_schema(
    user_id=STRING,
    server_id=STRING,
    user_name=STRING,
    avatar=STRING,
    display_names=STRING_ARRAY,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)

_IDENTITY_COLUMNS = ["server_id", "user_name", "avatar"]


def get_profile_versions(roster: DataFrame) -> DataFrame:
    """Return each user's distinct profile versions with first and last seen timestamps.

    Most roster rows repeat an existing version.
    """
    return (
        filter_valid_members(roster)
        .groupBy("user_id", *_IDENTITY_COLUMNS, "user_display_name")
        .agg(
            F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen")
        )
    )


def aggregate_profile_versions(versions: DataFrame) -> DataFrame:
    """Return one `PROFILE_SCHEMA` row per user: latest name and avatar, and all display names."""
    latest = latest_struct(*_IDENTITY_COLUMNS, at="last_seen")
    return versions.groupBy("user_id").agg(
        *(latest[name].alias(name) for name in _IDENTITY_COLUMNS),
        F.sort_array(F.collect_set("user_display_name")).alias("display_names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def member_profiles(roster: DataFrame) -> DataFrame:
    """Build one `PROFILE_SCHEMA` row per user across all servers and dates in `roster`."""
    return aggregate_profile_versions(get_profile_versions(roster))


def member_summary(roster: DataFrame, voice: DataFrame) -> DataFrame:
    """Return each user's latest name, current server count and voice activity metrics."""
    is_current = day_of() == get_latest_date(roster)
    roster_stats = (
        filter_valid_members(roster)
        .groupBy("user_id", "server_id", "user_name")
        .agg(F.max("datetime").alias("datetime"))
        .groupBy("user_id")
        .agg(
            latest_struct("server_id", "user_name")["user_name"].alias("user_name"),
            F.count_distinct(F.when(is_current, F.col("server_id"))).alias(
                "current_servers"
            ),
        )
    )
    voice_stats = (
        voice.groupBy("user_id")
        .agg(
            F.count_distinct("server_id").alias("voice_servers"),
            F.min("datetime").alias("first_voice"),
            F.max("datetime").alias("last_voice"),
        )
        .join(count_polls(voice, "user_id").toDF("user_id", "voice_polls"), "user_id")
        .select("user_id", "voice_servers", "voice_polls", "first_voice", "last_voice")
    )
    return roster_stats.join(voice_stats, "user_id", "full").fillna(0)


def member_search(
    roster: DataFrame,
    servers: DataFrame,
    text: str,
    first_date: date | None = None,
    last_date: date | None = None,
    server_filters: Mapping[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """Find users whose username or display name contains `text`, with match dates per server.

    Matching is literal and case-insensitive. `server_filters` maps columns of the current
    season's server list, such as `language` or `faction`, to their allowed values. A date or
    value list of None disables that filter.
    """
    matches = filter_valid_members(
        filter_between_dates(roster, first_date, last_date)
    ).filter(
        contains_ignore_case("user_name", text)
        | contains_ignore_case("user_display_name", text)
    )
    results = matches.groupBy("user_id", "server_id").agg(
        F.min("datetime").alias("first_match"),
        F.max("datetime").alias("last_match"),
        F.count_distinct(day_of()).alias("match_days"),
    )
    filters = {
        name: values
        for name, values in (server_filters or {}).items()
        if values is not None
    }
    if not filters:
        return results
    return join_dimension(
        results, get_matching_server_ids(servers, filters), "server_id", "left_semi"
    )


def name_history(roster: DataFrame) -> DataFrame:
    """Return each user's usernames and display names with time ranges and server counts."""
    names = get_profile_versions(roster).unpivot(
        ["user_id", "server_id", "first_seen", "last_seen"],
        ["user_name", "user_display_name"],
        "name_kind",
        "name",
    )
    return (
        names.filter(F.isnotnull("name"))
        .groupBy("user_id", "name_kind", "name")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count_distinct("server_id").alias("server_count"),
        )
    )


def run_name_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each member's name history, to help identify renamed accounts."""
    return name_history(Tables(spark, table_dir).roster)


def run_member_summary(
    spark: SparkSession, table_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Report summary metrics for each member."""
    tables = Tables(spark, table_dir, selection)
    return member_summary(tables.roster, tables.voice)


@configurable
def run_member_search(
    spark: SparkSession,
    table_dir: str,
    text: str,
    first_date: date | None = None,
    last_date: date | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Find members whose name contains `text`, filtered by date and server language."""
    tables = Tables(spark, table_dir)
    filters = {"language": languages}
    return member_search(
        tables.roster, tables.servers, text, first_date, last_date, filters
    )
