"""The main overlap report: home role holders who also hold roles on other faction servers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import join_sorted
from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension, tiled_join
from musterbook.operators.periods import filter_between_dates, get_latest_date
from musterbook.plans.members.profiles import member_profiles
from musterbook.plans.members.roles import filter_role_holders
from musterbook.plans.servers.seasons import filter_current_season
from musterbook.plans.voice.digests import (
    MEMBER_KEYS,
    daily_voice_digest,
    hourly_voice_digest,
)
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.tables import Tables

# A member whose role string is a single space stays in the report, with no weekly voice lookup.
PLACEHOLDER_ROLE = " "

_JOINED_AT_COLUMNS = ("server1_joined_at", "server2_joined_at")


def find_shared_members(
    holders: DataFrame, servers: DataFrame, home_id: str
) -> DataFrame:
    """Return the distinct memberships of home role holders on other servers that have a faction."""
    is_home = F.col("server_id") == home_id
    home_holders = holders.filter(is_home).select(
        "user_id",
        F.col("user_role_name").alias("server1_roles"),
        F.col("joined_at").alias("server1_joined_at"),
    )
    other_holders = holders.filter(~is_home).select(
        *MEMBER_KEYS,
        F.col("user_role_name").alias("server2_roles"),
        F.col("joined_at").alias("server2_joined_at"),
    )
    shared_holders = tiled_join(
        other_holders.distinct(), home_holders.distinct(), ["user_id"]
    )
    return join_dimension(shared_holders, get_faction_servers(servers), "server_id")


def get_faction_servers(servers: DataFrame) -> DataFrame:
    """Return the distinct metadata rows of servers that have a faction in the current season."""
    faction_servers = filter_current_season(servers).filter(F.isnotnull("faction"))
    return faction_servers.select(
        "server_id", "server_name", "faction", "clan_name", "language"
    ).distinct()


def first_voice(voice: DataFrame) -> DataFrame:
    """Return the earliest voice `datetime` per server and user.

    This is all that the report needs from older voice history.
    """
    return voice.groupBy(*MEMBER_KEYS).agg(F.min("datetime").alias("datetime"))


def _filter_to_pairs(
    aggregated: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `aggregated` to the rows whose `keys` appear in `pairs`.

    If `pairs` is small enough to broadcast, Spark pushes the semi join below the aggregation.
    """
    return join_dimension(aggregated, pairs.select(*keys), keys, "left_semi")


def with_recent_voice(
    pairs: DataFrame, voice: DataFrame, first_heard: DataFrame, as_of: date
) -> DataFrame:
    """Add the week's digest and drop pairs with voice activity only outside that week.

    Pairs with no voice history are kept. `first_heard` distinguishes the two cases.
    """
    history = (
        first_heard.withColumnRenamed("datetime", "first_heard")
        .join(
            _filter_to_pairs(daily_voice_digest(voice, as_of), pairs, MEMBER_KEYS),
            MEMBER_KEYS,
            "left",
        )
        .withColumn("is_looked_up", F.lit(True))
    )
    pairs = pairs.withColumn("is_looked_up", F.col("server2_roles") != PLACEHOLDER_ROLE)
    return (
        join_dimension(pairs, history, [*MEMBER_KEYS, "is_looked_up"], "left")
        .filter(F.isnull("first_heard") | F.isnotnull("last_voice"))
        .drop("first_heard", "is_looked_up")
    )


def with_overlap_count(pairs: DataFrame) -> DataFrame:
    """Add the number of pairs with the same server name, or 0 if the name is null.

    A window would cause skew by sending all pairs of the most shared server to one task.
    """
    counts = pairs.groupBy("server_name").agg(
        F.count("server_name").alias("count_common_server")
    )
    return join_dimension(pairs, counts, "server_name")


def voice_coverage_start(voice: DataFrame) -> DataFrame:
    """Return each server's first date with voice data. Activity before that date is unknown."""
    return voice.groupBy("server_id").agg(
        day_of(F.min("datetime")).alias("first_voice_date")
    )


def _member_label() -> Column:
    name = F.col("user_name")
    nicknames = join_sorted("display_names")
    return F.concat_ws(
        "\n", *(F.coalesce(part, F.lit(" ")) for part in (name, nicknames))
    )


def overlap_report(
    roster: DataFrame,
    servers: DataFrame,
    voice: DataFrame,
    home_id: str,
    excluded_ids: Sequence[str] = (),
    as_of: date | None = None,
    profiles: DataFrame | None = None,
    first_heard: DataFrame | None = None,
) -> DataFrame:
    """Report home role holders with roles on other faction servers, and their voice activity there.

    Only the latest roster date is compared, so the report is empty if the home server's export
    for that date is missing. The hourly digest covers the day before that date. The daily digest
    covers the week ending at the start of `as_of`, which defaults to the latest roster date.

    The pairs are computed first, and both histories are aggregated to one row per key before
    being joined to them, which avoids join fan-out. Each history is scanned in full once, unless
    the precomputed `profiles` and `first_heard` stored by `musterbook.upkeep` are provided.
    """
    latest_date = get_latest_date(roster)
    holders = filter_role_holders(
        filter_between_dates(roster, latest_date, latest_date), excluded_ids
    )
    pairs = materialize(find_shared_members(holders, servers, home_id))
    hourly_digest = _filter_to_pairs(
        hourly_voice_digest(voice, latest_date - timedelta(days=1)), pairs, MEMBER_KEYS
    )
    if profiles is None:
        profiles = _filter_to_pairs(member_profiles(roster), pairs, ["user_id"])
    else:
        profiles = profiles.join(
            pairs.select("user_id").distinct(), "user_id", "left_semi"
        )
    if first_heard is None:
        first_heard = first_voice(voice)

    # Both uses of `first_heard` are in one query, so Spark reuses the scan and shuffle.
    report = with_recent_voice(pairs, voice, first_heard, as_of or latest_date)
    report = join_dimension(
        report, voice_coverage_start(first_heard), "server_id", "left"
    )
    report = with_overlap_count(materialize(report))
    # Pairs differing only in the `joined_at` time of day are counted separately, then deduplicated.
    report = report.withColumns(
        {name: day_of(name) for name in _JOINED_AT_COLUMNS}
    ).distinct()
    report = join_dimension(report, hourly_digest, MEMBER_KEYS, "left")
    report = join_dimension(report, profiles.drop("server_id"), "user_id", "left")
    return report.select(
        _member_label().alias("user_name"),
        F.lit(latest_date).alias("datetime_s2_role"),
        "server1_roles",
        "server2_roles",
        F.col("server_name").alias("server2_name"),
        *_JOINED_AT_COLUMNS,
        F.col("hourly_digest").alias("voice_yesterday_hour_utc"),
        F.col("daily_digest").alias("voice_last_7_days_utc"),
        "faction",
        F.col("first_voice_date").alias("min_date_info_server2_at"),
        "clan_name",
        F.col("language").alias("server_language"),
        "user_id",
        F.col("server_id").alias("server2_server_id"),
        "last_voice",
        "count_common_server",
        "avatar",
    )


@configurable
def run_overlap_report(
    spark: SparkSession,
    table_dir: str,
    home_id: str,
    excluded_ids: Sequence[str] = (),
    as_of: date | None = None,
) -> DataFrame:
    """Report home role holders' roles and recent voice activity on other faction servers."""
    tables = Tables(spark, table_dir)
    return overlap_report(
        tables.roster, tables.servers, tables.voice, home_id, excluded_ids, as_of
    )
