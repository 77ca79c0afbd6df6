"""Maintain one profile per member, merging each load incrementally to avoid rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import join_sorted
from musterbook.operators.periods import filter_on_dates
from musterbook.plans.members.profiles import (
    PROFILE_SCHEMA,
    aggregate_profile_versions,
    member_profiles,
)
from musterbook.plans.members.roles import filter_valid_members
from musterbook.scratch import new_scratch_path
from musterbook.sources.changes import changed_dates
from musterbook.sources.store import KeyedTable
from musterbook.sources.tables import Tables


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the profile table. Display names are an array, as a name may contain the separator."""
    return KeyedTable(spark, path, PROFILE_SCHEMA, ["user_id"])


def upsert_profiles(table: KeyedTable, batch_df: DataFrame) -> None:
    """Update existing members and insert new ones from the roster rows in `batch_df`.

    Stored profiles are merged with the new rows using the aggregation that built them, so the
    upsert is idempotent and independent of load order, and an old load never overwrites newer
    values. Only the members in `batch_df` are written.
    """
    attributes = F.struct(*(name for name in PROFILE_SCHEMA.names if name != "user_id"))
    incoming = member_profiles(batch_df).select("user_id", attributes.alias("arrived"))
    existing = table.read().join(
        filter_valid_members(batch_df).select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    # Every input has one row per user, so the joins and the final aggregation share their shuffles.
    versions = (
        incoming.join(
            existing.select("user_id", attributes.alias("stored")), "user_id", "left"
        )
        .select("user_id", F.inline(F.array_compact(F.array("arrived", "stored"))))
        .withColumn("user_display_name", F.explode_outer("display_names"))
    )
    table.upsert(aggregate_profile_versions(versions))


def refresh_profiles(roster: DataFrame, path: str) -> DataFrame:
    """Merge the new or changed dates of `roster` into the profiles at `path`.

    The first run bootstraps the table from all but the latest date, then merges that date.
    """
    table = profile_table(roster.sparkSession, path)
    with changed_dates(roster, f"{path}/merged") as changed:
        days = sorted(changed)
        for batch_days in filter(
            None, [days] if table.exists() else [days[:-1], days[-1:]]
        ):
            upsert_profiles(table, filter_on_dates(roster, batch_days))
    return table.read()


def format_profiles(profiles: DataFrame) -> DataFrame:
    """Format profiles for display: drop `server_id` and join the display names into one string."""
    return profiles.drop("server_id").withColumn(
        "display_names", join_sorted("display_names")
    )


def run_member_profile_upsert(
    spark: SparkSession, table_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge new and late roster loads into the profiles in `store_dir` and return all profiles."""
    path = store_dir or new_scratch_path(spark, "profiles")
    return format_profiles(refresh_profiles(Tables(spark, table_dir).roster, path))
