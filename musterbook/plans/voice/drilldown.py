"""Dashboard drill-down queries at the server, channel and user level."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import join_dimension
from musterbook.plans.members.profiles import member_search
from musterbook.plans.servers.seasons import get_matching_server_ids
from musterbook.scratch import materialize
from musterbook.settings import configurable
from musterbook.sources.selection import SELECT_ALL, Selection
from musterbook.sources.tables import Tables

# The ID column that each tab groups by.
TAB_ITEM_COLUMNS = {"servers": "server_id", "server": "voice_id", "member": "user_id"}


@dataclass(frozen=True)
class DrilldownRequest:
    """A dashboard tab and its filters. All filters are optional and work on any tab.

    Attributes:
        languages: Filters to servers with one of these languages in the current season.
        text: Filters to users with a matching name on the selected dates. Their voice activity
            is not limited to the servers where the name matched.
        search_languages: Restricts the name search to servers with one of these languages.
    """

    tab: str
    only: Selection = SELECT_ALL
    languages: Sequence[str] | None = None
    text: str | None = None
    search_languages: Sequence[str] | None = None

    def voice(self, tables: Tables) -> DataFrame:
        """Return the voice rows that match this request's filters."""
        df = self.only.of(tables.voice)
        if self.languages is not None:
            servers = get_matching_server_ids(
                tables.servers, {"language": self.languages}
            )
            df = join_dimension(df, servers, "server_id", "left_semi")
        if self.text is not None:
            date_range = self.only.first_date, self.only.last_date
            filters = {"language": self.search_languages}
            matches = member_search(
                tables.roster, tables.servers, self.text, *date_range, filters
            )
            df = join_dimension(
                df, matches.select("user_id").distinct(), "user_id", "left_semi"
            )
        return df


def answer(tables: Tables, requests: Sequence[DrilldownRequest]) -> DataFrame:
    """Compute voice metrics per tab and item, plus a total row per tab with a null `item_id`."""
    tabs = [request.tab for request in requests]
    if len(set(tabs)) < len(tabs) or not TAB_ITEM_COLUMNS.keys() >= set(tabs):
        raise ValueError(
            f"Ask at most once for each of the tabs {list(TAB_ITEM_COLUMNS)}."
        )
    group_keys = ["tab", "item_id"]

    def select_tab_rows(request: DrilldownRequest) -> DataFrame:
        return request.voice(tables).select(
            F.lit(request.tab).alias("tab"),
            F.explode(F.array(TAB_ITEM_COLUMNS[request.tab], F.lit(None))).alias(
                "item_id"
            ),
            "datetime",
            *TAB_ITEM_COLUMNS.values(),
        )

    df = materialize(reduce(DataFrame.union, map(select_tab_rows, requests)))
    # Add a placeholder row per tab so that it gets a total even if no rows match its filters.
    placeholders = tables.spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(tabs)).alias("tab")
    )
    df = df.unionByName(placeholders, allowMissingColumns=True)
    distinct_counts = df.groupBy(*group_keys).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("server_id").alias("server_count"),
        F.count_distinct("voice_id").alias("channel_count"),
    )
    poll_metrics = (
        df.groupBy(*group_keys, "datetime")
        .agg(F.count_distinct("user_id").alias("users"))
        .groupBy(*group_keys)
        .agg(
            F.sum("users").alias("user_polls"),
            F.max("users").alias("peak_users"),
            F.min("datetime").alias("first_voice"),
            F.max("datetime").alias("last_voice"),
        )
    )
    return join_dimension(distinct_counts, poll_metrics, group_keys)


@configurable
def run_dashboard_drilldown(
    spark: SparkSession,
    table_dir: str,
    home_id: str,
    text: str | None = None,
    languages: Sequence[str] | None = None,
    only: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute voice metrics for the server, channel and member drill-downs.

    Covers servers in `languages`, the home server's channels and members matching `text`.
    """
    requests = [
        DrilldownRequest("servers", only, languages=languages),
        DrilldownRequest("server", replace(only, server_ids=[home_id])),
        DrilldownRequest("member", only, text=text, search_languages=languages),
    ]
    return answer(Tables(spark, table_dir), requests)
