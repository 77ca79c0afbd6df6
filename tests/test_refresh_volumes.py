"""Tests for the shuffle and write volumes of a load and its report, using synthetic exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook import Tables
from musterbook.sources.schemas import STRING, make_schema
from musterbook.sources.store import KeyedTable
from musterbook.upkeep.profiles import upsert_profiles, profile_table
from tests.support import (
    at,
    to_multiset,
    columns,
    make_dataframe,
    make_roster_row,
    capture_write_plans,
    sighting,
    values,
)


def test_history_is_sorted_by_user_and_zstd_compressed(spark, folder):
    rows = [sighting(f"04-01 0{hour}:00", user) for hour in range(3) for user in "ba"]
    history = Tables(spark, folder).history("voice_users")
    history.append(make_dataframe(spark, "voice_users", rows), "only")
    (parquet_file,) = map(pq.ParquetFile, Path(history.path).rglob("part-*.parquet"))
    assert "".join(parquet_file.read()["user_id"].to_pylist()) == "aaabbb"
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_full_load_scans_stored_profile_changes_once(spark, folder, monkeypatch):
    table = profile_table(spark, folder)
    plans = capture_write_plans(monkeypatch)
    for day in "132":
        rows = [
            make_roster_row(f"04-0{day}", user, user_name=day, user_display_name=day)
            for user in "ab"
        ]
        upsert_profiles(table, make_dataframe(spark, "user_guild", rows))
    result_df = table.read().select(
        "user_name", "display_names", "first_seen", "last_seen"
    )
    assert result_df.collect() == [("3", ["1", "2", "3"], at("04-01"), at("04-03"))] * 2
    assert (
        sum("FileScan" in line and "change#" in line for line in plans[-1].splitlines())
        == 1
    )


@pytest.mark.parametrize("large_change", [0, 1000])
def test_keyed_table_read_is_independent_of_change_size_threshold(
    spark, folder, monkeypatch, large_change
):
    monkeypatch.setattr("musterbook.sources.store.LARGE_CHANGE", large_change)
    table = KeyedTable(spark, folder, make_schema(key=STRING, value=STRING), ["key"])
    for value, keys in enumerate([["a", "b", "c", None], ["b", "c", None], ["c", "d"]]):
        table.upsert(columns(spark, key=keys, value=str(value) * len(keys)))
    assert to_multiset(table.read()) == to_multiset(
        zip(["a", "b", None, "c", "d"], "01122")
    )
