"""Tests for table replay, repair, partition pruning, atomic versioning and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from musterbook import Tables
from musterbook.operators.periods import filter_between_dates, get_latest_date
from musterbook.scratch import materialize, scratch_scope, get_checkpoint_dir
from musterbook.session import execute_concurrently
from musterbook.sources import files
from musterbook.sources.schemas import LONG, DATE, VOICE_USERS_SCHEMA, make_schema
from musterbook.sources.store import KeyedTable, SummaryTable, VersionedTable
from tests.support import (
    to_multiset,
    columns,
    make_dataframe,
    parse_date,
    sighting,
    values,
)


@pytest.fixture
def history(spark, folder):
    return Tables(spark, folder).history("voice_users")


def voice(spark, *entries):
    return make_dataframe(spark, "voice_users", [sighting(*entry) for entry in entries])


def test_append_resolves_columns_by_name(spark, history):
    df = voice(spark, ("04-01", "a"), ("04-01", "a"), ("04-02", "b"))
    assert history.append(df, "one") == 3
    assert history.append(df.select(*reversed(df.columns)), "two") == 3
    assert history.append(df.limit(0), "three") == 0
    assert to_multiset(history.read(), *VOICE_USERS_SCHEMA.names) == to_multiset(
        df.union(df)
    )


def test_replayed_load_replaces_previous_attempt_in_all_partitions(spark, history):
    history.append(voice(spark, ("04-01", "other")), "one")
    history.append(voice(spark, ("04-01", "first"), ("04-02", "first")), "two")
    history.append(voice(spark, ("04-02", "second")), "two")
    assert values(history.read(), "user_id") == ["other", "second"]


def test_date_partition_can_be_overwritten_from_same_table(spark, history):
    for load_id in "xy":
        history.append(voice(spark, ("04-01", "a"), ("04-02", "b")), load_id)
    history.replace_date(
        parse_date("04-02"), history.read().drop("load_id").distinct(), "repair"
    )
    assert values(history.read(), "user_id") == ["a", "a", "b"]


def test_append_rejects_path_traversal_in_load_id(spark, history):
    with pytest.raises(ValueError, match="load id"):
        history.append(voice(spark, ("04-01", "a")), "x/../../..")


def test_append_rejects_unpartitioned_table_without_modifying_it(
    spark, folder, history
):
    voice(spark, ("04-01", "old")).write.parquet(history.path)
    with pytest.raises(ValueError, match="not partitioned"):
        history.append(voice(spark, ("04-02", "new")), "one")
    assert values(Tables(spark, folder).voice, "user_id") == ["old"]


def test_week_read_prunes_other_date_partitions(spark, folder, history):
    history.append(voice(spark, ("03-30", "a"), ("03-31", "b"), ("04-07", "c")), "one")
    # Corrupt the partitions outside the week so the read fails unless they are pruned.
    for day in ("2025-03-30", "2025-04-07"):
        for file in Path(history.path, f"snapshot_date={day}").rglob("*.parquet"):
            file.write_text("not Parquet")
    week_df = filter_between_dates(
        Tables(spark, folder).voice, parse_date("03-31"), parse_date("04-06")
    )
    assert (
        values(week_df, "user_id")
        == values(history.read_week(parse_date("03-31")), "user_id")
        == ["b"]
    )


def test_tables_instance_retains_snapshot_from_first_read(spark, folder, history):
    history.append(voice(spark, ("04-01", "a")), "one")
    tables = Tables(spark, folder)
    assert tables.voice.count() == 1
    history.append(voice(spark, ("04-01", "b")), "two")
    assert (tables.voice.count(), Tables(spark, folder).voice.count()) == (1, 2)


def test_replace_dates_overwrites_or_clears_only_target_partitions(spark, folder):
    table = SummaryTable(spark, folder, make_schema(n=LONG, day=DATE), "day")
    days = [parse_date("04-01"), parse_date("04-02"), parse_date("04-03")]
    table.replace_dates(columns(spark, n=[1, 2, 3], day=days))
    table.replace_dates(columns(spark, n=[20], day=days[1:2]), days[1:])
    assert to_multiset(table.read()) == to_multiset([(1, days[0]), (20, days[1])])


def test_failed_write_preserves_current_version(spark, folder):
    table = VersionedTable(spark, folder, make_schema(n=LONG))
    table.write(columns(spark, n=[0]))
    for _ in range(4):
        table.write(table.read().withColumn("n", F.col("n") + 1))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            table.read().withColumn("n", F.raise_error("made-up failure").cast("long"))
        )
    assert values(table.read(), "n") == [4]


def test_upserts_are_immediately_visible_and_periodically_compacted(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("musterbook.sources.store.CHANGES_PER_VERSION", 3)
    table = KeyedTable(spark, folder, make_schema(k=LONG, n=LONG), ["k"])
    expected = {}
    for i in range(11):
        expected |= (updates := {0: i, i % 4: i})
        table.upsert(columns(spark, k=updates, n=updates.values()))
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len(files.list_child_names(spark, f"{folder}/versions")) == 4


def test_get_latest_date_skips_empty_partitions(spark, folder, history):
    history.append(voice(spark, ("04-01", "a"), ("04-02", "b")), "one")
    assert get_latest_date(Tables(spark, folder).voice) == parse_date("04-02")
    history.append(voice(spark, ("04-01", "a")), "one")
    assert get_latest_date(Tables(spark, folder).voice) == parse_date("04-01")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = execute_concurrently(
            spark, {"table": lambda: materialize(spark.range(3))}
        )["table"]
        assert inner_df.count() == 3
    assert not any(files.exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
