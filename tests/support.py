"""Test data builders and result comparison helpers. All users and servers are fictional."""

from collections import Counter
from datetime import datetime
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from musterbook.sources.schemas import RAW_TABLE_SCHEMAS, STORED_TABLE_SCHEMAS

SCHEMAS = STORED_TABLE_SCHEMAS | RAW_TABLE_SCHEMAS
HEADER = "\t".join("abcdefghijk")


def at(text):
    """Parse a string such as `04-06 10:30` as a UTC time in 2025. Non-strings pass through."""
    return datetime.fromisoformat(f"2025-{text}") if isinstance(text, str) else text


def parse_date(text):
    """Parse a string such as `04-06` as a date in 2025."""
    return at(text).date()


def sighting(time, user="ann", server="away", channel="1", name="Lobby"):
    return {
        "datetime": at(time),
        "user_id": user,
        "server_id": server,
        "voice_name": name,
        "voice_id": channel,
    }


def make_roster_row(time, user="ann", server="away", roles="Member", **overrides):
    row = {
        "datetime": at(time),
        "user_id": user,
        "server_id": server,
        "user_role_name": roles,
    }
    return row | overrides


def playing(time, user="ann", games="Chess"):
    return {"datetime": at(time), "user_id": user, "user_activity_name": games}


def size(time, count, server="away"):
    return {"datetime": at(time), "server_id": server, "member_count": count}


def make_server_row(server="away", faction="Red", season=2, **overrides):
    row = {
        "datetime": at("01-01"),
        "server_id": server,
        "season": season,
        "faction": faction,
    }
    return row | {"server_name": server.title()} | overrides


def make_poll_row(stamp="07-04-2025 10:00", server="away", feed="one", **overrides):
    row = {
        "feed": feed,
        "datetime": stamp,
        "server_id": server,
        "landed_at": at("04-07 10:05"),
    }
    return row | overrides


def member_line(user, roles="1 - Member", flags="", joined="2024-02-29"):
    return "\t".join(
        [user, "name", "nick", "", roles, "2020-01-01", joined, "", "", flags, ""]
    )


def make_export_text(*users):
    return "\n".join([HEADER, *map(member_line, users)])


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_dataframe(spark, name, rows):
    """Create a DataFrame with the schema of table `name`. Missing fields default to null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def columns(spark, **column_data):
    """Create a DataFrame from keyword arguments mapping column names to their values."""
    return spark.createDataFrame(
        pa.table(
            {name: list(column_values) for name, column_values in column_data.items()}
        )
    )


def write_tables(table_dir, **tables):
    """Write every table to `table_dir` as Parquet. Omitted tables are written empty."""
    Path(table_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{table_dir}/{name}.parquet"
        )
    return str(table_dir)


def write_files(directory, contents_by_name):
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        Path(directory, name).write_bytes(text.encode())
    return str(directory)


def to_multiset(rows, *column_names):
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(column_names or rows.columns)).collect()
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def values(df, name):
    """Collect column `name` into a sorted list."""
    return sorted(row[name] for row in df.select(name).collect())


def read_sql_file(package, name):
    return (files(package) / f"{name}.sql").read_text(encoding="utf-8")


def connect_duckdb(table_dir):
    """Open a DuckDB connection in UTC and register a view for each table in `table_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{table_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(table_dir, query):
    return connect_duckdb(table_dir).sql(query).fetchall()


def assert_matches(df, relation):
    """Assert that `df` has the same columns and rows as a DuckDB relation, ignoring row order."""
    assert df.columns == relation.columns
    actual = to_multiset(df)
    expected = to_multiset(relation.fetchall())
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}, missing: {expected - actual}"


def final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def capture_write_plans(monkeypatch):
    """Return a list that records the physical plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def fail_once(monkeypatch, target, name, when=lambda *args: True):
    """Patch `target.name` to raise on the first matching call, simulating disk loss or shutdown."""
    original, failed = getattr(target, name), []

    def inject_failure(*args, **kwargs):
        if not failed and when(*args):
            failed.append(True)
            raise OSError("made-up failure")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, inject_failure)
