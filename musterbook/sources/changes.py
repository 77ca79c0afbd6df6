"""Date-level change detection for incremental jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.times import day_of
from musterbook.operators.periods import list_files_by_date
from musterbook.sources.schemas import DATE, STRING, make_schema
from musterbook.sources.store import VersionedTable


@contextmanager
def changed_dates(table: DataFrame, record_dir: str) -> Iterator[set[date]]:
    """Yield the dates in `table` that have changed since the `with` block last succeeded.

    Late loads, reloads and repairs all count as changes. Fingerprints are stored in `record_dir`.
    """
    spark = table.sparkSession
    fingerprint_table = VersionedTable(
        spark, record_dir, make_schema(day=DATE, state=STRING)
    )
    previous = dict(fingerprint_table.read().collect())
    current = _fingerprints_by_date(table)
    yield {
        day
        for day in previous.keys() | current.keys()
        if previous.get(day) != current.get(day)
    }
    if current != previous:
        days = pa.array(current, pa.date32())
        fingerprints = pa.array(current.values(), pa.string())
        fingerprint_table.write(
            spark.createDataFrame(
                pa.table({"day": days, "state": fingerprints})
            ).coalesce(1)
        )


def row_checksum(*columns: str) -> Column:
    """Return a row hash that can be summed without overflow."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")


def _fingerprints_by_date(table: DataFrame) -> dict[date, str]:
    """Fingerprint each date by its file names (new on every write), falling back to a row scan."""
    if files_by_date := list_files_by_date(table):
        return {
            day: sha256(repr(names).encode()).hexdigest()
            for day, names in files_by_date.items()
        }
    fingerprint = F.concat_ws(" ", F.count("*"), F.sum(row_checksum(*table.columns)))
    return dict(table.groupBy(day_of()).agg(fingerprint).collect())
