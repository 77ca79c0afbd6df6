"""Time filters that support predicate pushdown and partition pruning.

Each filter compares `datetime` with constants, which Parquet checks against its row-group
statistics. On a date-partitioned table it also filters the partition column to skip other dates.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.times import as_utc, day_of, start_of_day
from musterbook.sources.schemas import PARTITION_DATE

EPOCH = date(1970, 1, 1)


def _row_date(df: DataFrame) -> Column:
    return F.col(PARTITION_DATE) if PARTITION_DATE in df.columns else day_of()


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows from `start` (inclusive) to `end` (exclusive). None means unbounded."""
    timestamp = F.col("datetime")
    row_date = _row_date(df)
    if start is not None:
        start = as_utc(start)
        df = df.filter((timestamp >= start) & (row_date >= start.date()))
    if end is not None:
        inclusive_end = as_utc(end) - timedelta.resolution
        df = df.filter(
            (timestamp <= inclusive_end) & (row_date <= inclusive_end.date())
        )
    return df


def filter_before_date(df: DataFrame, day: date) -> DataFrame:
    """Return rows dated before `day`."""
    return filter_time_range(df, None, start_of_day(day))


def since(df: DataFrame, day: date) -> DataFrame:
    """Return rows dated on or after `day`."""
    return filter_time_range(df, start_of_day(day), None)


def filter_between_dates(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return rows from `start_date` through `end_date`, inclusive. None means unbounded."""
    return filter_time_range(
        df,
        start_date and start_of_day(start_date),
        end_date and start_of_day(end_date + timedelta(days=1)),
    )


def filter_on_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return rows on the given dates, which need not be consecutive."""
    if not dates:
        return df.limit(0)
    return filter_between_dates(df, min(dates), max(dates)).filter(
        _row_date(df).isin(*dates)
    )


def filter_trailing_days(df: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return rows from the `days` days before `as_of`, plus those at exactly 00:00 on `as_of`."""
    end = start_of_day(as_of)
    return filter_time_range(df, end - timedelta(days=days), end + timedelta.resolution)


def get_distinct_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct dates in `df`. At most one row per day is collected."""
    return sorted(row[0] for row in df.select(_row_date(df)).distinct().collect())


def list_files_by_date(df: DataFrame) -> dict[date, list[str]]:
    """Return the sorted files in each date partition, or an empty dict if not date-partitioned."""
    files_by_date = defaultdict(list)
    for file in sorted(df.inputFiles()) if PARTITION_DATE in df.columns else []:
        if match := re.fullmatch(rf".*/{PARTITION_DATE}=([\d-]+)/(.*)", file):
            files_by_date[date.fromisoformat(match[1])].append(match[2])
    return dict(files_by_date)


def get_latest_date(df: DataFrame) -> date:
    """Return the latest date in `df`, computed eagerly so that filters on it can prune partitions.

    An empty `df` returns `EPOCH`, which also matches no rows. For a date-partitioned table, only
    the latest partition is read, provided it contains any rows of `df`.
    """
    latest_partition = max(list_files_by_date(df), default=None)
    if (
        latest_partition
        and not df.filter(F.col(PARTITION_DATE) == latest_partition).isEmpty()
    ):
        return latest_partition
    return df.select(F.max(_row_date(df))).first()[0] or EPOCH


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Return the rows for the latest date."""
    latest_date = get_latest_date(df)
    return filter_between_dates(df, latest_date, latest_date)
