"""Parquet-backed output tables. Every write is safe to retry after a failure.

Each table supports a single writer, except that loads with different ids may append concurrently.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from musterbook.functions.times import day_of
from musterbook.operators.joins import join_dimension
from musterbook.operators.periods import filter_between_dates
from musterbook.operators.ranking import top_n_per_group
from musterbook.scratch import COMPRESSION, materialize
from musterbook.sizing import get_table_size_bytes
from musterbook.sources import files
from musterbook.sources.schemas import (
    DATE,
    LOAD_ID,
    PARTITION_DATE,
    STRING,
    make_schema,
)

RETAINED_VERSIONS = 3
CHANGES_PER_VERSION = 16
LARGE_CHANGE = 0.5
MIN_FILE_ROWS = 5_000
# Sorting by these columns clusters repeated ids within a date's files, so they compress well.
FILE_SORT_COLUMNS = ("server_id", "voice_id", "user_id", "datetime")


def new_load_id() -> str:
    """Generate a unique load id, so that the load appends without overwriting an earlier one."""
    return f"load-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class _DatePartitionedTable:
    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = PARTITION_DATE

    def dates(self) -> list[date]:
        """Return the sorted partition dates, using only the directory names."""
        prefix = f"{self.date_column}="
        names = [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name[0] not in "._"
        ]
        # Spark silently ignores unpartitioned files once a date partition exists next to them.
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} is not partitioned by {self.date_column}; import it."
            )
        return sorted(date.fromisoformat(name.removeprefix(prefix)) for name in names)

    def _date_path(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _scan(self, schema: StructType, days: Collection[date] | None) -> DataFrame:
        paths = [
            self._date_path(day) for day in self.dates() if days is None or day in days
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _swap_in(
        self, df: DataFrame, *subpartition_columns: str, rebalance: bool = True
    ) -> tuple[int, set[date]]:
        """Overwrite only the partitions in `df`, and return the row count and dates written."""
        observation = Observation()
        days = F.collect_set(F.col(self.date_column).cast("string"))
        partition_columns = [self.date_column, *subpartition_columns]
        (
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            (df.hint("rebalance", self.date_column) if rebalance else df)
            .observe(observation, F.count("*").alias("rows"), days.alias("days"))
            .sortWithinPartitions(
                *partition_columns,
                *(key for key in FILE_SORT_COLUMNS if key in df.columns),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, partitionBy=partition_columns, compression=COMPRESSION)
        )
        return observation.get["rows"], set(
            map(date.fromisoformat, observation.get["days"])
        )

    def _empty(self, partition_path: str) -> None:
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.date_column)
        empty_df.write.mode("overwrite").parquet(partition_path)


class HistoryTable(_DatePartitionedTable):
    """An incrementally loaded table, partitioned by the date of `datetime` and by load id.

    Appends are idempotent: reusing a load id overwrites that load's rows, so replaying an
    interrupted load does not create duplicates.
    """

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for `days` (all dates by default), including both partition columns."""
        partition_schema = make_schema(**{self.date_column: DATE, LOAD_ID: STRING})
        return self._scan(StructType([*self.schema, *partition_schema]), days)

    def read_week(self, first_day: date) -> DataFrame:
        """Read seven days starting at `first_day`, without listing files in other partitions."""
        return self.read([first_day + timedelta(days=offset) for offset in range(7)])

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by one load, without listing the files of other loads."""
        paths = [self._load_path(day, load_id) for day in self._dates_of_load(load_id)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame, load_id: str, rebalance: bool = True) -> int:
        """Append `df` by column name, without deduplicating, and return the row count."""
        previous_dates = self._begin(load_id)
        row_count, written_dates = self._write_load(df, load_id, rebalance)
        for day in previous_dates - written_dates:
            self._empty(self._load_path(day, load_id))
        return row_count

    def copy_in(self, source_df: DataFrame, load_id: str) -> int:
        """Append a stored table, rebalancing only if its tasks would write small files."""
        file_keys_df = source_df.select(
            F.spark_partition_id().alias("task"), day_of().alias("day")
        )
        avg_rows_per_file = (
            file_keys_df.groupBy("task", "day").count().agg(F.avg("count")).first()[0]
        )
        return self.append(source_df, load_id, (avg_rows_per_file or 0) < MIN_FILE_ROWS)

    def append_unseen(self, df: DataFrame, existing_df: DataFrame, load_id: str) -> int:
        """Deduplicate `df` and append the rows that no other load has written.

        `existing_df` is the subset of this table to check for duplicates.
        """
        columns = self.schema.names
        other_loads_df = existing_df.filter(F.col(LOAD_ID) != load_id)
        flagged_df = (
            df.select(*columns, F.lit(True).alias("is_new"))
            .union(other_loads_df.select(*columns, F.lit(False)))
            .groupBy(*columns)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        return self.append(flagged_df.filter("is_new"), load_id)

    def replace_date(self, day: date, df: DataFrame, load_id: str) -> None:
        """Replace all loads for `day` with that date's rows from `df`. Other dates are unchanged.

        New rows are written before old ones are removed, so a failure in between loses no data.
        """
        self._begin(load_id)
        row_count, _ = self._write_load(filter_between_dates(df, day, day), load_id)
        for name in files.list_child_names(self.spark, self._date_path(day)):
            column, _, stored_id = name.partition("=")
            if column == LOAD_ID and (stored_id != load_id or row_count == 0):
                self._empty(self._load_path(day, stored_id))

    def _write_load(
        self, df: DataFrame, load_id: str, rebalance: bool = True
    ) -> tuple[int, set[date]]:
        partition_columns = {self.date_column: day_of(), LOAD_ID: F.lit(load_id)}
        df = df.select(*self.schema.names).withColumns(partition_columns)
        return self._swap_in(df, LOAD_ID, rebalance=rebalance)

    def _load_path(self, day: date, load_id: str) -> str:
        return f"{self._date_path(day)}/{LOAD_ID}={load_id}"

    def _begin(self, load_id: str) -> set[date]:
        """Mark a load as started, and return the dates written by any previous attempt."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
            raise ValueError(
                f"A load id may hold only letters, digits, _ and -: {load_id!r}"
            )
        marker_path = f"{self.path}/_loads/{load_id}"
        if files.exists(self.spark, marker_path):
            return self._dates_of_load(load_id)
        self.dates()  # Validate the partition layout before writing anything.
        files.make_marker(self.spark, marker_path)
        return set()

    def _dates_of_load(self, load_id: str) -> set[date]:
        paths = {day: self._load_path(day, load_id) for day in self.dates()}
        return {day for day, path in paths.items() if files.exists(self.spark, path)}


class SummaryTable(_DatePartitionedTable):
    """A derived table, partitioned by date and recomputed one whole partition at a time.

    The partition column is `date_column`. Omit it from `schema` to exclude it from reads.
    """

    def _stored_schema(self) -> StructType:
        data_fields = [field for field in self.schema if field.name != self.date_column]
        return StructType([*data_fields, StructField(self.date_column, DATE)])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for `days` (all dates by default)."""
        return self._scan(self._stored_schema(), days).select(*self.schema.names)

    def replace_dates(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the date partitions in `df`, and truncate any of `days` missing from it."""
        stale_dates = set(self.dates()).intersection(days)
        _, written_dates = self._swap_in(df.select(*self._stored_schema().names))
        for day in stale_dates - written_dates:
            self._empty(self._date_path(day))

    def revise(self, df: DataFrame, keys_df: DataFrame, days: Collection[date]) -> None:
        """Replace rows matching `keys_df` on `days` with `df`, rewriting only changed partitions.

        `keys_df` has a subset of the table's columns. `df` and the table must have no duplicate rows.
        """
        schema = self._stored_schema()
        day = F.col(self.date_column)
        df = df.select(*schema.names).filter(day.isin(*days))
        existing_dates = set(self.dates()).intersection(days)
        if not existing_dates:
            self.replace_dates(df)
            return
        df = materialize(df)
        existing_df = self._scan(schema, days)
        is_existing_date = day.isin(*existing_dates)
        combined_df = df.filter(is_existing_date).union(
            join_dimension(existing_df, keys_df, keys_df.columns, "left_semi")
        )
        diff_df = (
            combined_df.groupBy(*schema.names)
            .count()
            .filter(F.col("count") == 1)
            .select(day)
        )
        diff_df = diff_df.union(df.filter(~is_existing_date).select(day))
        if changed_dates := [row[0] for row in diff_df.distinct().collect()]:
            unmatched_df = join_dimension(
                existing_df, keys_df, keys_df.columns, "left_anti"
            )
            self.replace_dates(
                df.union(unmatched_df).filter(day.isin(changed_dates)), changed_dates
            )


@dataclass(frozen=True)
class VersionedFolder:
    """An output directory that is replaced atomically, so readers never see a partial write.

    Versions rotate through a fixed number of slots. A version is committed once its marker file
    exists, so a failed write leaves the current version intact.
    """

    spark: SparkSession
    path: str

    def _version(self) -> int:
        return max(
            map(int, files.list_child_names(self.spark, f"{self.path}/versions")),
            default=0,
        )

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % RETAINED_VERSIONS}"

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        version = self._version()
        if version == 0:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self._slot(version)

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a directory to overwrite, and commit it if the `with` block succeeds."""
        version = self._version() + 1
        yield self._slot(version)
        files.make_marker(self.spark, f"{self.path}/versions/{version}")


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A table whose next version can be computed from its current one, as in a merge."""

    schema: StructType

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame before the first write."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.current())

    def write(self, df: DataFrame) -> None:
        """Write and commit `df` as a new version."""
        with self.next_version() as version_dir:
            writer = df.select(*self.schema.names).write.mode("overwrite")
            writer.parquet(version_dir, compression=COMPRESSION)


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per `key`, optimized for small upserts.

    Upserts are stored as deltas on the current version and periodically compacted into a new one.
    """

    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first write."""
        base_df = super().read()
        change_count = self._change_count()
        if not change_count:
            return base_df
        paths = [
            self._change_path(change_id) for change_id in range(1, change_count + 1)
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self._changes())
        changes_df = reader.parquet(*paths)
        order_by = [F.desc("change")]
        if get_table_size_bytes(changes_df) >= LARGE_CHANGE * get_table_size_bytes(
            base_df
        ):
            # Needs one shuffle, which a later join on the key reuses. Small deltas may need none.
            combined_df = base_df.withColumn("change", F.lit(0)).unionByName(changes_df)
            return top_n_per_group(combined_df, self.key, order_by, 1).select(
                *self.schema.names
            )
        latest_df = top_n_per_group(changes_df, self.key, order_by, 1)
        unchanged_df = join_dimension(
            base_df, latest_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.union(latest_df.select(*self.schema.names))

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key."""
        change_id = self._change_count() + 1
        df = df.select(*self.schema.names)
        if not self.exists():
            self.write(df)
            return
        df.write.mode("overwrite").parquet(
            self._change_path(change_id), compression=COMPRESSION
        )
        files.make_marker(self.spark, f"{self._changes()}/complete/{change_id}")
        if change_id >= CHANGES_PER_VERSION:
            self.write(self.read())

    def _changes(self) -> str:
        return f"{self.current()}/_changes"

    def _change_path(self, change_id: int) -> str:
        return f"{self._changes()}/change={change_id}"

    def _change_count(self) -> int:
        if not self.exists():
            return 0
        return len(files.list_child_names(self.spark, f"{self._changes()}/complete"))
