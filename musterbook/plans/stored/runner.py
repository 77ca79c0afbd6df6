"""Run a stored Spark SQL query over the five stored tables."""

from collections.abc import Mapping
from datetime import date
from importlib.resources import as_file, files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.times import day_of, today
from musterbook.operators.periods import EPOCH
from musterbook.settings import configurable
from musterbook.sources.schemas import PARTITION_DATE, STORED_TABLE_SCHEMAS
from musterbook.sources.tables import Tables


def stored_query(
    tables: Tables,
    query_file: str | Path,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register each table as a temp view of the same name and run the query in `query_file`.

    `parameters` are bound to `:name` markers as typed values, never interpolated into the SQL.
    Every view has a `snapshot_date` column; filtering on it prunes partitions of history tables.
    """
    query = Path(query_file).read_text(encoding="utf-8-sig")
    for table_name in STORED_TABLE_SCHEMAS:
        df = tables.read(table_name)
        if PARTITION_DATE not in df.columns:
            df = df.withColumn(PARTITION_DATE, day_of())
        df.createOrReplaceTempView(table_name)
    return tables.spark.sql(query, args=dict(parameters or {}))


@configurable
def run_collected_volumes(
    spark: SparkSession,
    table_dir: str,
    first_date: date = EPOCH,
    last_date: date | None = None,
) -> DataFrame:
    """Count rows and runs per table and day using the bundled SQL query."""
    parameters = {"first_date": first_date, "last_date": last_date or today()}
    with as_file(
        files(__package__) / "queries" / "collected_volumes.sql"
    ) as query_file:
        return stored_query(Tables(spark, table_dir), query_file, parameters)
