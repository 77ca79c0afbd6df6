"""Readers for raw poll records: JSON Lines files at any depth under a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from musterbook.functions.times import parse_poll_stamp
from musterbook.sources.schemas import SERVER_POLLS_SCHEMA, STRING
from musterbook.sources.watching import reject_glob_file_names, file_stream_reader

# Holds the raw text of a line that does not match the schema, so that it can be repaired.
CORRUPT_RECORD_COLUMN = "unparsed_line"

LANDED_RECORD_SCHEMA = StructType(
    [*SERVER_POLLS_SCHEMA, StructField(CORRUPT_RECORD_COLUMN, STRING)]
)

_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def read_polls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all poll records in `landing_dir`, from every feed."""
    return (
        spark.read.schema(LANDED_RECORD_SCHEMA)
        .options(**_READ_OPTIONS)
        .json(landing_dir)
    )


def read_poll_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream poll records as they arrive in `landing_dir`."""
    reader = (
        file_stream_reader(spark).schema(LANDED_RECORD_SCHEMA).options(**_READ_OPTIONS)
    )
    return reject_glob_file_names(reader.json(landing_dir))


def parse_poll_timestamps(polls_df: DataFrame) -> DataFrame:
    """Parse `datetime` as a timestamp and drop records where it is missing or invalid."""
    parsed_df = polls_df.withColumn("datetime", parse_poll_stamp(F.col("datetime")))
    return parsed_df.filter(F.isnotnull("datetime"))
