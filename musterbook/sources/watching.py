"""Shared reader configuration for streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from musterbook.session import configure_session

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_DELIVERY = 20_000

# The characters * ? [ ] { } and backslash, as they appear in a URI.
_GLOB_CHARACTER = r"\*|%3F|%5B|%5D|%7B|%7D|%5C"


def file_stream_reader(
    spark: SparkSession, limit_batch_size: bool = True
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time.

    `limit_batch_size` splits a backlog by modification time, which may not match event-time order.
    Disable it for watermarked streams, or the watermark could advance past rows that are not late.
    """
    reader = configure_session(spark).readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", FILES_PER_DELIVERY)
        if limit_batch_size
        else reader
    )


def reject_glob_file_names(stream_df: DataFrame) -> DataFrame:
    """Fail the stream if a file name contains glob characters. Rename it and restart to recover.

    Such a name makes Spark's file source reread the whole directory, which would duplicate rows.
    """
    file_name = F.col("_metadata.file_name")
    error_message = F.concat(
        F.lit("Rename this file, which looks like a glob pattern: "), file_name
    )
    return stream_df.filter(
        F.assert_true(~file_name.rlike(_GLOB_CHARACTER), error_message).isNull()
    )
