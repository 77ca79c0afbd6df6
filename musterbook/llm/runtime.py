"""Spark session setup and column helpers shared by the corpus operators."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.scratch import new_scratch_path, scratch_scope, get_checkpoint_dir
from musterbook.session import configure_session
from musterbook.sources.files import TemporaryFolder, create_file

# Bounds Python worker memory: intermediate arrays can take up to 30x the size of a batch's text.
BATCH_BYTES = 4 << 20
# Tasks process their partition in batches, so this bounds spill size and the cost of a retry.
TASK_BYTES = 256 << 20

_SAMPLING_BUCKETS = 1 << 40
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Ship this library to the executors' Python workers and limit the Arrow batch size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _ship_library(spark.sparkContext, get_checkpoint_dir(spark))
    return configure_session(spark)


def scale_shuffle_partitions(spark: SparkSession, total_bytes: int) -> None:
    """Ensure the session has at least one shuffle partition per `TASK_BYTES` of data."""
    num_partitions = get_partition_count(total_bytes, TASK_BYTES)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


@cache
def _ship_library(context: SparkContext, parent: str) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which `spark-submit --py-files` has shipped already.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    temp_dir = TemporaryFolder(spark, parent).path
    path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
    with closing(create_file(spark, path)) as stream:
        stream.write(buffer.getvalue())
    context.addPyFile(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Manage scratch storage for a job with several materialized steps.

    Yields a function that saves a result so that it outlives the context. Each step's shuffle
    files are deleted once its table is written, and all scratch tables are deleted on exit, so
    peak disk usage depends on the largest step rather than the sum of all steps.
    """
    results_dir = new_scratch_path(spark, "results")
    counter = itertools.count()

    def save_result(df: DataFrame) -> DataFrame:
        path = f"{results_dir}/{next(counter)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield save_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Python workers cannot decode them."""
    return F.make_valid_utf8(name).alias(name)


def with_struct_fields(
    df: DataFrame, struct_col: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({field: struct_col[field] for field in fields})


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash `keys` to a uniformly distributed bucket id in [0, `num_buckets`)."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def sample_by_hash(df: DataFrame, fraction: Column | float, *keys: str) -> DataFrame:
    """Sample about `fraction` of the rows by hashing `keys`, avoiding a single-task bottleneck."""
    return df.filter(
        hash_bucket(_SAMPLING_BUCKETS, *keys) < fraction * _SAMPLING_BUCKETS
    )


def get_partition_count(total: int, partition_size: int) -> int:
    """Return the number of partitions of `partition_size` needed for `total` (at least one)."""
    return max(1, -(-total // partition_size))
