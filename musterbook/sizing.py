"""Partition sizing for history tables, whose repeated ids take 20x more space in memory than on disk.

Existing session settings are kept if they already produce smaller partitions.
"""

import re

from pyspark.sql import DataFrame, SparkSession

READ_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    # With the default open cost, a partition of that size would fit only four files, however small.
    "spark.sql.files.openCostInBytes": 1 << 20,
}
# Target size of a shuffle partition, in on-disk bytes or in rows.
TASK_BYTES = 8 << 20
TASK_ROWS = 1_000_000


def apply_read_limits(spark: SparkSession) -> SparkSession:
    """Cap the input size of file scan tasks."""
    for key, limit in READ_LIMITS.items():
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()
        ).groups()
        if int(number) << 10 * "bkmgtp".index(unit) > limit:
            spark.conf.set(key, limit)
    return spark


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the session's shuffle partition count to `min_partitions` if it is lower."""
    if min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", min_partitions)


def get_table_size_bytes(table_df: DataFrame) -> int:
    """Return the total size of a stored table's files in bytes."""
    return int(str(table_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def scale_partitions_to_table(table_df: DataFrame) -> DataFrame:
    """Scale the session's partition count with the table size to keep partition sizes bounded."""
    ensure_min_shuffle_partitions(
        apply_read_limits(table_df.sparkSession),
        get_table_size_bytes(table_df) // TASK_BYTES,
    )
    return table_df
