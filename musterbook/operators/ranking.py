"""Top-N per group and distributed row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.joins import join_dimension
from musterbook.scratch import materialize


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    Spark applies a limit of up to 1,000 on both sides of the shuffle, so a hot group's task
    receives at most `n` rows from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    block: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in read order, restarting for each `partition_by` key.

    A block is a contiguous range of rows read by one task, such as a file split. Blocks are
    ordered by the `block` columns. Each task numbers its own rows; only per-block aggregates are
    shuffled to compute the block offsets.
    """
    keys = [*partition_by, *block]
    # Positions depend on the input partitioning, so both uses must read one materialized copy.
    indexed = materialize(df.withColumn("_position", F.monotonically_increasing_id()))
    block_stats = indexed.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.max("_position").alias("_last_position")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*partition_by).orderBy(*block)
    )
    offsets = block_stats.select(
        *keys, (running_count - F.col("_last_position")).alias("_offset")
    )
    return join_dimension(indexed, materialize(offsets), keys).select(
        *df.columns, (F.col("_position") + F.col("_offset")).alias(output_col)
    )


def add_global_rank(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number all rows from 1 in the given order, using a distributed sort."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    return add_row_numbers(sorted_df, output_col, block=["_range"]).drop("_range")
