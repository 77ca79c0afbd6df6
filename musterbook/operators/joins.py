"""Joins for potentially skewed keys.

Nothing here forces a broadcast. Every table grows with the community, so Spark broadcasts a
side only when its size is below `spark.sql.autoBroadcastJoinThreshold`, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.scratch import materialize_counted

TILE_ROWS = 1000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension with few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle. A dimension just aggregated by the join key needs none, so a plain join would leave
    the hot key in one task. Null-safe equality forces both sides to be repartitioned, which keeps
    the split possible. It also means that null keys match each other.

    Skew is measured in compressed bytes, and duplicate rows compress to almost nothing, so callers
    deduplicate `facts` first wherever the result allows.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` across all shuffle partitions, before a step that multiplies rows.

    Spark sizes tasks by their input, so it would otherwise give such a step far too few.
    """
    return df.repartition(get_shuffle_partition_count(df), *keys)


def spread_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with high fan-out, where each key's matches fit in a single tile."""
    return repartition_by_keys(left, *on).join(
        repartition_by_keys(right, *on), list(on)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Many-to-many inner join that salts hot keys on both sides.

    Such keys have a small input and a large output, so AQE does not detect them as skewed. Their
    matches are split into tiles of about `tile_rows` by `tile_rows`, which are distributed across
    all partitions. Keys that fit in one tile are not replicated.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    grid_sizes, hot_key_count = materialize_counted(
        tagged_keys.groupBy(*on)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_rows).alias("_rows"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_columns"),
        )
        .filter(F.col("_rows") * F.col("_columns") > 1)
    )
    if not hot_key_count:
        return spread_join(left, right, on)
    tile_keys = [*on, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(f"{axis}s", F.lit(1)) for axis in (salt_axis, replica_axis)
        )
        tiled = join_dimension(df, grid_sizes, on, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_salts).alias(salt_axis),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_axis),
        )
        return repartition_by_keys(tiled, *tile_keys)

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return joined.drop("_row", "_column")
