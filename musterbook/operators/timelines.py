"""Window operators for per-key time series.

Callers must first aggregate to one row per key and timestamp. Each window partition then holds at
most one row per poll, regardless of how many users or duplicates the key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    is_boundary: Callable[[Column, Column], Column],
    time_col: str = "datetime",
) -> DataFrame:
    """Add a `run` ID that increments when `is_boundary(previous, current)` holds on `value_col`."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    starts_run = is_boundary(F.lag(value_col).over(window), F.col(value_col))
    return (
        df.withColumn("_starts_run", starts_run)
        .withColumn("run", F.count_if("_starts_run").over(window))
        .drop("_starts_run")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    since: str,
    time_col: str = "datetime",
) -> DataFrame:
    """Left-join each event to the latest state for its key where `since` <= `time_col`.

    The inputs are unioned and sorted by time. This avoids a range join, which would pair every
    event with every earlier state.
    """
    state_cols = [name for name in states.columns if name not in keys]
    combined = events.unionByName(
        states.select(
            *keys, F.col(since).alias(time_col), F.struct(*state_cols).alias("_state")
        ),
        allowMissingColumns=True,
    )
    is_event = F.isnull("_state")
    window = Window.partitionBy(*keys).orderBy(time_col, is_event)
    return (
        combined.withColumn(
            "_in_force", F.last("_state", ignorenulls=True).over(window)
        )
        .filter(is_event)
        .select(*events.columns, "_in_force.*")
    )


def count_rolling_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, width: int
) -> DataFrame:
    """Compute exact distinct counts in a sliding window over the integer column `step`.

    For each key, returns every `step` from its first to the last with a non-empty window.
    `present` counts the distinct values at that step, and `trailing` those in the `width` steps
    ending there. An observation counts until it expires or the value recurs, so it adds one
    increment and one decrement to a running sum instead of being copied into `width` windows.
    """
    step = F.col("step")
    next_seen_step = F.lead(step).over(
        Window.partitionBy(*keys, value_col).orderBy(step)
    )
    intervals = (
        df.select(*keys, value_col, step)
        .distinct()
        .select(
            *keys, F.array(step, F.least(next_seen_step, step + width)).alias("ends")
        )
    )
    deltas = (
        intervals.select(*keys, F.posexplode("ends").alias("is_exit", "step"))
        .groupBy(*keys, step)
        .agg(
            F.sum(1 - F.col("is_exit")).alias("entries"),
            F.sum("is_exit").alias("exits"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(step)
    running_counts = deltas.select(
        *keys,
        "entries",
        F.sum(F.col("entries") - F.col("exits")).over(window).alias("trailing"),
        F.sequence(step, F.lead(step).over(window) - 1).alias("steps"),
    )
    return running_counts.select(
        "*", F.posexplode("steps").alias("steps_unchanged", "step")
    ).select(
        *keys,
        step,
        F.when(F.col("steps_unchanged") == 0, F.col("entries"))
        .otherwise(0)
        .alias("present"),
        "trailing",
    )
