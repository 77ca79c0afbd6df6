"""Aggregates that select one row per group and, like `min`, support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_struct(*columns: str, at: str = "datetime") -> Column:
    """Aggregate: return a struct of `columns` from the group's latest row, ordered by `at`.

    Ties are broken by `columns` in the order given, ascending with nulls last, so the result is
    deterministic regardless of row order or duplicates.
    """
    fields = [(-F.unix_micros(at)).alias("_age")]
    for name in columns:
        fields += [F.isnull(name).alias(f"_{name}_is_null"), F.col(name)]
    return F.min(F.struct(*fields))


def last_known(column: str, at: str = "datetime") -> Column:
    """Aggregate: return the latest non-null value of `column`, taking the maximum on ties."""
    return F.max(F.when(F.isnotnull(column), F.struct(at, column)))[column]
