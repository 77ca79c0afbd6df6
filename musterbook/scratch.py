"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and
provides the size statistics that Spark uses to decide whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from musterbook.session import is_local
from musterbook.sources.files import TemporaryFolder

# Zstandard compresses long IDs and names much better than Snappy, Spark's default.
COMPRESSION = "zstd"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="musterbook-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they don't accumulate in long-running jobs."""
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark))) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in shared storage, valid for the current scope or until Spark exits."""
    folder = _scope.get() or _application_folder(spark, get_checkpoint_dir(spark))
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a scratch table and return a DataFrame that reads it."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *aliased_metrics)), observation.get


def materialize_with_scalar_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, float]:
    """Materialize `df` and compute one numeric aggregate in the same pass (0 if empty)."""
    materialized_df, metrics = materialize_with_metrics(df, metric=metric)
    return materialized_df, metrics["metric"] or 0


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows in the same pass."""
    materialized_df, row_count = materialize_with_scalar_metric(df, F.count("*"))
    return materialized_df, int(row_count)
