"""Validation, deduplication and quantization of embeddings for vector search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inner products of vectors with squared norms below this limit cannot overflow a 64-bit integer.
_MAX_SQUARED_NORM = 9.2e18


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid `embedding` per `vec_id`. Other columns are ignored.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. If an id has
    multiple valid vectors, the lexicographically smallest is kept.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x of `embedding` to the integer floor(`scale` * x).

    Vectors whose squared norm after scaling would overflow a 64-bit integer are dropped.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return vectors.filter(squared_norm < _MAX_SQUARED_NORM).withColumn(
        "embedding", F.transform(scaled, lambda x: F.floor(x))
    )
