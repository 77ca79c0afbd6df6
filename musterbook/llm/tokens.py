"""Encode text to BPE token ids and decode token ids back to text.

Each row is processed independently and in full, with no shuffle: duplicate rows give duplicate
results and empty input gives empty output. Other columns pass through unless they share a name
with an output column. The vocabulary is broadcast; its size does not depend on the data.
"""

import os

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.arrays import to_struct_array
from musterbook.llm.runtime import prepare_workers, sanitize_utf8, with_struct_fields
from musterbook.llm.vocabulary import Vocabulary


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[Vocabulary]:
    """Load a vocabulary on the driver and broadcast it, so executors do not need the file."""
    return prepare_workers(spark).sparkContext.broadcast(Vocabulary(tokenizer_path))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize `text` into an `ids` column. Null or empty text yields no tokens."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.value.encode(texts)

    return docs.withColumn("ids", encode(sanitize_utf8("text")))


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column, including special tokens.

    A null array decodes to an empty string; null and unknown ids are skipped. If the vocabulary
    has no decoder, the raw tokens are joined with spaces.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(ids)

    return df.withColumn("decoded", decode("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one pass to show `text` as a model receives it."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encode(texts)
        return to_struct_array(ids=ids, decoded=vocabulary.value.decode(ids))

    return with_struct_fields(
        docs, encode_and_decode(sanitize_utf8("text")), ["ids", "decoded"]
    )
