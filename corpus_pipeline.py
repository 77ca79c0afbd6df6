"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the corpus directory, whose documents and labels are used to train the two classifiers.
All stages except the last preserve their input columns, regardless of column names, and return
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.jaccard import drop_near_duplicates
from musterbook.llm.packing import pack_chunks
from musterbook.llm.queries import (
    chunk_documents,
    build_language_model,
    read_table,
    build_toxicity_model,
)
from musterbook.llm.substrings import remove_repeated_passages
from musterbook.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is unlikely to be in a known language.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return build_language_model(spark, sf_dir).drop_unidentified(docs)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability of 0.3 or higher.

    The score depends only on the text. Null text is treated as empty.
    """
    return build_toxicity_model(spark, sf_dir).drop_toxic(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near-duplicates.

    Documents are near-duplicates if they share at least 80% of their five-word shingles.
    Duplicate rows are kept once. Null and blank texts never match other documents.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, updating `n_chars` on changed rows.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    wrapped_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(wrapped_df)
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    has_words_left = F.col("n_removed") < F.col("n_words")
    return (
        deduped_df.filter(~is_modified | has_words_left)
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign its chunks of token ids to 2,048-token sequences.

    Null or empty text yields a single end-of-document token. Use `assemble_sequences` to
    concatenate the chunks.
    """
    return pack_chunks(chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
