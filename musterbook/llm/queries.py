"""Queries that run each corpus operator on a full table with production settings.

The corpus directory holds `documents`, `labels`, `pages` and `embeddings` as `<name>.parquet`.
A quarter of the documents is held out from training so that classifiers can be evaluated fairly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.extraction import extract_main_text
from musterbook.llm.jaccard import group_near_duplicates
from musterbook.llm.language import LanguageModel, train_language_model
from musterbook.llm.licenses import scan_licenses
from musterbook.llm.neighbours import build_index
from musterbook.llm.packing import tokenize_and_chunk, pack_chunks
from musterbook.llm.substrings import remove_repeated_passages
from musterbook.llm.tokens import round_trip, resolve_tokenizer_path
from musterbook.llm.top_k import find_top_inner_products
from musterbook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from musterbook.session import configure_session

END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return configure_session(spark).read.parquet(f"{table_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_toxicity_model(spark: SparkSession, table_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in the training split."""
    labels = read_table(spark, table_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, table_dir, "documents"), labels)


def build_language_model(spark: SparkSession, table_dir: str) -> LanguageModel:
    """Train the language identification model on the training split."""
    return train_language_model(
        read_table(spark, table_dir, "documents").filter(~is_held_out())
    )


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents with byte-level BPE into chunks that fit a training sequence."""
    return tokenize_and_chunk(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    scored = build_toxicity_model(spark, table_dir).score(
        read_table(spark, table_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(read_table(spark, table_dir, "documents"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, table_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def jaccard_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, table_dir, "documents")
    return group_near_duplicates(docs, shingle_words=4, threshold=0.85)


def packing_plan(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's training sequence and offset, with a checksum of its token ids."""
    chunks = chunk_documents(read_table(spark, table_dir, "documents"), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def exact_top_k(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the 20 highest inner products for every twentieth embedding."""
    embeddings = read_table(spark, table_dir, "embeddings")
    return find_top_inner_products(
        embeddings.filter(F.col("vec_id") % 20 == 0), embeddings, k=20
    )


def substring_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deduplicate passages; return per-document word counts and a hash of the remaining words."""
    docs = read_table(spark, table_dir, "documents")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text"))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's word-level BPE token ids and their decoded text."""
    docs = read_table(spark, table_dir, "documents")
    return round_trip(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    predictions = build_language_model(spark, table_dir).identify(
        read_table(spark, table_dir, "documents")
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build an index and search it for the 10 nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, table_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )
