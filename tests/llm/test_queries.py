"""Test the corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from musterbook.llm import queries
from musterbook.llm.__main__ import main
from musterbook.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.support import assert_matches, to_multiset, read_sql_file


@pytest.fixture(scope="module")
def corpus(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection


def encode_with_reference(connection, tokenizer_name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    doc_ids, texts = zip(
        *connection.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    encodings = reference.encode_batch(texts, add_special_tokens=False)
    return reference, {
        doc_id: encoding.ids for doc_id, encoding in zip(doc_ids, encodings)
    }


@pytest.mark.parametrize(
    "name", ["license_scan", "jaccard_groups", "exact_top_k", "substring_dedup"]
)
def test_query_matches_reference_sql(spark, sample_dir, corpus, name):
    expected = corpus.sql(read_sql_file("musterbook.llm", name))
    assert_matches(
        getattr(queries, name)(spark, sample_dir).select(expected.columns), expected
    )


def test_cli_writes_query_result(spark, sample_dir, corpus, folder):
    main(["exact_top_k", "--corpus", sample_dir, "--output", f"{folder}/result"])
    expected = corpus.sql(read_sql_file("musterbook.llm", "exact_top_k"))
    assert_matches(spark.read.parquet(f"{folder}/result"), expected)


def test_held_out_toxicity(spark, sample_dir, corpus):
    labels = dict(corpus.sql("SELECT doc_id, toxic FROM labels").fetchall())
    predictions = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert confusion_matrix[1, 1] > 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_held_out_languages(spark, sample_dir, corpus):
    labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.98


def test_page_texts_match_article_content(spark, sample_dir, corpus):
    articles_sql = r"""
        SELECT page_id, regexp_split_to_array(
            regexp_extract(html, '(?s)<article>(.*)</article>', 1)
                .regexp_replace('(<[^>]*>|\s)+', ' ', 'g').trim()
                .replace('&quot;', '"').replace('&amp;', '&'), ' ')
        FROM pages"""
    result_rows = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text.split() for row in result_rows} == dict(
        corpus.sql(articles_sql).fetchall()
    )
    assert all(row.n_chars == len(row.text) for row in result_rows)


def test_token_digests(spark, sample_dir, corpus):
    reference, tokens_by_doc = encode_with_reference(corpus, "word_bpe_49k.json")

    def compute_digests(ids):
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return [hashlib.sha256(text.encode()).hexdigest() for text in texts]

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_packing_checksums(spark, sample_dir, corpus):
    expected = []
    for doc_id, ids in encode_with_reference(corpus, "byte_bpe_50k.json")[1].items():
        ids = np.array([*ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    plan_df = queries.packing_plan(spark, sample_dir)
    assert to_multiset(plan_df.drop("sequence_id", "offset")) == to_multiset(expected)


def test_nearest_neighbour_recall(spark, large_sample_dir):
    rows = duckdb.sql(
        f"SELECT vec_id, embedding FROM '{large_sample_dir}/embeddings.parquet'"
    )
    rows = rows.fetchall()
    expected = brute_force.nearest_neighbours(
        [row for row in rows if row[0] % 100 == 0], rows, 10
    )
    actual = to_multiset(
        queries.nearest_neighbours(spark, large_sample_dir),
        "query_id",
        "vec_id",
        "score",
    )
    hits = actual & to_multiset(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    assert actual.total() == len(expected) and hits.total() >= 0.9 * len(expected)
