"""Test that the expected stage handles each injected case. The injected texts are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from musterbook.llm.queries import read_table
from musterbook.scratch import materialize
from tests.llm.support import (
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    table,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    """Return long, unrelated English texts from the sample that are labelled non-toxic."""
    docs_df = read_table(spark, sample_dir, "documents").filter(
        "lang = 'en' AND n_chars > 2000"
    )
    clean_labels_df = read_table(spark, sample_dir, "labels").filter(
        "toxic = 0 AND quality = 1"
    )
    unchanged_df = corpus_pipeline.cut_repeated_passages(
        spark, docs_df, sample_dir
    ).intersect(docs_df)
    return [
        row.text
        for row in unchanged_df.join(clean_labels_df, "doc_id")
        .orderBy("doc_id")
        .take(4)
    ]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, clean):
    first, second, third, fourth = clean
    words = second.split()
    toxic_text = " ".join(
        f"{word} idiot" if n % 40 == 0 else word for n, word in enumerate(words)
    )
    text_with_quote = f"{third}\n{' '.join(first.split()[100:160])}"
    rows = [
        (1, first),
        (2, None),
        (3, "12 34"),
        (4, toxic_text),
        (5, first),
        (6, f"{first} extra"),
    ]
    rows += [(7, text_with_quote), (None, fourth), (None, fourth)]
    rows_with_length = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    docs_df = table(
        spark, rows_with_length, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64()
    )
    docs_df = with_conflicting_columns(docs_df, "score", "n_words", "n_removed")

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, sample_dir))
        assert output_df.dtypes == docs_df.dtypes and conflicting_columns_preserved(
            output_df.collect()
        )
        ids_by_stage.append(sorted(row.doc_id or 0 for row in output_df.collect()))
        docs_df = output_df
    assert ids_by_stage == [
        [0, 0, 1, 4, 5, 6, 7],
        [0, 0, 1, 5, 6, 7],
        [0, 1, 7],
        [0, 1, 7],
    ]
    expected_texts = [first, f"{third}\n", fourth]
    assert to_multiset(docs_df, "text", "n_chars") == to_multiset(
        (text, len(text)) for text in expected_texts
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir)
    assert {row.doc_id for row in packed_df.collect()} == {1, 7, None}


def test_drops_only_documents_emptied_by_passage_removal(spark):
    passage = " ".join(map(str, range(30)))
    rows = [(1, passage), (2, passage), (3, None), (4, " ")]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), ""
    )
    assert to_multiset(deduped_df) == to_multiset([rows[0], *rows[2:]])


def test_empty_corpus_produces_no_sequences(spark, sample_dir, folder):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, folder).collect() == []
