"""Test language identification on synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm.char_ngrams import count_ngrams
from musterbook.llm.language import FtrlConfig, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    table,
    generate_text,
    with_invalid_utf8,
)
from tests.support import to_multiset, values

LANGUAGES = ("east", "north", "south")


def corpus(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def make_labelled_examples(doc_ids):
    return [
        (n, generate_text(n, 5 + n % 40, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "lost"), (1, "123", "lost"), (2, "ulfjord", None)]
    return train_language_model(
        with_conflicting_columns(
            corpus(spark, make_labelled_examples([*range(450), 0, 0]) + invalid_rows)
        )
    )


def test_counts_char_ngrams_of_normalized_text():
    (counts,) = count_ngrams(pa.array(["Ab, 12 ABÉ!", None, "?!"]))
    normalized = " ab abé "
    expected = Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )
    del expected[" "]
    assert sorted(counts.values) == sorted(expected.values())
    assert counts.offsets.tolist() == [0, *[len(expected)] * 3]


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    ftrl = FtrlConfig(l1=0.1)
    state = np.zeros((2, 2, 2))
    ftrl.learn(state, np.array([0, 1]), np.array([1.0, 0.01]), label=1)
    strong_weights, weak_weights = ftrl.weights(*state)
    assert strong_weights[1] > 0 > strong_weights[0] and not weak_weights.any()


def test_identifies_unseen_texts_with_high_confidence(spark, model):
    predictions = model.identify(
        corpus(spark, make_labelled_examples(range(1000, 1300)))
    ).collect()
    assert model.languages == LANGUAGES and model.temperature != 1
    assert all(row.lang_pred == row.lang for row in predictions)
    assert 0.9 < np.mean([row.score for row in predictions]) < 1


def test_scores_full_text_despite_invalid_utf8(spark, model):
    text = f"{generate_text(0, 3000, 'north')} {generate_text(0, 40_000, 'south')}"
    docs_df = with_invalid_utf8(documents(spark, [(1, text)]))
    assert values(model.identify(docs_df), "lang_pred") == ["south"]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, generate_text(0, 30))] * 2]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    predictions = model.identify(docs_df).collect()
    assert len(predictions) == len(rows) and conflicting_columns_preserved(predictions)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert (row.score > 0) == has_letter
    identified_df = model.drop_unidentified(docs_df, 0.9)
    assert to_multiset(identified_df.collect()) == to_multiset(
        docs_df.filter("doc_id IS NULL").collect()
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_downsampling_preserves_rare_language(spark):
    rows = make_labelled_examples([*range(0, 1500, 3), *range(1, 30, 3)])
    model = train_language_model(corpus(spark, rows), examples_per_language=20)
    assert values(
        model.identify(corpus(spark, make_labelled_examples([3000, 3001]))), "lang_pred"
    ) == [
        "east",
        "north",
    ]


@pytest.mark.parametrize("known, expected", [([], ("und", 0.0)), ([1], ("north", 1.0))])
def test_model_with_at_most_one_language_keeps_texts_with_letters(
    spark, known, expected
):
    model = train_language_model(corpus(spark, make_labelled_examples(known)))
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert to_multiset(model.identify(docs_df), "lang_pred", "score") == to_multiset(
        [expected, ("und", 0.0)]
    )
    assert values(model.drop_unidentified(docs_df), "doc_id") == [1]
