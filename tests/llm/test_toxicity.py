"""Toxicity model tests for built-in and learned insults. All abusive text is synthetic test data."""

import random

import pyarrow as pa
import pytest

from musterbook.llm.toxicity import train_toxicity_model
from musterbook.llm.toxicity_features import extract_dense_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
    table,
)
from tests.support import to_multiset, values

INSULTS = {"north": ["idiot", "moron"], "south": ["grubbo", "grubbina", "grubbetto"]}


def example(number):
    """Generate a (text, label) pair seeded by `number`. Every fifth example is toxic."""
    rng = random.Random(number)
    language = list(INSULTS)[number % 2]
    words = prose(number, rng.randint(20, 120), language)
    is_toxic = number % 5 == 0
    for _ in range(3 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[language]))
    return " ".join(words), int(is_toxic)


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), toxic=pa.int32())


def extract_feature_lists(*texts, lexicon=None):
    features = extract_dense_features(pa.array(texts, pa.string()), lexicon or {})
    return {name: column.tolist() for name, column in features.items()}


@pytest.fixture(scope="module")
def model(spark):
    texts, label_values = zip(*map(example, range(600)))
    edge_case_rows = [(0, texts[0]), (None, "x"), (600, None), (601, "x")]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows])
    labels_df = labels(
        spark, [*enumerate(label_values), (0, 0), (None, 1), (600, 0), (601, None)]
    )
    return train_toxicity_model(
        with_conflicting_columns(docs_df, "toxic"),
        with_conflicting_columns(labels_df, "text"),
        trees=5,
    )


def test_features_detect_obfuscated_insults():
    features = extract_feature_lists(
        "You 1d10t, stuuupid MORON!!", "a calm word in 2015", None
    )
    assert features["insult_density"] == [3 / 4, 0, 0]
    assert (
        features["disguised_density"]
        == features["disguised_abuse_density"]
        == [2 / 4, 0, 0]
    )
    assert features["shouted_density"] == [1 / 4, 0, 0]
    assert features["exclamation_rate"] == [2 / 27, 0, 0]
    assert all(column[2] == 0 for column in features.values())


def test_targeted_abuse_only_matches_pronouns_in_same_document():
    features = extract_feature_lists(
        "you are an idiot", "you", "idiot a b c d e f g you", "idiot"
    )
    assert features["aimed_closeness"] == [1 / 3, 0, 1 / 8, 0]
    assert features["aimed_density"] == [1 / 4, 0, 0, 0]


def test_lexicon_hits_are_counted_by_confidence():
    features = extract_feature_lists(
        f"Grubbo meh grub{' x' * 200} meh", lexicon={"grubb*": 0.9, "meh": 0.4}
    )
    assert (
        features["sure_hits"],
        features["possible_hits"],
        features["possible_peak"],
    ) == ([1], [3], [2])


def test_classifies_unseen_texts(spark, model):
    cases = [
        *map(example, range(1000, 1200)),
        (f"{example(1)[0]} grubbone grubbaccio", 1),
    ]
    scored = model.score(
        documents(spark, [(label, text) for text, label in cases])
    ).collect()
    assert all(row.score > 0.7 if row.doc_id else row.score < 0.1 for row in scored)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, example(5)[0])] * 2]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    scored = model.score(docs_df).collect()
    assert len(scored) == len(rows) and conflicting_columns_preserved(scored)
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    assert to_multiset(model.drop_toxic(docs_df).collect()) == to_multiset(
        docs_df.filter("doc_id IS NOT NULL").collect()
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("marks, score", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_predicts_base_rate_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, enumerate(["idiot", "fine"]))
    model = train_toxicity_model(docs_df, labels(spark, enumerate(marks)))
    assert values(model.score(docs_df), "score") == [score] * 2


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(spark, enumerate(["a fine day", "you stupid idiot"]))
    model = train_toxicity_model(docs_df, labels(spark, enumerate([0, 1])), trees=2)
    assert values(model.drop_toxic(docs_df), "doc_id") == [0]
