"""Test positional matching of licence names and diagonal alignment of edited notices."""

import random
import re

import pytest

from musterbook.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from musterbook.llm.licenses import WORD_PATTERN, find_license_spans, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import to_multiset, final_plan

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
MIT_NOTICE = re.findall(WORD_PATTERN, LICENSE_NOTICES[0].text.lower())


def base_summary(doc_id, text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    labels_by_start = {
        start: label
        for label, phrase, _ in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    bounds = min(labels_by_start, default=None), max(labels_by_start, default=None)
    return (
        doc_id,
        len(words),
        len(labels_by_start),
        *bounds,
        ",".join(sorted(set(labels_by_start.values()))),
    )


def test_base_phrases_match_brute_force(spark):
    parts = [
        "Under the",
        "MIT License",
        "mit",
        "Apache License,",
        "Version 2.0",
        "CC",
        "BY-NC",
    ]
    parts += [
        "cc by nc",
        "under\nTHE_mit/license",
        "lİcense",
        "version 20",
        "cc\xa0by nc",
        "é",
    ]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "cc by nc " * 50_000, "cc by"]))
    result_df = scan_licenses(documents(spark, rows))
    assert to_multiset(result_df, *BASE_COLUMNS) == to_multiset(
        base_summary(*row) for row in rows
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == (1 if row.labels else 0)


def test_edited_notice_merges_diagonals_into_one_span(spark):
    edited_words = [
        *MIT_NOTICE[:20],
        "some",
        "added",
        "words",
        *MIT_NOTICE[20:45],
        *MIT_NOTICE[47:],
    ]
    text = f"{generate_text(0, 10)} {' '.join(edited_words)} {generate_text(1, 10)}"
    coverage = 1 - 2 / len(MIT_NOTICE)
    spans_df = find_license_spans(documents(spark, [(1, text)]))
    assert to_multiset(spans_df) == to_multiset(
        [(1, "mit", 10, 9 + len(edited_words), coverage)]
    )


def test_ignores_scattered_fragments_and_separates_adjacent_notices(spark):
    fragments = [
        " ".join(MIT_NOTICE[start : start + 10])
        for start in range(0, len(MIT_NOTICE), 10)
    ]
    rows = [
        (1, f" {generate_text(0, 30)} ".join(fragments)),
        (2, " ".join(MIT_NOTICE * 2)),
    ]
    spans_df = find_license_spans(documents(spark, rows))
    assert to_multiset(spans_df, "doc_id", "first_word") == to_multiset(
        [(2, 0), (2, len(MIT_NOTICE))]
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, "CC BY-NC"),
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "none"),
        (None, None),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "score", "n_words")
    )
    assert to_multiset(result_df, *BASE_COLUMNS) == to_multiset(
        base_summary(*row) for row in rows
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_spans(
            documents(spark, []), [LicenseTemplate("mit", "MIT License")]
        )


def test_runs_without_python_workers(spark, sample_dir):
    plan = final_plan(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
