"""Licence detection by diagonal voting, using only built-in DataFrame functions.

Each word trigram is hashed and joined to the template trigrams on that hash. A match votes for its
diagonal: the word offset in the document at which the template would start. An inserted or deleted
word shifts the rest of a notice to an adjacent diagonal, so nearby diagonals are merged into one
span. A span is reported if its matches, verified against the actual words, cover enough of the
template.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from musterbook.llm.runtime import document_key
from musterbook.operators.joins import join_dimension

NGRAM_SIZE = 3
MIN_COVERAGE = 0.7
MAX_DRIFT = 8
# Templates are broadcast; this limit caps their n-grams at 20 MB.
MAX_TEMPLATE_CHARACTERS = 400_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return template matches as `doc_id`, `label`, `first_word`, `last_word` and `coverage`.

    Text is tokenised into runs of digits, ASCII letters and non-ASCII characters, with A-Z
    lowercased. Word positions are zero-based. A non-exact template must reach `min_coverage`, and
    each edit may shift its alignment by up to `max_drift` words. Null texts produce no spans.
    Rows with the same id and text are deduplicated; the id may be null. Other columns are ignored.
    """
    return _match_template_spans(docs, templates, min_coverage, max_drift).select(
        "key.doc_id", "label", "first_word", "last_word", "coverage"
    )


def scan_licenses(
    docs: DataFrame,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
    extra_templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_coverage: float = MIN_COVERAGE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Aggregate `find_license_spans` matches into one row per input row, including duplicates.

    Output columns:
        `doc_id`, `n_words`: the document id and its word count.
        `n_base`, `base_labels`: the match count and matched labels for `base_templates`.
        `first_word`, `last_word`: the minimum and maximum start of a base match, or null if none.
        `labels`, `score`: the matched labels and highest coverage (0 if none) over all templates.

    Labels are deduplicated, sorted and comma-separated.
    """
    is_base = F.col("template") < len(base_templates)
    summary_df = (
        _match_template_spans(
            docs, [*base_templates, *extra_templates], min_coverage, max_drift
        )
        .groupBy("key")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            _join_distinct_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
            _join_distinct_labels(F.col("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    # Case does not affect the word count, so match uppercase letters instead of lowercasing.
    n_words = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[0-9A-Za-z\P{ASCII}]+")
    )
    word_counts_df = docs.select(
        document_key().alias("key"), "doc_id", n_words.cast("long").alias("n_words")
    )
    return (
        join_dimension(word_counts_df, summary_df, "key", "left")
        .drop("key")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def _match_template_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_coverage: float,
    max_drift: int,
) -> DataFrame:
    ngrams_df = _explode_ngrams(docs.select(document_key().alias("key"), "text"))
    matches_df = ngrams_df.join(
        F.broadcast(_build_template_ngrams(docs.sparkSession, templates)), "hash"
    )

    group_keys = ["key", "template", "label", "exact", "length"]
    verified_position = F.when(
        F.array(*_ngram_word_columns()) == F.col("spelling"), F.col("template_place")
    )
    diagonal = F.col("place") - F.col("template_place")
    # Drop the document's `words` array here, or every match would carry a full copy of it.
    matches_df = matches_df.select(
        *group_keys,
        "place",
        diagonal.alias("diagonal"),
        verified_position.alias("match"),
    )
    diagonals_df = matches_df.groupBy(*group_keys, "diagonal").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.collect_set("match").alias("places"),
    )

    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    is_span_start = F.col("exact") | gap.isNull() | (gap > max_drift)
    spans_df = (
        diagonals_df.withColumn("opens_span", is_span_start)
        .withColumn("span", F.count_if("opens_span").over(diagonal_window))
        .groupBy(*group_keys, "span")
        .agg(
            F.min("first").cast("long").alias("first_word"),
            (F.max("last") + NGRAM_SIZE - 1).cast("long").alias("last_word"),
            F.flatten(F.collect_set("places")).alias("places"),
        )
    )

    covered_positions = F.flatten(
        F.transform("places", lambda pos: F.sequence(pos, pos + NGRAM_SIZE - 1))
    )
    coverage = F.size(F.array_distinct(covered_positions)) / F.col("length")
    return spans_df.withColumn("coverage", coverage).filter(
        F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(min_coverage)
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Replace `text` with `words` and emit a row per n-gram with its offset (`place`) and `hash`."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    last_position = F.size("words") - NGRAM_SIZE
    positions = F.when(last_position >= 0, F.sequence(F.lit(0), last_position))
    return (
        df.withColumn(
            "words", F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
        )
        .drop("text")
        .withColumn("place", F.explode(positions))
        .withColumn("hash", F.xxhash64(*_ngram_word_columns()))
    )


def _ngram_word_columns() -> list[Column]:
    return [F.get("words", F.col("place") + offset) for offset in range(NGRAM_SIZE)]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    if any(
        len(re.findall(WORD_PATTERN, template.text.lower())) < NGRAM_SIZE
        for template in templates
    ):
        raise ValueError(f"A template needs at least {NGRAM_SIZE} words.")
    template_structs = [
        F.struct(*map(F.lit, (index, *fields)))
        for index, fields in enumerate(templates)
    ]
    templates_df = spark.range(0, 1, 1, 1).select(F.inline(F.array(*template_structs)))
    return _explode_ngrams(
        templates_df.toDF("template", *LicenseTemplate._fields)
    ).select(
        "hash",
        "template",
        "label",
        "exact",
        F.size("words").alias("length"),
        F.col("place").alias("template_place"),
        F.array(*_ngram_word_columns()).alias("spelling"),
    )


def _join_distinct_labels(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")
