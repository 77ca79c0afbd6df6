"""Helpers for building small test corpora. All texts, including insults, are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = {
    "north": "sk ul fj ord vik ha ld str om by".split(),
    "south": "la mi ra to ne sa po re li ca".split(),
    "east": "ка ро ми ту же ны ло да".split(),
}

# Null, empty, blank, short, non-alphabetic, non-BMP, control-character and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !!",
    "😀 𝒜 日本語 İ K ǅ é",
    "nul\x00inside\x1fa word\x85",
    "y" * 50_000,
    " ".join(f"w{number}" for number in range(30_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row block node size words hash place rank vote features label probability prediction"
    " rawPrediction carried piece shard page shared fold count template dimension a.b`c"
).split()


def prose(seed, length, language="north"):
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def generate_text(seed, length, language="north"):
    return " ".join(prose(seed, length, language))


def apply_random_edits(words, num_edits, seed):
    """Return `words` as text after random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_words = [f"edit{rng.randrange(30)}"]
        words[index : index + 1] = rng.choice(
            [new_words, [], [words[index], *new_words]]
        )
    return " ".join(words)


def table(spark, rows, **column_types):
    columns = list(zip(*rows)) or [[]] * len(column_types)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=pa.schema(column_types))
    )


def documents(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def embeddings(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def with_conflicting_columns(df, *extra_columns):
    """Add columns that could cause name collisions, each with its own name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def with_invalid_utf8(df, column="text"):
    """Deliberately prepend an invalid UTF-8 byte to a text column."""
    return df.withColumn(
        column, F.concat(F.lit(b"\xff"), F.encode(column, "UTF-8")).cast("string")
    )
