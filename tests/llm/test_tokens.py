"""Test that encoding and decoding match the `tokenizers` library."""

import json
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm.tokens import (
    decode_ids,
    encode_texts,
    round_trip,
    resolve_tokenizer_path,
)
from musterbook.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
    with_invalid_utf8,
)
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　́ΣİßA7.'<",
    *[
        "  ",
        "'s",
        "'LL",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def both(path):
    return Vocabulary(path), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.none() | TEXTS, max_size=20))
def test_matches_reference_tokenizer(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_for_edge_cases_and_varied_word_lengths(both):
    letters = "".join(prose(0, 2000))
    words = [letters[:length] for length in range(300)]
    assert_tokenizers_match(both, [*EDGE_CASE_TEXTS, letters, *words, "=" * 257])


def test_matches_reference_across_unicode_range(both):
    code_points = [
        code for code in range(0, sys.maxunicode, 37) if not 0xD800 <= code < 0xE000
    ]
    assert_tokenizers_match(
        both, [f"a{chr(code)}1 {chr(code)}." for code in code_points]
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(both):
    vocabulary, reference = both
    ids = pa.array([[64, None, -1, 999_999, 127, 65], None], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode([64, 127, 65], False),
        "",
    ]


def test_rejects_options_that_change_token_ids(path, tmp_path):
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        Vocabulary(str(tmp_path / "changed.json"))


def test_byte_level_ids_decode_to_original_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    for result_df in (
        decode_ids(encode_texts(docs_df, path), path),
        round_trip(docs_df, path),
    ):
        assert to_multiset(result_df, "doc_id", "decoded") == to_multiset(
            (doc_id, text or "") for doc_id, text in rows
        )
        assert result_df.columns == docs_df.columns and conflicting_columns_preserved(
            result_df.collect()
        )


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = with_invalid_utf8(documents(spark, [(1, "a")]))
    result_df = round_trip(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"))
    assert to_multiset(result_df, "decoded") == to_multiset([("\ufffda",)])


def test_empty_table(spark, path):
    assert round_trip(documents(spark, []), path).collect() == []
