"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library.

Unicode normalization is delegated to that library. Merging and decoding are implemented here on
whole batches, so each distinct word in a batch is merged only once.
"""

import json
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from musterbook.llm.arrays import (
    to_list_array,
    to_string_array,
    build_byte_mask,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from musterbook.llm.bpe import MergeRules
from musterbook.llm.words import WHITESPACE

# The regex that the byte-level pre-tokenizer uses to split text into words.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = count(0x100)
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]


_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_build_byte_alphabet())}


def _token_to_bytes(token: str) -> bytes:
    if not all(char in _CHAR_TO_BYTE for char in token):
        return token.encode()
    return bytes(_CHAR_TO_BYTE[char] for char in token)


class Vocabulary:
    """Batch encoder and decoder that matches `tokenizers` without truncation, padding or added ids."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        self._pattern = regex.compile(_get_pretokenizer_pattern(config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocab[char] for char in _CHAR_TO_BYTE], np.int32)
        self._last_byte_ids = np.array([vocab[char + suffix] for char in _CHAR_TO_BYTE])
        rules = (
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        )
        merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in rules], np.int64
        )
        self._merges = MergeRules(*merge_table.reshape(-1, 3).T)

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        alternation = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._special_pattern = regex.compile(f"({alternation})")
        special_lead_bytes = bytes(token.encode()[0] for token in self._special)
        self._opens_word = ~build_byte_mask(
            bytes(range(0x21)) + _UNICODE_SPACE_LEAD_BYTES + special_lead_bytes
        )

        has_decoder = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        to_bytes = _token_to_bytes if has_decoder else str.encode
        self._glue = b"" if has_decoder else b" "
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids (empty for null). Special tokens map to their own ids."""
        chunks, text_offsets = self._chunks(texts)
        encoded = chunks.dictionary_encode()
        ids, offsets = self._encode_chunks(encoded.dictionary)
        chunk_indices = encoded.indices.to_numpy()
        counts = np.diff(offsets)[chunk_indices]
        return to_list_array(
            ids[concat_ranges(offsets[chunk_indices], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text (empty for null). Null and unknown ids are skipped."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        tokens = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(to_list_array(tokens.drop_null(), offsets), self._glue)
        return pa.array(
            [value.decode(errors="replace") for value in joined.to_pylist()],
            pa.string(),
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before the last whitespace preceding a word, a boundary no token can span."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[candidates] = (
            WHITESPACE[data[candidates]] & self._opens_word[data[candidates + 1]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the segments between special tokens, then insert the special token ids."""
        segments, segment_counts = chunks.to_pylist(), np.ones(len(chunks), np.int64)
        special_ids = []
        if any(
            pc.any(pc.match_substring(chunks, token)).as_py() for token in self._special
        ):
            parts = [self._special_pattern.split(chunk) for chunk in segments]
            segments = [segment for split in parts for segment in split[::2]]
            special_ids = [
                self._special[token] for split in parts for token in split[1::2]
            ]
            segment_counts += [len(split) // 2 for split in parts]
        ids, offsets = self._encode_plain(segments)
        chunk_offsets = lengths_to_offsets(segment_counts)
        ids = np.insert(
            ids,
            offsets[concat_ranges(chunk_offsets[:-1] + 1, segment_counts - 1)],
            special_ids,
        )
        return ids, offsets[chunk_offsets] + lengths_to_offsets(segment_counts - 1)

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._normalizer is not None:
            texts = map(self._normalizer.normalize_str, texts)
        words, text_offsets = [], [0]
        for text in texts:
            words += self._words(text)
            text_offsets.append(len(words))
        data, offsets = get_bytes_and_offsets(pa.array(words, pa.string()))
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        ids, offsets = self._merges.apply(symbols, offsets)
        return ids, offsets[text_offsets]

    def _words(self, text: str) -> list[str]:
        if text.strip("\t\n\r").isprintable():
            return self._pattern.findall(text)
        # Fall back to `tokenizers`: regex engines disagree on control and recently added characters.
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _get_pretokenizer_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex. Raise ValueError for unsupported options that affect ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = chain(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        (
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        (
            token["normalized"] and config["normalizer"]
            for token in config["added_tokens"]
        ),
        (regex.search(r"\s", token["content"]) for token in config["added_tokens"]),
        [byte_level.get("add_prefix_space")],
    )
    component_types = (
        model["type"],
        byte_level.get("type"),
        (config["decoder"] or byte_level).get("type"),
    )
    if component_types == ("BPE", "ByteLevel", "ByteLevel") and not any(
        unsupported_options
    ):
        match splits, byte_level.get("use_regex", True):
            case [], True:
                return BYTE_LEVEL_PATTERN
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True}
            ], False:
                return pattern
    raise ValueError("Only plain byte-level BPE with one word pattern is supported.")
