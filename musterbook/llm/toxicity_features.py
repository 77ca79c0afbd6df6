"""Dense text features for toxicity classification."""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.llm.arrays import (
    ArrowColumn,
    to_string_array,
    build_byte_mask,
    get_bytes_and_offsets,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
)
from musterbook.llm.words import Words

# Abusive English words by category. Terms in other languages are learned from labels.
SEED_LEXICONS = {
    "insult": (
        "clown creep disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk loser"
        " losers moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless"
    ).split(),
    "profanity": (
        "asshole bastard bitch bullshit crap cunt damn dickhead fuck fucked fucker fucking"
        " motherfucker piss prick shit slut twat wanker whore"
    ).split(),
    "threat": "choke destroy hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your you're yours yourself yourselves u ur du dich dir dein deine euch"
    " tu toi vous votre tú usted ustedes vosotros"
).split()
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

# Minimum strength of a learned term for each of the three nested lexicon tiers.
TIER_THRESHOLDS = {"sure": 0.75, "likely": 0.5, "possible": 0.3}
STEM_LENGTHS = (4, 5, 6, 7)
PROXIMITY_WINDOW_WORDS = 5
PASSAGE_WORDS = 100

_IN_WORD_SYMBOLS = "*@$!'"
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„–—…\xa0"
_SEPARATORS = build_byte_mask(
    bytes(
        byte
        for byte in range(128)
        if not (chr(byte).isalnum() or chr(byte) in _IN_WORD_SYMBOLS)
    )
)
_CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamation": "!?",
}


class TokenizedBatch:
    """The words of a batch, dictionary-encoded so each distinct spelling is processed once.

    Attributes:
        spelling: the dictionary index of each word's spelling.
        plain: the normalized (lowercased, deobfuscated) form of each spelling.
        is_shouted, is_disguised: whether each spelling is all caps or obfuscated, respectively.
    """

    def __init__(self, texts: ArrowColumn):
        self.words = Words(texts, _SEPARATORS)
        encoded = self.words.spellings().dictionary_encode()
        self.spelling = encoded.indices.to_numpy().astype(np.intp)
        trimmed = pc.utf8_rtrim(
            encoded.dictionary, _IN_WORD_SYMBOLS + _UNICODE_PUNCTUATION
        )
        trimmed = pc.utf8_ltrim(trimmed, "*@!'" + _UNICODE_PUNCTUATION)
        lower = pc.utf8_lower(trimmed)
        self.plain = pc.if_else(
            pc.ascii_is_decimal(lower), lower, _normalize_obfuscated_words(lower)
        )
        self.is_shouted = _to_numpy_mask(pc.utf8_is_upper(trimmed)) & (
            pc.utf8_length(trimmed).to_numpy() > 1
        )
        self.is_disguised = _to_numpy_mask(
            pc.or_(pc.not_equal(self.plain, lower), pc.match_substring(lower, "*"))
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield the normalized spellings, then their stems of each length, formatted as `stem*`."""
        yield self.plain
        word_lengths = pc.utf8_length(self.plain)
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.plain, 0, stem_length)
            stem_terms = pc.binary_join_element_wise(stems, "*", "")
            yield pc.if_else(
                pc.greater_equal(word_lengths, stem_length), stem_terms, None
            )

    def among(self, word_list: list[str]) -> np.ndarray:
        """Return a mask of the spellings whose normalized form is in `word_list`."""
        return _to_numpy_mask(pc.is_in(self.plain, pa.array(word_list)))

    def strengths(self, lexicon: Mapping[str, float]) -> np.ndarray:
        """Return the maximum `lexicon` strength over each spelling's terms, or 0 if none match."""
        lexicon_terms = pa.array(list(lexicon), pa.string())
        values = np.array([*lexicon.values(), 0.0])
        indices = [
            pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()
            for terms in self.terms()
        ]
        return values[indices].max(axis=0)


def extract_dense_features(
    texts: ArrowColumn, lexicon: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Return per-text values keyed by feature name. All features are 0 for a null or empty text."""
    batch = TokenizedBatch(texts)
    words = batch.words
    strengths = batch.strengths(lexicon)
    word_to_text = lengths_to_row_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)

    def find_positions(mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(mask[batch.spelling])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_text[positions], minlength=len(texts))

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, word_to_text[positions], values)
        return maxima

    masks = {
        category: batch.among(word_list)
        for category, word_list in SEED_LEXICONS.items()
    }
    is_seed = np.any(list(masks.values()), axis=0)
    features = {"words": words.counts}
    for tier, min_strength in TIER_THRESHOLDS.items():
        masks[tier] = is_seed | (strengths >= min_strength)
        hits = find_positions(masks[tier])
        passage_ends = np.minimum(
            hits + PASSAGE_WORDS, words.offsets[word_to_text[hits] + 1]
        )
        passage_hits = hits.searchsorted(passage_ends) - np.arange(len(hits))
        features[f"{tier}_hits"], features[f"{tier}_peak"] = count_per_text(
            hits
        ), max_per_text(hits, passage_hits)

    masks["second_person"] = batch.among(SECOND_PERSON_PRONOUNS)
    masks["shouted"], masks["disguised"] = batch.is_shouted, batch.is_disguised
    masks["disguised_abuse"] = batch.is_disguised & masks["likely"]
    for category, mask in masks.items():
        features[f"{category}_density"] = (
            count_per_text(find_positions(mask)) / word_counts
        )

    abuse_positions = find_positions(masks["likely"])
    distances = _nearest_target_distances(
        abuse_positions, find_positions(masks["second_person"]), word_to_text
    )
    features["aimed_density"] = (
        count_per_text(abuse_positions[distances <= PROXIMITY_WINDOW_WORDS])
        / word_counts
    )
    features["aimed_closeness"] = max_per_text(
        abuse_positions, 1 / np.maximum(distances, 1)
    )

    raw_bytes = words.data.tobytes()
    byte_counts = np.maximum(np.diff(words.bounds), 1)
    for category, characters in _CHARACTER_CLASSES.items():
        mask = np.frombuffer(
            raw_bytes.translate(build_byte_mask(characters.encode()).tobytes()), bool
        )
        features[f"{category}_rate"] = row_sums(mask, words.bounds) / byte_counts
    return features


def _nearest_target_distances(
    origins: np.ndarray, targets: np.ndarray, word_to_text: np.ndarray
) -> np.ndarray:
    """Return each origin's distance in words to the nearest target in its text, or inf if none."""
    distances = np.full(len(origins), np.inf)
    if len(targets):
        next_indices = targets.searchsorted(origins)
        for candidates in (
            targets.take(next_indices - offset, mode="clip") for offset in (0, 1)
        ):
            same_text = word_to_text[candidates] == word_to_text[origins]
            np.minimum(
                distances, abs(candidates - origins), out=distances, where=same_text
            )
    return distances


def _normalize_obfuscated_words(words: pa.Array) -> pa.Array:
    """Translate leetspeak and collapse runs of three or more identical letters to one."""
    data, offsets = get_bytes_and_offsets(words)
    data = np.frombuffer(data.tobytes().translate(LEETSPEAK_TABLE), np.uint8)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (
        (data[1:] == data[:-1]) & (data[1:] >= ord("a")) & (data[1:] <= ord("z"))
    )
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[:-1]
    return to_string_array(
        data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
