"""Structural text features that are comparable across space-delimited languages."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deckwise.llm.arrays import distinct, segment_mean, parent_indices
from deckwise.llm.words import TokenizedTexts, hash_shingles

# Each pattern defines one feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "plain": r"^\pL[\p{Ll}\p{Lo}\pM]*$",
    "short": r"^\pL{1,3}$",
    "long": r"\pL{10}",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "closing": r"\pL[.?!]$",
    "pausing": r"\pL[,;:]$",
    "numeric": r"\pN",
    "letterless": r"^\PL+$",
    "decorated": r"[^\pL\pM\pN]{2}",
}
FEATURE_NAMES = (
    *WORD_PATTERNS,
    "echoed",
    "word_length",
    "repeated_words",
    "repeated_phrases",
    "length",
)

_PHRASE_WORDS = 3


def compute_shape_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text, in ``FEATURE_NAMES`` order; zeros if it has no words."""
    words = TokenizedTexts.split(texts)
    pattern_matches = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_PATTERNS.values()
    ]
    word_features = np.column_stack(
        [*pattern_matches, pc.utf8_length(words.vocabulary)]
    ).astype(np.float64)
    means = segment_mean(word_features.take(words.ids, axis=0), words.offsets)

    text_indices = parent_indices(words.offsets)
    lengths = words.lengths
    is_consecutive_repeat = (np.diff(words.ids) == 0) & (np.diff(text_indices) == 0)
    return np.column_stack(
        (
            means[:, :-1],
            np.bincount(text_indices[1:], is_consecutive_repeat, len(lengths))
            / np.maximum(lengths, 1),
            np.log1p(means[:, -1]),
            _duplicate_fraction(words.ids, words.offsets),
            _duplicate_fraction(*hash_shingles(words, _PHRASE_WORDS)),
            np.log1p(lengths),
        )
    )


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    distinct_counts = [
        len(distinct(segment)) for segment in np.split(values, offsets[1:-1])
    ]
    return (lengths - distinct_counts) / np.maximum(lengths, 1)
