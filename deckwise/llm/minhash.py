"""Shingle sets and their MinHash signatures (Broder, 1997)."""

from math import comb

import numpy as np
import pyarrow as pa

from deckwise.llm.arrays import distinct, lengths_to_offsets, splitmix64
from deckwise.llm.words import TokenizedTexts, hash_shingles

MAX_COORDINATES = 256


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, with their offsets."""
    hashes, offsets = hash_shingles(TokenizedTexts.lowered(texts), shingle_size)
    shingle_sets = [
        distinct(text_hashes)
        for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_coordinates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's MinHash signature, with offsets. An empty set has an empty signature.

    Each entry stores the coordinate index in its low byte and the MinHash value in the remaining
    bytes. Two sets match on a coordinate with probability equal to their Jaccard similarity.
    """
    is_nonempty = np.diff(offsets) > 0
    hashes, starts = hashes.view(np.uint64), offsets[:-1][is_nonempty]
    indices = np.arange(num_coordinates, dtype=np.uint64)
    multipliers = splitmix64(indices + 1) | 1
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    entries = splitmix64(min_hashes) * MAX_COORDINATES + indices
    return entries.view(np.int64).ravel(), lengths_to_offsets(
        is_nonempty * num_coordinates
    )


def coordinate_index(entries: np.ndarray) -> np.ndarray:
    """Return the coordinate index of each signature entry."""
    return entries % MAX_COORDINATES


def match_threshold(num_coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest threshold on matching coordinates that keeps the false negative rate at
    or below ``miss_rate`` for a pair with the given similarity."""
    if not 1 <= num_coordinates <= MAX_COORDINATES:
        raise ValueError(
            f"a signature has 1 to {MAX_COORDINATES} coordinates, not {num_coordinates}"
        )
    cumulative_prob = 0.0
    for matches in range(num_coordinates + 1):
        outcome_prob = similarity**matches * (1 - similarity) ** (
            num_coordinates - matches
        )
        cumulative_prob += comb(num_coordinates, matches) * outcome_prob
        if cumulative_prob > miss_rate:
            break
    if matches == 0:
        raise ValueError(
            f"{num_coordinates} coordinates can't reach a miss rate of {miss_rate}"
        )
    return matches
