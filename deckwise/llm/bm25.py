"""A BM25 inverted index with block-max WAND retrieval (Ding and Suel, 2011).

Scores are normalised by each entry's self-score (its score against its own text), so that a single
threshold works for both long and short entries.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from deckwise.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Standard BM25 parameters: term frequency saturation (K1) and length normalisation (B).
K1, B = 1.2, 0.75
POSTINGS_PER_BLOCK = 32


class _PostingCursor(NamedTuple):
    entry: int
    position: int
    term: int


class BlockMaxIndex:
    """Posting lists sorted by entry, with the maximum impact score per term and per block."""

    def __init__(
        self,
        hashes: np.ndarray,
        entries: np.ndarray,
        size: int,
        block: int = POSTINGS_PER_BLOCK,
    ):
        """Index ``size`` entries, given the term hash and entry ID of each term occurrence."""
        self.size = size
        self.terms, term_ids = np.unique(hashes, return_inverse=True)
        postings, term_freq = np.unique(term_ids * size + entries, return_counts=True)
        posting_terms, self.entries = np.divmod(postings, max(size, 1))
        doc_freq = np.bincount(posting_terms)
        self.offsets = lengths_to_offsets(doc_freq)

        idf = np.log1p((size - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = (
            np.bincount(entries)[self.entries] * size / max(len(entries), 1)
        )
        saturation = (
            term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))
        )
        scores = idf[posting_terms] * saturation
        self.impacts = scores / np.bincount(self.entries, scores)[self.entries]
        self.term_max = np.maximum.reduceat(self.impacts, self.offsets[:-1])

        block_counts = -(-doc_freq // block)
        self.block_offsets = lengths_to_offsets(block_counts)
        starts = self.offsets[
            parent_indices(self.block_offsets)
        ] + block * concat_ranges(0 * block_counts, block_counts)
        self.block_max = np.maximum.reduceat(self.impacts, starts)
        self.block_last = np.maximum.reduceat(self.entries, starts)

        self._sieve = np.zeros(1 << (16 * len(self.terms)).bit_length(), bool)
        self._sieve[self.terms & (len(self._sieve) - 1)] = True

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that are in the index, and their term IDs."""
        positions = np.flatnonzero(self._sieve[hashes & (len(self._sieve) - 1)])
        term_ids = np.minimum(
            np.searchsorted(self.terms, hashes[positions]), len(self.terms) - 1
        )
        is_indexed = self.terms[term_ids] == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def retrieve_all(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` per match, given each occurrence's query and term ID.

        The first step of WAND, pivot selection, is vectorised across all queries. It prunes nearly
        all of them, because the sum of their terms' maximum impacts is below the threshold.
        """
        num_terms = max(len(self.terms), 1)
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * num_terms + term_ids), num_terms
        )
        offsets = lengths_to_offsets(np.bincount(query_ids))
        for query in np.flatnonzero(
            np.bincount(query_ids, self.term_max[term_ids]) >= threshold
        ):
            query_terms = term_ids[offsets[query] : offsets[query + 1]]
            for entry, score in self.retrieve(query_terms, threshold):
                yield query, entry, score

    def retrieve(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield each ``(entry, score)`` that reaches ``threshold``. Terms must be distinct."""
        cursors = [self._seek(term, self.offsets[term], 0) for term in term_ids]
        while True:
            cursors = sorted(cursor for cursor in cursors if cursor.entry < self.size)
            upper_bounds = list(
                accumulate(self.term_max[cursor.term] for cursor in cursors)
            )
            pivot = bisect_left(upper_bounds, threshold)
            if pivot == len(cursors):
                return
            target = cursors[pivot].entry
            split_index = bisect_left(cursors, (target + 1,))
            leading, trailing = cursors[:split_index], cursors[split_index:]

            block_ends, block_maxima = zip(
                *(self._block(c.term, target) for c in leading), strict=True
            )
            if sum(block_maxima) < threshold:
                target = min(
                    min(block_ends) + 1, trailing[0].entry if trailing else self.size
                )
            elif leading[0].entry == target:
                score = sum(self.impacts[cursor.position] for cursor in leading)
                if score >= threshold:
                    yield int(target), float(score)
                target += 1
            cursors = [
                self._seek(c.term, c.position, target) for c in leading
            ] + trailing

    def _seek(self, term: int, position: int, target: int) -> _PostingCursor:
        end = self.offsets[term + 1]
        position = bisect_left(self.entries, target, position, end)
        return _PostingCursor(
            self.entries[position] if position < end else self.size, position, term
        )

    def _block(self, term: int, target: int) -> tuple[int, float]:
        """Return the last entry and max impact of the term's block that may contain ``target``."""
        end = self.block_offsets[term + 1]
        block = bisect_left(self.block_last, target, self.block_offsets[term], end)
        return (
            (self.block_last[block], self.block_max[block])
            if block < end
            else (self.size, 0.0)
        )
