"""Vectorized tokenization of text batches, with shingle and subword hashing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from deckwise.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    utf8_bytes,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of dictionary-encoded texts.

    Text ``t`` consists of the tokens ``vocabulary[ids[offsets[t]:offsets[t + 1]]]``. Anything that
    depends only on the token string is computed once per batch, on the vocabulary.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace, preserving case."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        return cls.split(pc.ascii_lower(texts))

    @classmethod
    def folded(cls, texts: pa.Array, alphabet: str = r"\pL\pM\pN") -> Self:
        """Lowercase and tokenize, treating every character outside ``alphabet`` as a separator."""
        raw_tokens = cls.split(texts)
        lowercase_vocabulary = pc.utf8_lower(raw_tokens.vocabulary)
        subtokens = cls.split(
            pc.replace_substring_regex(lowercase_vocabulary, f"[^{alphabet}]+", " ")
        )
        counts = subtokens.lengths[raw_tokens.ids]
        ids = subtokens.ids[concat_ranges(subtokens.offsets[raw_tokens.ids], counts)]
        return cls(
            subtokens.vocabulary, ids, lengths_to_offsets(counts)[raw_tokens.offsets]
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct token, stable across batches."""
        token_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of the token at each position."""
        return self.vocabulary_hashes[self.ids]

    def subwords(
        self, ngram_sizes: Sequence[int], num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of each distinct token and its character n-grams, with offsets.

        Tokens are first wrapped in angle brackets, so that prefixes and suffixes get distinct n-grams.
        """
        bracketed = pc.binary_join_element_wise("<", self.vocabulary, ">", "")
        joined = utf8_bytes(bracketed)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = pc.utf8_length(bracketed).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        counts = {size: np.maximum(lengths - size + 1, 0) for size in ngram_sizes}

        offsets = lengths_to_offsets(1 + sum(counts.values()))
        hashes = np.empty(offsets[-1], np.uint64)
        hashes[offsets[:-1]] = self.vocabulary_hashes
        write_offsets = offsets[:-1] + 1
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, max(ngram_sizes) + 1):
            ngram_hashes = splitmix64(ngram_hashes[:-1] + code_points[size - 1 :])
            if size in counts:
                hashes[concat_ranges(write_offsets, counts[size])] = ngram_hashes[
                    concat_ranges(starts, counts[size])
                ]
                write_offsets = write_offsets + counts[size]
        return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32), offsets


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values, indexed by start position."""
    window_hashes = hashes
    for shift in range(1, window_size):
        window_hashes = splitmix64(window_hashes[:-1]) + hashes[shift:]
    return window_hashes


def hash_shingles(
    tokens: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's token shingles, duplicates included, with offsets.

    A text with fewer than ``shingle_size`` tokens forms a single shingle; one without tokens has none.
    """
    hashes = tokens.hashes()
    lengths = tokens.lengths
    starts = tokens.offsets[:-1]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    offsets = lengths_to_offsets(counts)
    padded = np.append(hashes, np.zeros(shingle_size - 1, np.uint64))
    shingle_hashes = rolling_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
    for width in range(1, shingle_size):
        short_indices = np.flatnonzero(lengths == width)
        short_text_hashes = hashes[
            concat_ranges(starts[short_indices], lengths[short_indices])
        ]
        shingle_hashes[offsets[short_indices]] = rolling_hashes(
            short_text_hashes, width
        )[::width]
    return splitmix64(shingle_hashes), offsets
