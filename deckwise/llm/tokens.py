"""A serialisable tokenizer for a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken

from deckwise.llm.arrays import lengths_to_offsets, concat_ranges, utf8_bytes

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the byte-level BPE vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAYBE_WHITESPACE_BYTES = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_MAX_RUN_LENGTH = 10_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}}"
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer backed by a rank file's contents: one Base64 token and its id per line."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a local rank file, defaulting to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANK_FILE}"
            ).read_bytes()
        )

    @property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding, built once per process."""
        return _parse_rank_file(self.ranks)[0]

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, which is the first id after those in the rank file."""
        return self.encoding.n_vocab

    @property
    def dtype(self) -> np.dtype:
        """The little-endian unsigned integer type used to store token ids."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each full text, followed by ``end_of_text``.

        Tokens never cross the boundary before a word's leading space, so texts are split there and
        each distinct chunk is encoded only once per batch.
        """
        data, offsets = utf8_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        ids, starts, counts = self._encode_chunks(chunks.dictionary)

        chunk_indices = chunks.indices.to_numpy()
        ends = lengths_to_offsets(counts[chunk_indices])[
            np.searchsorted(boundaries, offsets[1:])
        ]
        ids_with_eot = np.insert(
            ids[concat_ranges(starts[chunk_indices], counts[chunk_indices])],
            ends,
            self.end_of_text,
        )
        return np.split(ids_with_eot, ends + np.arange(1, len(ends) + 1))[:-1]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping any ``end_of_text``."""
        return self.encoding.decode(ids[ids != self.end_of_text].tolist())

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids and each chunk's start and count, encoding ordinary words in one call."""
        encoding, token_lengths = _parse_rank_file(self.ranks)
        data, offsets = utf8_bytes(chunks)
        sizes = np.diff(offsets)
        is_batchable = (
            _word_start_mask(data)[offsets[:-1]]
            & (sizes > 1)
            & (sizes < _MAX_RUN_LENGTH)
        )
        inputs = [utf8_bytes(chunks.filter(is_batchable))[0].tobytes().decode()]
        inputs += [
            part
            for chunk in chunks.filter(~is_batchable).to_pylist()
            for part in _split_long_runs(chunk)
        ]
        ids = np.concatenate(
            [encoding.encode_to_numpy(text, disallowed_special=()) for text in inputs]
        )

        encode_order = np.argsort(~is_batchable, kind="stable")
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            lengths_to_offsets(sizes[encode_order]),
        )
        inverse_order = np.argsort(encode_order, kind="stable")
        return (
            ids.astype(self.dtype),
            token_offsets[inverse_order],
            np.diff(token_offsets)[inverse_order],
        )


@lru_cache(maxsize=2)
def _parse_rank_file(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the encoding and the byte length of each token, indexed by id."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
        np.int64
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that directly precedes a word. The mask has an extra entry for the end."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & ~_MAYBE_WHITESPACE_BYTES[data[1:]]
    return mask


def _split_long_runs(text: str) -> list[str]:
    """Split very long runs, which make BPE merging quadratic and overflow the split regex."""
    runs = _LONG_RUN_PATTERN.finditer(text)
    split_points = [
        offset for run in runs for offset in range(*run.span(), _MAX_RUN_LENGTH)[1:]
    ]
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]
