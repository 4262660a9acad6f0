"""Compute corpus-wide n-gram counts and join them back to the texts that contain the n-grams.

The count tables are about as large as the corpus, so they are never broadcast, pruned or joined to
individual tokens. Instead, the corpus is split into blocks of a few megabytes. Each block sends its
distinct n-grams and local counts to hash buckets; each bucket sums the counts and returns the
totals to every block in request order. An n-gram is shuffled once per block regardless of its
frequency. Bigrams and longer n-grams are nearly all distinct, so they are processed in two passes,
which halves disk usage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from deckwise.llm.arrays import (
    compress_ints,
    from_list_array,
    decompress_ints,
    lengths_to_offsets,
    splitmix64,
    to_list_array,
)
from deckwise.llm.frames import map_cogroups, map_groups, map_text_batches, materialize
from deckwise.llm.words import TokenizedTexts
from deckwise.scale.skew import get_target_parallelism

BLOCK_BYTES = 4 << 20
TOKENS_PER_BUCKET = 1_000_000

# Sentinel hashes for the start-of-text context and the end-of-text token.
_START, _END = np.uint64(1), np.uint64(2)
_BLOCK_SCHEMA = """doc_ids array<long>, trains array<boolean>, lengths array<long>, vocabulary binary,
    ids binary"""
_REQUEST_SCHEMA = "bucket long, block long, grams array<long>, counts array<int>"
_RESPONSE_SCHEMA = "bucket long, block long, totals array<long>, first_seen long"
_PACKED_RESPONSE_SCHEMA = "bucket long, block long, totals binary, first_seen long"


@dataclass(frozen=True)
class TokenBlock:
    """Consecutive documents stored as token hashes, each terminated by an end token."""

    doc_ids: pa.Array
    trains: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def decode(cls, rows: pa.Table | pa.RecordBatch, row_index: int) -> Self:
        """Decode a block from one row of the block table."""
        vocabulary = decompress_ints(rows["vocabulary"][row_index].as_py(), np.uint64)
        return cls(
            rows["doc_ids"][row_index].values,
            rows["trains"][row_index].values.to_numpy(zero_copy_only=False),
            lengths_to_offsets(rows["lengths"][row_index].values.to_numpy()),
            vocabulary[decompress_ints(rows["ids"][row_index].as_py())],
        )

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once for each of its tokens."""
        return np.repeat(doc_values, np.diff(self.offsets))

    def previous(self, token_values: np.ndarray, fill_value) -> np.ndarray:
        """Lag values by one token, using ``fill_value`` for each document's first token."""
        shifted = np.roll(token_values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = splitmix64(self.previous(hashes, _START)) + self.tokens
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class TrainingTotals:
    """Document count, token count and vocabulary size of the training split."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks and the training counts of all their n-grams up to ``order``."""

    blocks: DataFrame
    replies: DataFrame
    order: int
    totals: TrainingTotals

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the counts of its distinct n-grams for each order."""
        orders = range(1, self.order + 1)

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            replies = replies.sort_by("bucket")
            packed_by_order = (
                replies["totals"].filter(replies["n"].to_numpy() == n) for n in orders
            )
            totals = [
                np.concatenate([decompress_ints(chunk) for chunk in packed.to_pylist()])
                for packed in packed_by_order
            ]
            return func(TokenBlock.decode(block, 0), totals)

        return map_cogroups(self.blocks, self.replies, ["block"], process_block, schema)


def count_ngrams(
    texts: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count n-grams in the ``(doc_id, trains, text)`` rows where ``trains`` is true."""
    encoded = map_text_batches(texts, _encode_block, _BLOCK_SCHEMA, block_bytes)
    blocks = materialize(encoded.withColumn("block", monotonically_increasing_id()))
    stats = (
        blocks.selectExpr("inline(arrays_zip(trains, lengths))")
        .selectExpr(
            "coalesce(sum(lengths), 0) AS tokens",
            "count_if(trains) AS train_documents",
            "coalesce(sum(lengths) FILTER (WHERE trains), 0) AS train_tokens",
        )
        .first()
    )
    num_buckets = max(
        4 * get_target_parallelism(texts.sparkSession),
        ceil(stats.tokens / TOKENS_PER_BUCKET),
    )

    response_dfs = []
    for n in range(1, order + 1):
        for bucket_range in pairwise(
            [0, num_buckets] if n == 1 else [0, num_buckets // 2, num_buckets]
        ):
            responses = map_groups(
                _build_count_requests(blocks, n, num_buckets, *bucket_range),
                ["bucket"],
                _aggregate_bucket,
                _RESPONSE_SCHEMA,
            )
            packed = map_groups(
                responses, ["block"], _pack_responses, _PACKED_RESPONSE_SCHEMA
            )
            response_dfs.append(materialize(packed.withColumn("n", lit(n))))
    replies = reduce(DataFrame.union, response_dfs)
    vocab_size = replies.filter("n = 1").agg(F.sum("first_seen")).first()[0] or 0
    totals = TrainingTotals(stats.train_documents, stats.train_tokens, vocab_size)
    return CountedCorpus(blocks, replies.drop("first_seen"), order, totals)


def _encode_block(rows: pa.RecordBatch) -> list:
    tokenized = TokenizedTexts.lowered(rows["text"])
    vocabulary = np.append(tokenized.vocabulary_hashes, _END)
    token_ids = np.insert(tokenized.ids, tokenized.offsets[1:], len(vocabulary) - 1)
    doc_columns = [rows["doc_id"], rows["trains"], tokenized.lengths + 1]
    list_columns = [to_list_array(values, [0, len(rows)]) for values in doc_columns]
    return [*list_columns, [compress_ints(vocabulary)], [compress_ints(token_ids)]]


def _build_count_requests(
    blocks: DataFrame, order: int, num_buckets: int, start: int, stop: int
) -> DataFrame:
    """Build each block's count requests for the buckets in ``[start, stop)``."""

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                block = TokenBlock.decode(batch, row_index)
                ngrams, ngram_indices = block.grams(order)
                counts = np.bincount(
                    ngram_indices[block.per_token(block.trains)], minlength=len(ngrams)
                )
                # Range-partition by hash so that responses stay aligned with the sorted n-grams.
                bucket_ids, sizes = np.unique(
                    (ngrams >> 32) * num_buckets >> 32, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids.astype(np.int64),
                        "block": np.full(len(bucket_ids), block_id),
                        "grams": to_list_array(
                            ngrams.view(np.int64), lengths_to_offsets(sizes)
                        ),
                        "counts": to_list_array(
                            counts.astype(np.int32), lengths_to_offsets(sizes)
                        ),
                    }
                ).filter((start <= bucket_ids) & (bucket_ids < stop))

    return blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)


def _aggregate_bucket(requests: pa.Table) -> pa.Table:
    """Sum one bucket's counts. ``first_seen`` sums to its number of distinct training n-grams."""
    ngrams, offsets = from_list_array(requests["grams"])
    ngram_indices = np.unique(ngrams, return_inverse=True)[1]
    totals = np.bincount(ngram_indices, from_list_array(requests["counts"])[0]).astype(
        np.int64
    )
    first_seen = np.zeros(len(requests), np.int64)
    first_seen[0] = np.count_nonzero(totals)
    return (
        requests.select(["bucket", "block"])
        .append_column("totals", to_list_array(totals[ngram_indices], offsets))
        .append_column("first_seen", pa.array(first_seen))
    )


def _pack_responses(replies: pa.Table) -> pa.Table:
    """Pack one block's responses from one pass into a single compressed row."""
    replies = replies.sort_by("bucket")
    return (
        replies.select(["bucket", "block"])
        .slice(0, 1)
        .append_column(
            "totals", [[compress_ints(from_list_array(replies["totals"])[0])]]
        )
        .append_column("first_seen", [[replies["first_seen"].to_numpy().sum()]])
    )
