"""Detect benchmark contamination in training text.

Benchmark questions and answers are the entries of a BM25 index. Each document is split into
passages that overlap by the length of the longest item, so any quoted item falls entirely within
one passage. Each passage is run as a query, and every retrieved item is verified by measuring the
overlap with its question and answer. The corpus is only scanned, never shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from deckwise.llm.arrays import lengths_to_offsets, parent_indices
from deckwise.llm.bm25 import BlockMaxIndex
from deckwise.llm.frames import (
    doc_key,
    filter_by_key,
    configure_workers,
    map_text_batches,
    materialize,
    slice_by_text_bytes,
    sanitize_text,
)
from deckwise.llm.words import TokenizedTexts, rolling_hashes, hash_shingles
from deckwise.scale.skew import join_skewed

_LEAK_SCHEMA = """doc_key struct<doc_id: long, text_hash: long>, item_id long, matched_words long,
    bm25 double, question_overlap double, answer_overlap double"""


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection settings. Matching always ignores case, punctuation and whitespace."""

    term_words: int = 3  # word n-gram size of index terms
    min_bm25: float = 0.25  # fraction of an entry's self-score required to retrieve it
    run_words: int = 5  # a word overlaps if it is part of a shared n-gram of this size
    min_overlap: float = (
        0.6  # word overlap ratio at which a question or answer counts as quoted
    )
    min_words: int = (
        8  # overlapping words required across the quoted parts to report a leak
    )
    shard_bytes: int = (
        4 << 20
    )  # benchmark bytes per index shard; each shard costs one corpus scan


class _LeakMatch(NamedTuple):
    matched_words: int
    bm25: float
    question_overlap: float
    answer_overlap: float


def to_completion_tasks(items: DataFrame) -> DataFrame:
    """Split ``(item_id, text)`` rows into a question (first half) and an answer (second half)."""
    words = regexp_extract_all(sanitize_text(), lit(r"\S+"), 0)
    return items.select("item_id", words.alias("words")).selectExpr(
        "item_id",
        "array_join(slice(words, 1, int(ceil(size(words) / 2))), ' ') AS question",
        "array_join(slice(words, int(ceil(size(words) / 2)) + 1, size(words)), ' ') AS answer",
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per ``(doc_id, text)`` row and ``(item_id, question, answer)`` item it leaks.

    The columns are ``doc_id``, ``doc_key``, ``item_id`` and, for the best-matching passage,
    ``matched_words``, ``bm25``, ``question_overlap`` and ``answer_overlap``. Null texts are treated
    as empty, items are deduplicated, and other input columns are ignored. Items with fewer than
    ``min_words`` words are indistinguishable from ordinary text and are never reported. Texts are
    never truncated, duplicate documents are each reported, and the result is empty if either input
    is empty.
    """
    texts = docs.select(doc_key(docs).alias("doc_key"), "text")
    shard_leaks = (
        _scan(texts, _broadcast_benchmark(shard, config))
        for shard in _shard_benchmark(items, config)
    )
    return reduce(DataFrame.union, shard_leaks).select("doc_key.doc_id", "*")


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Aggregate ``find_leaks`` for each row of ``docs``: a ``contaminated`` flag, the leaked
    ``item_ids``, and the maximum ``question_overlap`` and ``answer_overlap`` (0 if clean).
    """
    summary = (
        find_leaks(docs, items, config)
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("question_overlap").alias("question"),
            F.max("answer_overlap").alias("answer"),
        )
    )
    keys = docs.select(doc_key(docs).alias("doc_key"))
    return join_skewed(keys, summary, "doc_key", "left").selectExpr(
        "doc_key.doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(question, 0) AS question_overlap",
        "coalesce(answer, 0) AS answer_overlap",
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` reports, preserving all columns.

    This is a plain filter if the benchmark fits in one shard, and an anti join otherwise.
    """
    first_shard, *other_shards = _shard_benchmark(items, config)
    if other_shards:
        return filter_by_key(docs, find_leaks(docs, items, config), "anti")
    benchmark = _broadcast_benchmark(first_shard, config)

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = []
        for batch in slice_by_text_bytes(pa.record_batch({"text": texts})):
            contaminated_rows = {row for row, _ in benchmark.value.leaks(batch["text"])}
            clean_mask += [row not in contaminated_rows for row in range(len(batch))]
        return pa.array(clean_mask, pa.bool_())

    return docs.filter(is_clean(sanitize_text()))


def _shard_benchmark(
    items: DataFrame, config: DecontaminationConfig
) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into shards of about ``shard_bytes``."""
    text_columns = (sanitize_text(name).alias(name) for name in ("question", "answer"))
    items = items.select(col("item_id").cast("long"), *text_columns).distinct()
    total_bytes = items.agg(
        expr("sum(octet_length(question) + octet_length(answer) + 8)")
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / config.shard_bytes)
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    return [items.filter(shard_id == i) for i in range(num_shards)]


def _broadcast_benchmark(shard: DataFrame, config: DecontaminationConfig) -> Broadcast:
    configure_workers(shard.sparkSession)
    return shard.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(shard.toArrow(), config)
    )


class _BenchmarkIndex:
    """BM25 index and word hashes of a shard. Entry ``i`` is a question, ``n + i`` its answer."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig):
        self.rules = config
        self.item_ids = items["item_id"].to_pylist()
        texts = [items[name].combine_chunks() for name in ("question", "answer")]
        words = TokenizedTexts.folded(pa.concat_arrays(texts))
        self.words = words.hashes()
        self.offsets = words.offsets
        self.stride = int(
            words.lengths.reshape(2, len(items)).sum(axis=0).max(initial=64)
        )
        shingles, offsets = hash_shingles(words, config.term_words)
        entries = parent_indices(offsets)
        is_full_shingle = words.lengths[entries] >= config.term_words
        self.index = BlockMaxIndex(
            shingles[is_full_shingle], entries[is_full_shingle], 2 * len(items)
        )

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], _LeakMatch]:
        """Return the best passage match for each leak, keyed by ``(text index, item index)``."""
        words = TokenizedTexts.folded(texts)
        stride = self.stride
        hashes = words.hashes()
        passage_counts = np.maximum((words.lengths - 1) // stride, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        passage_to_row = parent_indices(passage_offsets)

        shingles, offsets = hash_shingles(words, self.rules.term_words)
        positions, term_ids = self.index.lookup(shingles)
        rows = np.searchsorted(offsets, positions, "right") - 1
        stride_index = (positions - offsets[rows]) // stride
        passage_ids = passage_offsets[rows] + np.clip(
            [stride_index - 1, stride_index], 0, passage_counts[rows] - 1
        )
        matches = self.index.retrieve_all(
            passage_ids.ravel(), np.tile(term_ids, 2), self.rules.min_bm25
        )

        best_matches = {}
        for passage, entry, score in matches:
            row = passage_to_row[passage]
            item = entry % len(self.item_ids)
            start = words.offsets[row] + (passage - passage_offsets[row]) * stride
            stop = min(start + 2 * stride, words.offsets[row + 1])
            leak = self._verify(item, hashes[start:stop], score)
            if leak.matched_words >= self.rules.min_words:
                best_matches[row, item] = max(leak, best_matches.get((row, item), leak))
        return best_matches

    def _verify(self, item: int, passage: np.ndarray, score: float) -> _LeakMatch:
        overlaps = [
            self._overlap(entry, passage) for entry in (item, item + len(self.item_ids))
        ]
        matched_words = sum(
            count for count, ratio in overlaps if ratio >= self.rules.min_overlap
        )
        return _LeakMatch(matched_words, score, *(ratio for _, ratio in overlaps))

    def _overlap(self, entry: int, passage: np.ndarray) -> tuple[int, float]:
        """Return the count and fraction of an entry's words in n-grams shared with the passage."""
        words = self.words[self.offsets[entry] : self.offsets[entry + 1]]
        if len(words) == 0:
            return 0, 0.0
        ngram_size = min(len(words), self.rules.run_words)
        is_shared = np.isin(
            rolling_hashes(words, ngram_size), rolling_hashes(passage, ngram_size)
        )
        num_covered = np.count_nonzero(np.convolve(is_shared, np.ones(ngram_size)))
        return num_covered, num_covered / len(words)


def _scan(texts: DataFrame, benchmark: Broadcast) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch) -> list:
        leaks = benchmark.value.leaks(batch["text"])
        return [
            batch["doc_key"].take(pa.array([row for row, _ in leaks], pa.int64())),
            [benchmark.value.item_ids[item] for _, item in leaks],
            *(
                [getattr(leak, name) for leak in leaks.values()]
                for name in _LeakMatch._fields
            ),
        ]

    try:
        return materialize(map_text_batches(texts, scan_batch, _LEAK_SCHEMA))
    finally:
        benchmark.destroy()
