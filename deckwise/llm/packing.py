"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split only if it is longer than a sequence (Ding et al., "Fewer truncations improve
language modeling", 2024). No sequence contains two chunks from the same source or duplicate
cluster, which would teach a model to copy. Chunks are hash-partitioned evenly into shards of
bounded size, regardless of source or cluster, and each shard is packed by one task.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from deckwise.llm.arrays import lengths_to_offsets, segment_sum, to_list_array
from deckwise.llm.frames import map_groups, map_text_batches, materialize, sanitize_text
from deckwise.llm.minhash import compute_signatures
from deckwise.llm.tokens import Tokenizer
from deckwise.llm.words import TokenizedTexts, hash_shingles

SEQUENCE_TOKENS = 2048
CHUNKS_PER_SHARD = 4096

_SHINGLE_WORDS = 5
_CLUSTERS_PER_TEXT = 10
_CHUNK_SCHEMA = """lot long, doc_id long, source string, clusters array<long>, start long, length int,
    tokens binary"""
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens int, doc_ids array<long>, sources array<string>,
    starts array<long>, lengths array<int>, tokens binary"""


@dataclass
class _Bin:
    items: list[int] = field(default_factory=list)
    sources: int = 0
    clusters: int = 0


def best_fit_decreasing(
    sizes: Sequence[int], sources: Sequence[int], clusters: Sequence[int], capacity: int
) -> list[list[int]]:
    """Pack items, largest first, into the tightest compatible bin and return each bin's items.

    ``sources`` and ``clusters`` are bitmaps; an item conflicts with any bin that shares a bit with
    it. Bins are sorted by remaining capacity, so the search starts at the tightest bin that fits
    and scans forward. Ties go to the earlier item and the older bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        for position in range(bisect_left(open_bins, (sizes[item], 0)), len(open_bins)):
            target_bin = bins[open_bins[position][1]]
            if not (
                target_bin.sources & sources[item]
                or target_bin.clusters & clusters[item]
            ):
                remaining, bin_index = open_bins.pop(position)
                break
        else:
            remaining = capacity
            bin_index = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.items.append(item)
        target_bin.sources |= sources[item]
        target_bin.clusters |= clusters[item]
        if remaining > sizes[item]:
            insort(open_bins, (remaining - sizes[item], bin_index))
    return [packed_bin.items for packed_bin in bins]


def labels_to_bitmaps(labels: Sequence[Sequence[Hashable]]) -> list[int]:
    """Encode each item's labels as a bitmap. Null and unique labels can't conflict, so get no bit."""
    counts = Counter(
        label for item_labels in labels for label in item_labels if label is not None
    )
    shared_labels = (label for label, count in counts.items() if count > 1)
    bit_by_label = {
        label: 1 << position for position, label in enumerate(shared_labels)
    }
    return [
        sum({bit_by_label.get(label, 0) for label in item_labels})
        for item_labels in labels
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Pack ``(doc_id, source, text)`` rows into sequences of at most ``capacity`` tokens.

    Each text belongs to ten duplicate clusters, one per MinHash value. Identical texts share all
    ten, and texts with a similarity of 0.75 have a one-in-a-million chance of sharing none.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, the per-chunk arrays ``doc_ids``,
    ``sources``, ``starts`` (token offset in the document) and ``lengths``, and ``tokens``, the ids
    as an array of ``tokenizer.dtype``. A null or empty text yields only the end-of-text token, a
    null source never conflicts, duplicate rows are each packed, and other columns are ignored.
    Texts are never truncated, and empty input returns no sequences.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    docs = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    # Every token is at least one byte, so this is an upper bound on the number of chunks.
    max_chunks = F.sum(floor(octet_length(sanitize_text()) / capacity) + 1)
    num_rows, num_distinct_ids, max_chunks = docs.agg(
        F.count("*"), count_distinct("doc_id"), max_chunks
    ).first()
    if num_rows == num_distinct_ids:
        docs = docs.withColumn("lot", col("doc_id"))
    else:
        docs = materialize(docs.withColumn("lot", monotonically_increasing_id()))

    num_shards = ceil((max_chunks or 1) / shard_pieces)
    chunks = map_text_batches(
        docs,
        partial(_tokenize_and_chunk, tokenizer=tokenizer, capacity=capacity),
        _CHUNK_SCHEMA,
    )
    sharded = chunks.withColumn(
        "shard", pmod(xxhash64("lot", "start"), lit(num_shards))
    )
    return map_groups(
        sharded, ["shard"], partial(_pack_shard, capacity=capacity), _SEQUENCE_SCHEMA
    )


def _tokenize_and_chunk(
    docs: pa.RecordBatch, tokenizer: Tokenizer, capacity: int
) -> list:
    signatures = compute_signatures(
        *hash_shingles(TokenizedTexts.lowered(docs["text"]), _SHINGLE_WORDS),
        _CLUSTERS_PER_TEXT,
    )
    encoded = tokenizer.encode(docs["text"])
    chunk_positions = [
        (row, start)
        for row, ids in enumerate(encoded)
        for start in range(0, len(ids), capacity)
    ]
    chunks = [encoded[row][start : start + capacity] for row, start in chunk_positions]
    row_indices, starts = np.array(chunk_positions).T
    doc_columns = [
        docs["lot"],
        docs["doc_id"],
        docs["source"],
        to_list_array(*signatures),
    ]
    return [
        *(column.take(row_indices) for column in doc_columns),
        starts,
        [len(chunk) for chunk in chunks],
        [chunk.tobytes() for chunk in chunks],
    ]


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    chunks = shard.sort_by([("lot", "ascending"), ("start", "ascending")])
    bins = best_fit_decreasing(
        chunks["length"].to_pylist(),
        labels_to_bitmaps([[source] for source in chunks["source"].to_pylist()]),
        labels_to_bitmaps(chunks["clusters"].to_pylist()),
        capacity,
    )
    (chunks,) = chunks.take(np.concatenate(bins)).combine_chunks().to_batches()
    offsets = lengths_to_offsets([len(items) for items in bins])
    return pa.table(
        {
            "sequence_id": (chunks["shard"][0].as_py() << 32) + np.arange(len(bins)),
            "n_tokens": segment_sum(chunks["length"].to_numpy(), offsets),
            "doc_ids": to_list_array(chunks["doc_id"], offsets),
            "sources": to_list_array(chunks["source"], offsets),
            "starts": to_list_array(chunks["start"], offsets),
            "lengths": to_list_array(chunks["length"], offsets),
            "tokens": pc.binary_join(to_list_array(chunks["tokens"], offsets), b""),
        }
    )
