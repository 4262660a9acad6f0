"""Test best-fit bin packing against brute force, and that packed sequences round-trip."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deckwise.llm.packing import best_fit_decreasing, labels_to_bitmaps, pack_documents
from deckwise.llm.queries import packed_sequences, read_table
from deckwise.llm.tokens import Tokenizer
from tests.comparing import collect_sorted_rows
from tests.llm.builders import (
    make_document_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


def extract_pieces(sequences: list, tokenizer: Tokenizer) -> list[tuple]:
    pieces = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.tokens, tokenizer.dtype)
        assert len(ids) == sequence.n_tokens == sum(sequence.lengths)
        piece_tokens = map(tuple, np.split(ids, np.cumsum(sequence.lengths)[:-1]))
        pieces += zip(sequence.doc_ids, sequence.starts, piece_tokens, strict=True)
    return pieces


def test_best_fit_skips_tighter_bins_with_conflicts():
    sizes = [9, 8, 7, 6, 1]
    sources = labels_to_bitmaps([["a"], ["b"], ["c"], ["d"], ["a"]])
    clusters = labels_to_bitmaps([[], [1, 2], [], [], [2]])
    assert best_fit_decreasing(sizes, sources, clusters, 10) == [[0], [1], [2, 4], [3]]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12), st.sampled_from([None, *"aabc"]), st.integers(0, 9)
        )
    )
)
def test_assigns_each_item_to_tightest_compatible_bin(items):
    bins = []
    for item_idx in sorted(range(len(items)), key=lambda i: -items[i][0]):
        size, source, cluster = items[item_idx]
        compatible_bins = [
            members
            for members in bins
            if size + sum(items[other][0] for other in members) <= 12
            and (source is None or all(items[other][1] != source for other in members))
            and all(items[other][2] != cluster for other in members)
        ]
        if compatible_bins:
            max(
                compatible_bins,
                key=lambda members: sum(items[other][0] for other in members),
            ).append(item_idx)
        else:
            bins.append([item_idx])
    conflicts = (
        labels_to_bitmaps([[item[field]] for item in items]) for field in (1, 2)
    )
    assert best_fit_decreasing([item[0] for item in items], *conflicts, 12) == bins


def test_packed_corpus_round_trips_with_high_fill_rate(spark, data_dir, tokenizer):
    sequences = packed_sequences(spark, data_dir).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 2048 * len(
        sequences
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(extract_pieces(sequences, tokenizer)):
        tokens_by_doc[doc_id] += ids
    texts = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    assert {
        doc_id: tokenizer.decode(np.array(ids)) for doc_id, ids in tokens_by_doc.items()
    } == texts


def test_separates_skewed_source_and_near_duplicates_regardless_of_partitioning(
    spark, tokenizer
):
    rng = random.Random(0)
    base_text = generate_prose(rng, 100)
    texts = [
        generate_prose(rng, 30) if i % 3 else replace_random_words(rng, base_text, 1)
        for i in range(300)
    ]
    rows = [
        (*row[:3], "hot" if row[0] % 3 == 1 else row[3], 0)
        for row in make_document_rows(texts)
    ]
    docs = documents(spark, rows)
    packed_df = pack_documents(docs, tokenizer, 1024, shard_pieces=64)
    for sequence in packed_df.collect():
        assert sequence.n_tokens <= 1024
        assert len(set(sequence.sources)) == len(sequence.sources)
        assert sum(doc_id % 3 == 0 for doc_id in sequence.doc_ids) <= 1
    assert collect_sorted_rows(
        pack_documents(docs.repartition(3), tokenizer, 1024, 64)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize("given", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_every_token_exactly_once(spark, tokenizer, given):
    texts = [row[1] or "" for row in given]
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert [tokenizer.decode(ids) for ids in encoded] == texts
    expected = Counter(
        (row[0], start, tuple(ids[start : start + 512]))
        for row, ids in zip(given, encoded, strict=True)
        for start in range(0, len(ids), 512)
    )
    sequences = pack_documents(documents(spark, given), tokenizer, 512, 100).collect()
    assert Counter(extract_pieces(sequences, tokenizer)) == expected


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("  \n\t\x1c\xa0\u2003\u3000aes't1.-é森🃏", max_size=20)))
def test_chunked_encoding_matches_whole_text_encoding(tokenizer, texts):
    expected = [
        [*tokenizer.encoding.encode_ordinary(t), tokenizer.end_of_text] for t in texts
    ]
    assert [
        list(ids) for ids in tokenizer.encode(pa.array(["x", *texts])[1:])
    ] == expected


def test_tokenises_long_character_runs_without_truncation(tokenizer):
    text = "a" * 1_100_000 + " " * 1_100_000 + "<|endoftext|>"
    (ids,) = tokenizer.encode(pa.array([text]))
    assert tokenizer.decode(ids) == text
    assert list(np.flatnonzero(ids == tokenizer.end_of_text)) == [len(ids) - 1]
