"""Tests for BM25 retrieval and detection of injected benchmark leaks. All items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from deckwise.llm.bm25 import BlockMaxIndex
from deckwise.llm.decontamination import (
    DecontaminationConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from deckwise.llm.queries import benchmark_leaks, read_table
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.builders import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"
QUESTION = "Which river runs through the old capital of the northern province, and into what sea?"
ANSWER = "The Amber, into the Grey Sea."


@pytest.mark.parametrize("block", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.9])
def test_block_max_wand_matches_exhaustive_scoring(block, threshold):
    rng = np.random.default_rng(0)
    texts = [rng.zipf(1.4, rng.integers(1, 25)) % 200 for _ in range(190)]
    entries, queries = texts[:150], texts[130:]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])

    def bm25(query: np.ndarray, entry: np.ndarray) -> float:
        return sum(
            math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(entry) / mean_length)))
            for term, count in Counter(entry).items()
            if term in query
        )

    def get_parent_indices(term_lists: list[np.ndarray]) -> np.ndarray:
        return np.repeat(
            np.arange(len(term_lists)), [len(terms) for terms in term_lists]
        )

    index = BlockMaxIndex(
        np.concatenate(entries).astype(np.uint64),
        get_parent_indices(entries),
        150,
        block,
    )
    positions, terms = index.lookup(np.concatenate(queries).astype(np.uint64))
    hits = index.retrieve_all(get_parent_indices(queries)[positions], terms, threshold)
    self_scores = [bm25(entry, entry) for entry in entries]
    expected = {
        (q, e): normalized_score
        for q, query in enumerate(map(set, queries))
        for e, entry in enumerate(entries)
        if (normalized_score := bm25(query, entry) / self_scores[e]) >= threshold
    }
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_overlap_distinguishes_leaks_from_shared_vocabulary(spark):
    texts = [
        f"Quiz: {QUESTION} Solution: {ANSWER}",
        QUESTION.upper().replace(" ", " |\n"),
        f"{QUESTION.replace('capital', 'city')} {ANSWER}",
        ANSWER,
        " ".join(reversed(QUESTION.split())),
        "Which river runs through the old capital is a fine question.",
    ]
    items_df = make_df(spark, [(7, QUESTION, ANSWER)], ITEMS_SCHEMA)
    leaks_df = find_leaks(documents(spark, make_document_rows(texts)), items_df)
    assert_rows_equal(
        leaks_df.select(
            "doc_id", "item_id", "matched_words", "question_overlap", "answer_overlap"
        ),
        [(0, 7, 21, 1.0, 1.0), (1, 7, 15, 1.0, 0.0), (2, 7, 20, 14 / 15, 1.0)],
    )


def test_finds_leaks_at_any_offset_and_in_any_shard(spark):
    rng = random.Random(0)
    items = [
        (
            item_id,
            generate_prose(rng, 8 + 3 * item_id),
            generate_prose(rng, item_id % 4),
        )
        for item_id in range(30)
    ]
    contaminated_texts = [
        " ".join(
            [
                generate_prose(rng, offset),
                *items[offset % 30][1:],
                generate_prose(rng, offset % 7 * 30),
            ]
        )
        for offset in [*range(300), 30_000]
    ]
    clean_texts = [generate_prose(rng, 300) for _ in range(100)]
    docs_df = documents(spark, make_document_rows(contaminated_texts + clean_texts))
    items_df = make_df(spark, items, ITEMS_SCHEMA)
    sharded_config = DecontaminationConfig(shard_bytes=5000)
    assert drop_leaks(docs_df, items_df, sharded_config).count() == len(clean_texts)
    leaks_df = find_leaks(docs_df, items_df, sharded_config)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "question_overlap"),
        [(doc_id, doc_id % 30, 1.0) for doc_id in range(301)],
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        (item_id, normalize(text))
        for item_id, text in collect_sorted_rows(
            read_table(spark, data_dir, "benchmark")
        )
    ]
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    item_ids_by_doc = {
        doc_id: [item_id for item_id, item_text in items if item_text in text]
        for doc_id, text in ((doc_id, normalize(text)) for doc_id, text in texts)
    }
    assert any(item_ids_by_doc.values())
    assert_rows_equal(
        benchmark_leaks(spark, data_dir).select("doc_id", "contaminated", "item_ids"),
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )


def test_handles_edge_case_documents_and_items(spark):
    edge_case_items = [
        (None, QUESTION, None),
        *[(1, None, None)] * 2,
        (2, "", "One"),
        (3, "?", " "),
    ]
    items_df = with_conflicting_columns(make_df(spark, edge_case_items, ITEMS_SCHEMA))
    contaminated_rows = [
        (None, QUESTION, None, None, None),
        *[(-5, QUESTION, "en", "quiz", 0)] * 2,
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    assert_rows_equal(
        drop_leaks(docs_df, items_df),
        collect_sorted_rows(documents(spark, make_edge_case_rows())),
    )
    flag_counts_df = flag_leaks(docs_df, items_df).groupBy("contaminated").count()
    assert collect_sorted_rows(flag_counts_df) == [
        (False, len(make_edge_case_rows())),
        (True, 3),
    ]
    assert drop_leaks(docs_df, items_df.limit(0)).count() == docs_df.count()
    assert collect_sorted_rows(flag_leaks(docs_df.limit(0), items_df)) == []
