"""End-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

import random

import numpy as np
import pytest

import corpus_pipeline
from deckwise.llm.tokens import Tokenizer
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.builders import (
    make_document_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows: list[tuple], benchmark_items: list[str | None]) -> str:
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = make_df(
            spark, enumerate(benchmark_items), "item_id BIGINT, text STRING"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_affects_only_its_target_rows(spark, write_corpus):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, 150) for _ in range(30)]
    benchmark_item = generate_prose(rng, 25)
    dirty_texts = [
        "12345 !!! 678",
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
        f"{generate_prose(rng, 90)} {benchmark_item} {generate_prose(rng, 90)}",
        f"{generate_prose(rng, 90)} jo [at] mail [dot] example",
    ]
    edge_case_rows = [
        row for row in make_edge_case_rows() if row[0] in (None, -20, -19, -12, -5)
    ]
    corpus_dir = write_corpus(
        make_document_rows(clean_texts)
        + make_document_rows(dirty_texts, 100)
        + edge_case_rows,
        [benchmark_item, None, ""],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")

    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        previous_docs = docs
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs.schema == previous_docs.schema
        removed_df = previous_docs.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(removed_df)
        ]
    assert removed_ids_by_stage == {
        "language_id": [None, None, -20, -19, 100],
        "near_dedup": [-5, -5, 101, 102],
        "decontamination": [103],
        "personal_data": [],
    }

    tokenizer = Tokenizer.load()
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    ids = np.frombuffer(
        b"".join(sequence.tokens for sequence in sequences), tokenizer.dtype
    )
    assert np.count_nonzero(ids == tokenizer.end_of_text) == docs.count()
    assert "<EMAIL>" in tokenizer.decode(ids) and "[at]" not in tokenizer.decode(ids)


def test_empty_corpus_produces_no_sequences(spark, write_corpus):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus([], []))) == []
