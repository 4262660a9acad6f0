"""Test word tokenisation and hashing, batch slicing, and size-limited sampling."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deckwise.llm.arrays import compress_ints, decompress_ints
from deckwise.llm.frames import slice_by_text_bytes
from deckwise.llm.minhash import compute_shingle_sets
from deckwise.llm.sampling import sample_texts
from deckwise.llm.words import TokenizedTexts
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import shingle_set, split_words
from tests.llm.builders import make_document_rows, documents, generate_prose

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
text_batches = st.lists(
    st.text("aAbÉé森🃏 \t\n\v\f\r\x1c\x85\xa0\x00", max_size=40), min_size=1
)


def decode_words(words: TokenizedTexts) -> list[list[str]]:
    ids_per_text = np.split(words.ids, words.offsets[1:-1])
    return [words.vocabulary.take(ids).to_pylist() for ids in ids_per_text]


@deterministic_settings
@given(text_batches)
def test_words_and_shingles_match_reference(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert decode_words(TokenizedTexts.lowered(sliced)) == [
        split_words(text) for text in texts
    ]
    hashes, offsets = compute_shingle_sets(sliced, 5)
    assert list(np.diff(offsets)) == [len(shingle_set(text)) for text in texts]
    assert len(set(hashes)) == len(set().union(*map(shingle_set, texts)))


def test_folding_ignores_case_and_punctuation():
    words = TokenizedTexts.folded(pa.array(['"Été,chaud" -- 2x!', "?!", "ÉTÉ"]))
    assert decode_words(words) == [["été", "chaud", "2x"], [], ["été"]]


def test_hash_buckets_overlap_only_on_shared_subwords():
    buckets, offsets = TokenizedTexts.split(pa.array(["clówn clówns a"])).subwords(
        (3, 4), 1 << 30
    )
    singular, plural, short = (
        set(word_buckets) for word_buckets in np.split(buckets, offsets[1:-1])
    )
    assert (len(singular), len(plural), len(short)) == (1 + 5 + 4, 1 + 6 + 5, 1 + 1)
    assert len(singular & plural) == len(
        ["<cl", "cló", "lów", "ówn", "<cló", "clów", "lówn"]
    )


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(values):
    assert (
        list(decompress_ints(compress_ints(np.array(values, np.uint64)), np.uint64))
        == values
    )


def test_slices_batch_by_byte_limit_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", "", "cd", "e" * 9, "f", "ghi", "j"]})
    slices = [
        batch_slice["text"].to_pylist() for batch_slice in slice_by_text_bytes(batch, 4)
    ]
    assert slices == [["ab", "", "cd"], ["e" * 9], ["f", "ghi"], ["j"]]


def test_sample_is_bounded_stratified_weighted_and_deterministic(spark):
    rng = random.Random(0)
    docs = documents(
        spark, make_document_rows(generate_prose(rng, 10) for _ in range(1000))
    )
    labels_df = docs.selectExpr("doc_id", "doc_id < 10 AS label")
    sample = collect_sorted_rows(
        sample_texts(docs, labels_df, 100, 3000).select("label", "text", "weight")
    )
    majority_rows = [
        (text, weight) for is_minority, text, weight in sample if not is_minority
    ]
    assert len(sample) - len(majority_rows) == 10
    assert 1300 < sum(len(text.encode()) for text, _ in majority_rows) <= 1500
    assert round(sum(weight for _, weight in majority_rows)) == 990
    resampled_df = sample_texts(docs.repartition(3), labels_df, 100, 3000)
    assert collect_sorted_rows(resampled_df.select("label", "text", "weight")) == sample
    assert sample_texts(docs, labels_df, 100, 10**9).count() == 60
