"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al. and Bojanowski et al., 2017).

A word's embedding is the mean of the embeddings of its character n-grams and of the word itself; a
text's embedding is the mean over its words. A linear softmax layer maps that to class
probabilities, and both layers are trained jointly. An unseen misspelling still shares most of its
n-grams with the correct word.

Abuse is often just two words in a hundred, a signal that standard training loses in the noise. Each
subword's learning rate is therefore scaled by its association with toxic texts, much as Wang and
Manning (2012) scale features by their log-count ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from deckwise.llm.arrays import distinct, segment_mean, parent_indices, concat_ranges
from deckwise.llm.frames import map_texts, slice_by_text_bytes
from deckwise.llm.learning import Adam, softmax
from deckwise.llm.sampling import sample_texts
from deckwise.llm.words import TokenizedTexts

NGRAM_SIZES = (3, 4, 5, 6)
NUM_BUCKETS = 1 << 20
EMBEDDING_DIM = 8

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.03
_CONFIDENCE_Z_SCORE = 2.0
_BASE_GAIN = 100.0
_TRAINING_SLICE_BYTES = 128 << 10


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the active subword hash ``buckets``, and the softmax output layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic."""
        # Pooling and the output layer are linear, so average logits instead of the wider embeddings.
        bucket_logits = np.zeros((NUM_BUCKETS, 2))
        bucket_logits[self.buckets] = self.vectors @ self.output
        words = TokenizedTexts.folded(texts)
        buckets, offsets = words.subwords(NGRAM_SIZES, NUM_BUCKETS)
        word_logits = segment_mean(bucket_logits.take(buckets, axis=0), offsets)
        text_logits = segment_mean(word_logits.take(words.ids, axis=0), words.offsets)
        return softmax(text_logits + self.bias)[:, 1]


class _SubwordMatrix(NamedTuple):
    """A sparse COO matrix of each subword's weight in each text's mean embedding."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` rows, using ``(doc_id, toxic)`` labels of 0 or 1.

    The sample is capped at ``max_rows`` full texts and ``max_bytes``, split evenly between classes,
    and reweighted to the true class distribution. Null and other labels are dropped. If a class is
    missing, every text scores the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = sample_texts(
        docs, int_labels.filter("label IN (0, 1)"), max_rows, max_bytes
    )
    return train(
        sample.groupBy("text", "label").agg(avg("weight").alias("weight")).toArrow()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every ``(doc_id, text)`` row.

    Duplicate rows are kept, and a text that is null or has no words is scored by the bias alone.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    doc_texts = docs.select("doc_id", "text")
    return map_texts(
        doc_texts, lambda texts: [model.probabilities(texts)], "score double"
    )


def train(sample: pa.Table) -> ToxicityModel:
    """Minimise the weighted cross-entropy of ``(text, label, weight)`` rows by gradient descent."""
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    labels = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    bias = np.log(np.bincount(labels, weights, 2) + 1)
    output_weights = np.random.default_rng(0).normal(0, 0.25, (EMBEDDING_DIM, 2))
    gains = _compute_bucket_gains(sample, labels)
    buckets = np.flatnonzero(gains)
    embeddings = np.zeros((len(buckets), EMBEDDING_DIM))
    if len(buckets) == 0:
        return ToxicityModel(buckets, embeddings, output_weights, bias)

    active_entries = (
        [column[gains[matrix.subword] > 0] for column in matrix]
        for matrix in _iter_subword_matrices(sample)
    )
    text_indices, subword_indices, values = map(
        np.concatenate, zip(*active_entries, strict=True)
    )
    values = values * gains[subword_indices]
    subword_indices = np.searchsorted(buckets, subword_indices)
    targets = np.eye(2)[labels]
    weights = weights[:, None] / weights.sum()

    optimisers = [
        Adam(embeddings, _LEARNING_RATE),
        Adam(output_weights, _LEARNING_RATE),
        Adam(bias, 2 * _LEARNING_RATE),
    ]
    for _ in range(_TRAINING_STEPS):
        subword_logits = embeddings @ output_weights
        logits = (
            _sparse_dense_matmul(
                text_indices, subword_indices, values, subword_logits, len(labels)
            )
            + bias
        )
        logit_grads = (softmax(logits) - targets) * weights
        subword_grads = _sparse_dense_matmul(
            subword_indices, text_indices, values, logit_grads, len(buckets)
        )
        subword_grads += _WEIGHT_DECAY / len(labels) * subword_logits
        gradients = (
            subword_grads @ output_weights.T,
            embeddings.T @ subword_grads,
            logit_grads.sum(axis=0),
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient)
    return ToxicityModel(
        buckets, embeddings * gains[buckets, None], output_weights, bias
    )


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(rows, values * dense_column[columns], num_rows)
            for dense_column in dense.T
        ]
    )


def _iter_subword_matrices(sample: pa.Table) -> Iterator[_SubwordMatrix]:
    row_offset = 0
    for batch in sample.to_batches():
        for batch_slice in slice_by_text_bytes(batch, _TRAINING_SLICE_BYTES):
            words = TokenizedTexts.folded(batch_slice["text"])
            buckets, offsets = words.subwords(NGRAM_SIZES, NUM_BUCKETS)
            text_word_keys = parent_indices(words.offsets) * len(offsets) + words.ids
            text_word_keys, counts = np.unique(text_word_keys, return_counts=True)
            text_indices, word_ids = np.divmod(text_word_keys, len(offsets))
            subword_counts = np.diff(offsets)[word_ids]
            yield _SubwordMatrix(
                np.repeat(row_offset + text_indices, subword_counts),
                buckets[concat_ranges(offsets[word_ids], subword_counts)],
                np.repeat(
                    counts / words.lengths[text_indices] / subword_counts,
                    subword_counts,
                ),
            )
            row_offset += len(batch_slice)


def _compute_bucket_gains(sample: pa.Table, labels: np.ndarray) -> np.ndarray:
    """Return each bucket's learning-rate multiplier, proportional to the squared lower confidence
    bound of its toxic to non-toxic log-count ratio, or zero if that bound is negative.
    """
    doc_freqs = np.zeros((2, NUM_BUCKETS), np.float32)
    for matrix in _iter_subword_matrices(sample):
        text_indices, buckets = np.divmod(
            distinct(matrix.text * NUM_BUCKETS + matrix.subword), NUM_BUCKETS
        )
        np.add.at(
            doc_freqs.ravel(),
            labels[text_indices] * NUM_BUCKETS + buckets,
            np.float32(1),
        )
    class_totals = doc_freqs.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.zeros(NUM_BUCKETS)
    smoothed = doc_freqs + 2 * class_totals / class_totals.sum()
    clean_log_freqs, toxic_log_freqs = np.log(smoothed / class_totals)
    lower_bound = (
        toxic_log_freqs
        - clean_log_freqs
        - _CONFIDENCE_Z_SCORE * np.sqrt((1 / smoothed).sum(axis=0))
    )
    return _BASE_GAIN * np.maximum(lower_bound, 0) ** 2
