"""N-gram scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The mixture weights depend on a *bucket*, defined by the longest context seen in
training and its count, binned by powers of two. They are fitted by expectation-maximization (EM) on
leave-one-out counts: each training document is removed from the counts and predicted from the rest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from deckwise.llm.arrays import parent_indices, segment_sum
from deckwise.llm.frames import map_groups, materialize
from deckwise.llm.gram_counts import (
    BLOCK_BYTES,
    TokenBlock,
    CountedCorpus,
    TrainingTotals,
    count_ngrams,
)

MAX_ORDER = 4

# Counts and estimates are quantized into log2 bins; the last bin represents an estimate of zero.
_GRADES = 64
_PRIOR_EVENTS = 0.5
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6


def score_texts(
    docs: DataFrame, trains: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every ``(doc_id, text)`` row with a model trained on the rows where ``trains`` is true.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    blank text has only the end token. Duplicate rows are each counted and scored, and other columns
    are ignored. Without training rows the vocabulary is just the unknown token, so all scores are
    0. Texts are never truncated, and empty input returns no rows.

    The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram
    model), ``score`` (log10 probability under the interpolated model) and ``perplexity``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 1 to {MAX_ORDER}, not {order}")
    texts = docs.select(
        col("doc_id").cast("long"), coalesce(trains, lit(False)).alias("trains"), "text"
    )
    corpus = count_ngrams(texts, order, block_bytes)
    scored = corpus.map_blocks(
        partial(_score_block, totals=corpus.totals, weights=fit_weights(corpus)),
        """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double""",
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights indexed by ``[highest order with a seen context, its count bin, order]``.

    Held-out events are aggregated into a histogram with their estimates rounded to powers of two.
    This covers every training token while bounding each bucket's histogram size regardless of
    corpus size. Buckets with no events use uniform weights.
    """
    order = corpus.order
    histogram = (
        corpus.map_blocks(
            partial(_count_held_out_events, totals=corpus.totals),
            "bucket long, cell long, events long",
        )
        .groupBy("bucket", "cell")
        .agg(F.sum("events").alias("events"))
    )
    order_mask = np.tri(order + 1)
    weights = np.repeat(
        (order_mask / order_mask.sum(axis=1, keepdims=True))[:, None], _GRADES, axis=1
    )
    fit_func = partial(_fit_bucket, uniform=1 / (corpus.totals.vocabulary + 1))
    fitted = map_groups(
        histogram, ["bucket"], fit_func, "bucket long, weights array<double>"
    )
    for bucket, bucket_weights in materialize(fitted).collect():
        weights[divmod(bucket, _GRADES)][: len(bucket_weights)] = bucket_weights
    return weights


def fit_mixture_weights(estimates: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column of ``estimates`` by EM, where row ``i`` was observed
    ``events[i]`` times. A small prior keeps every weight positive."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * (events / (estimates @ weights) @ estimates) + _PRIOR_EVENTS
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _ngram_estimates(
    block: TokenBlock,
    counts: list[np.ndarray],
    tokens: np.ndarray | int,
    num_documents: int,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Compute each token's per-order estimates and bucket from the counts of n-grams ending at it.

    Every token except the end token has a successor, so a context's count equals the count of the
    (n-1)-gram ending at the previous token.
    """
    context_counts = [
        tokens,
        *(
            block.previous(lower_order_counts, num_documents)
            for lower_order_counts in counts[:-1]
        ),
    ]
    buckets = np.broadcast_to(np.where(tokens > 0, _GRADES, 0), len(block.tokens))
    for order, context_count in enumerate(context_counts[1:], start=2):
        buckets = np.where(
            context_count > 0, order * _GRADES + np.frexp(context_count)[1], buckets
        )
    return [
        count / np.maximum(total, 1)
        for count, total in zip(counts, context_counts, strict=True)
    ], buckets


def _count_held_out_events(
    block: TokenBlock, gram_totals: list[np.ndarray], totals: TrainingTotals
) -> pa.Table:
    doc_indices = parent_indices(block.offsets)
    leave_one_out_counts = []
    for order, ngram_counts in enumerate(gram_totals, start=1):
        ngram_indices = block.grams(order)[1]
        doc_ngram_keys = doc_indices * len(ngram_counts) + ngram_indices
        _, key_indices, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        leave_one_out_counts.append(
            np.maximum(ngram_counts[ngram_indices] - in_doc_counts[key_indices], 0)
        )
    leave_one_out_tokens = totals.tokens - block.per_token(np.diff(block.offsets))
    estimates, cells = _ngram_estimates(
        block, leave_one_out_counts, leave_one_out_tokens, totals.documents - 1
    )

    for estimate in reversed(estimates):
        bins = np.rint(-np.log2(np.clip(estimate, 2.0 ** (1 - _GRADES), 1)))
        cells = cells * _GRADES + bins.astype(np.int64)
    cells, events = np.unique(cells[block.per_token(block.trains)], return_counts=True)
    buckets, cells = np.divmod(cells, _GRADES ** len(estimates))
    return pa.table({"bucket": buckets, "cell": cells, "events": events})


def _fit_bucket(tally: pa.Table, uniform: float) -> pa.Table:
    tally = tally.sort_by("cell")
    bucket = tally["bucket"][0].as_py()
    cells = tally["cell"].to_numpy()
    bins = cells[:, None] // _GRADES ** np.arange(bucket // _GRADES) % _GRADES
    estimates = np.where(bins == _GRADES - 1, 0.0, 2.0**-bins)
    estimates = np.column_stack((np.full(len(cells), uniform), estimates))
    weights = fit_mixture_weights(estimates, tally["events"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    block: TokenBlock,
    gram_totals: list[np.ndarray],
    totals: TrainingTotals,
    weights: np.ndarray,
) -> pa.Table:
    counts = [
        ngram_counts[block.grams(n)[1]]
        for n, ngram_counts in enumerate(gram_totals, start=1)
    ]
    estimates, buckets = _ngram_estimates(
        block, counts, totals.tokens, totals.documents
    )
    weights_by_order = weights.reshape(-1, weights.shape[-1]).T
    components = zip(
        weights_by_order, [1 / (totals.vocabulary + 1), *estimates], strict=True
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in components
    )
    add_one_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sum(counts[0] > 0, block.offsets, np.int64),
            "train_tokens": np.full(len(block.trains), totals.tokens),
            "base_score": segment_sum(np.log10(add_one_probs), block.offsets),
            "score": segment_sum(np.log10(interpolated_probs), block.offsets),
        }
    )
