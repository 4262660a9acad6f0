"""Test deleted interpolation against a dictionary-based reference implementation."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from deckwise.llm import language_model
from deckwise.llm.gram_counts import count_ngrams
from deckwise.llm.language_model import fit_weights, fit_mixture_weights, score_texts
from deckwise.llm.queries import language_model_scores
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import TrigramCounts
from tests.llm.builders import make_document_rows, documents, make_edge_case_rows


def generate_markov_texts(count: int) -> list[str]:
    """Generate texts from a noisy second-order Markov chain."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        word_ids = [0, 0]
        for _ in range(rng.randrange(80)):
            likely_id = (word_ids[-1] + 2 * word_ids[-2] + 1) % 12
            word_ids.append(
                likely_id if rng.random() < 0.6 else int(rng.expovariate(0.1))
            )
        texts.append(
            " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids[2:])
        )
    return texts


def test_scores_match_reference_across_blocks_and_edge_cases(spark, monkeypatch):
    fitted_weights = []

    def spy_fit_weights(corpus):
        fitted_weights.append(fit_weights(corpus))
        return fitted_weights[0]

    monkeypatch.setattr(language_model, "fit_weights", spy_fit_weights)
    rows = make_document_rows(generate_markov_texts(120)) + make_edge_case_rows()
    scored_df = score_texts(
        documents(spark, rows), expr("doc_id % 5 <> 0"), block_bytes=2000
    )
    model = TrigramCounts([text for doc_id, text, *_ in rows if doc_id and doc_id % 5])

    def compute_expected_score(text: str | None) -> float:
        total = 0.0
        for bucket, estimates in map(model.estimates, model.events(text)):
            weights = fitted_weights[0][bucket][: len(estimates) + 1]
            assert weights.sum() == pytest.approx(1)
            total += math.log10(weights @ [1 / (model.vocabulary + 1), *estimates])
        return total

    assert_rows_equal(
        scored_df.drop("perplexity"),
        [
            (
                doc_id,
                not (doc_id and doc_id % 5),
                *model.add_one(text),
                compute_expected_score(text),
            )
            for doc_id, text, *_ in rows
        ],
    )


def test_weights_approach_exact_leave_one_out_likelihood(spark):
    texts = generate_markov_texts(80)
    docs = documents(spark, make_document_rows(texts)).selectExpr(
        "doc_id", "true AS trains", "text"
    )
    weights = fit_weights(count_ngrams(docs, order=3, block_bytes=3000))

    events = defaultdict(list)
    uniform_prob = 1 / (TrigramCounts(texts).vocabulary + 1)
    for held_out_idx, text in enumerate(texts):
        train_counts = TrigramCounts(texts[:held_out_idx] + texts[held_out_idx + 1 :])
        for bucket, estimates in map(train_counts.estimates, train_counts.events(text)):
            events[bucket].append([uniform_prob, *estimates])
    fitted_loglik = optimal_loglik = baseline_loglik = 0.0
    for bucket, bucket_events in events.items():
        estimates = np.array(bucket_events)
        fitted_loglik += np.log(estimates @ weights[bucket][: estimates.shape[1]]).sum()
        optimal_loglik += np.log(
            estimates @ fit_mixture_weights(estimates, np.ones(len(bucket_events)))
        ).sum()
        baseline_loglik += np.log(estimates.mean(axis=1)).sum()
    assert (
        fitted_loglik - baseline_loglik > 0.98 * (optimal_loglik - baseline_loglik) > 0
    )


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.5, 0.1], [0.3, 0.1], [0.2, 0.8]])
    event_counts = 1e6 * estimates @ [0.25, 0.75]
    assert fit_mixture_weights(estimates, event_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.9 * base_score < score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(
        documents(spark, make_document_rows(["a b", None])), lit(False), order=2
    )
    assert collect_sorted_rows(untrained_df) == [
        (0, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (1, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert collect_sorted_rows(score_texts(documents(spark, []), lit(True))) == []
