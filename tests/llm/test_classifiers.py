"""Tests for the quality and toxicity classifiers, including held-out accuracy and data leakage."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from deckwise.llm import quality, toxicity
from deckwise.llm.queries import in_fold, quality_scores, read_table, toxicity_scores
from deckwise.llm.text_shape import FEATURE_NAMES, compute_shape_features
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.builders import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_prose,
)

CLASSIFIERS = {
    "quality": (quality.fit_quality, quality.score_quality),
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity),
}


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.8)],
)
def test_held_out_recall_and_false_positive_rate(
    spark, data_root, query, label, recall
):
    corpus_dir = f"{data_root}/sf0.1"
    scored_df = query(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_rows(
            scored_df.filter("held_out").groupBy(label).agg(avg("predicted"))
        )
    )
    assert positive_rates[1] > recall and positive_rates[0] < 0.03


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_ignore_held_out_labels_and_other_columns(
    spark, data_root, tmp_path, query
):
    corpus_dir = f"{data_root}/sf0.001"
    flipped_cols = [
        when(in_fold(5, 0), 1 - col(name)).otherwise(col(name)).alias(name)
        for name in CLASSIFIERS
    ]
    labels_df = read_table(spark, corpus_dir, "labels").select("doc_id", *flipped_cols)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_sorted_rows(query(spark, corpus_dir))
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows_and_invalid_or_missing_labels(spark, name):
    fit, score = CLASSIFIERS[name]
    docs_df = documents(spark, make_edge_case_rows())
    edge_case_labels = [
        (None, 1),
        (-20, 1),
        (-19, 0),
        (-13, 1),
        (-13, 1),
        (-5, 0),
        (-5, None),
        (-12, 7),
    ]
    labels_df = make_df(spark, edge_case_labels, "doc_id BIGINT, toxic INT")
    scores = collect_sorted_rows(score(docs_df, fit(docs_df, labels_df)))
    assert [row[:1] for row in scores] == collect_sorted_rows(docs_df.select("doc_id"))
    assert all(0 <= value <= 1 for _, value in scores)

    untrained_model = fit(docs_df.limit(0), labels_df.limit(0))
    assert collect_sorted_rows(
        score(documents(spark, make_document_rows(["Some text."])), untrained_model)
    ) == [(0, 0.5)]
    assert collect_sorted_rows(score(docs_df.limit(0), untrained_model)) == []


def test_shape_features_match_expected_values():
    features, blank_features = compute_shape_features(
        pa.array(["Go go go go go NOW!! 42 times.", " "])
    )
    nonzero_features = {
        name: value
        for name, value in zip(FEATURE_NAMES, features, strict=True)
        if value
    }
    single_word_features = dict.fromkeys(
        ["capitalised", "shouted", "closing", "numeric", "letterless"], 1 / 8
    )
    assert nonzero_features == pytest.approx(
        single_word_features
        | {"plain": 5 / 8, "short": 5 / 8, "decorated": 1 / 8, "echoed": 3 / 8}
        | {"repeated_words": 3 / 8, "repeated_phrases": 1 / 6}
        | {"word_length": np.log1p(23 / 8), "length": np.log(9)}
    )
    assert not blank_features.any()


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_pu_learning_recovers_class_prior_and_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 3)) + np.outer(~is_positive, [7, 0, 0])
    model = quality.train(rng.normal(size=(2000, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((model.probabilities(unlabelled) > 0.5) == is_positive) > 0.98


def test_negative_class_risk_stays_non_negative():
    # Each example has its own one-hot feature, so the unbiased risk could decrease without bound.
    features = np.column_stack((np.ones(60), np.eye(60)))
    positives = features[:20]
    unlabelled = features[20:]
    weights = quality.minimise_risk(positives, unlabelled, prior=0.7)
    negative_class_losses = [
        np.logaddexp(0, subset @ weights).mean() for subset in (unlabelled, positives)
    ]
    assert negative_class_losses[0] - 0.7 * negative_class_losses[1] > -0.02


def test_detects_unseen_misspellings_of_insults():
    # Synthetic texts, a third of them with insults injected for the test.
    rng = random.Random(0)

    def make_text(insults: list[str]) -> str:
        return " ".join([generate_prose(rng, 50), *insults, generate_prose(rng, 50)])

    labels = [int(i % 3 == 0) for i in range(300)]
    known_insults = ["nincompoop", "blockhead", "dunderhead"]
    texts = [make_text(rng.choices(known_insults, k=2 * label)) for label in labels]
    model = toxicity.train(
        pa.table({"text": texts, "label": labels, "weight": [1.0] * 300})
    )
    unseen_texts = [
        make_text(["nincompooop", "bl0ckhead", "dunderhed"]),
        make_text(["neighbour", "bookshelf"]),
        "",
    ]
    misspelled_prob, harmless_prob, empty_prob = model.probabilities(
        pa.array(unseen_texts)
    )
    assert misspelled_prob > 0.9 and harmless_prob < 0.1 and empty_prob < 0.1
