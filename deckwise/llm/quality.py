"""A text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the unlabelled corpus is a mixture of positives and
negatives. Given an estimate of the class prior, the loss on negatives is the corpus loss minus the
positives' contribution, which is estimated from the trusted documents. Training minimises this
unbiased risk but clamps the difference at zero, since a negative value indicates overfitting
(Kiryo et al., 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from deckwise.llm.arrays import from_list_array, to_list_array
from deckwise.llm.frames import map_texts
from deckwise.llm.learning import Adam, sigmoid
from deckwise.llm.sampling import sample_texts
from deckwise.llm.text_shape import FEATURE_NAMES, compute_shape_features

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.3
_TYPICAL_RANGE_QUANTILES = (0.01, 0.99)
_MIN_SPREAD = 0.05
_PRIOR_RISK = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on how far each shape feature lies outside its range in trusted text."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float

    def probabilities(self, shape_features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(
            _build_features(shape_features, self.low, self.high) @ self.weights
        )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
) -> QualityModel:
    """Fit a model on ``(doc_id, text)`` rows, using the ids in ``trusted`` as positives.

    The sample is capped at ``max_rows`` full texts and ``max_bytes``, split evenly between trusted
    documents and the whole corpus. Without trusted documents, every text with words scores 0.5.
    """
    labels = trusted.select("doc_id", lit(True)).union(
        docs.select("doc_id", lit(False))
    )
    sample = sample_texts(docs, labels.toDF("doc_id", "label"), max_rows, max_bytes)

    def extract_features(texts: pa.Array) -> list:
        return [
            to_list_array(
                compute_shape_features(texts).ravel(),
                np.arange(len(texts) + 1) * len(FEATURE_NAMES),
            )
        ]

    feature_table = map_texts(
        sample.select("label", "text"), extract_features, "measures array<double>"
    ).toArrow()
    shape_features = from_list_array(feature_table["measures"])[0].reshape(
        -1, len(FEATURE_NAMES)
    )
    is_trusted = feature_table["label"].to_numpy().astype(bool)
    return train(
        *(np.unique(shape_features[mask], axis=0) for mask in (is_trusted, ~is_trusted))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every ``(doc_id, text)`` row.

    Duplicate rows are kept, and a text that is null or has no words scores 0. Other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> list:
        shape_features = compute_shape_features(texts)
        return [model.probabilities(shape_features) * shape_features.any(axis=1)]

    return map_texts(docs.select("doc_id", "text"), score_batch, "score double")


def train(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Estimate the class prior and minimise the non-negative PU risk on rows of shape features."""
    num_features = positives.shape[1]
    if len(positives) == 0 or len(unlabelled) == 0:
        return QualityModel(
            np.zeros(num_features),
            np.zeros(num_features),
            np.zeros(2 * num_features + 1),
            0.5,
        )
    low, high = np.quantile(positives, _TYPICAL_RANGE_QUANTILES, axis=0)
    positives = _build_features(positives, low, high)
    unlabelled = _build_features(unlabelled, low, high)
    # Prior estimation only needs a correct ranking, which any prior below the true one gives.
    ranking_weights = minimise_risk(positives, unlabelled, prior=0.1)
    prior = estimate_prior(positives @ ranking_weights, unlabelled @ ranking_weights)
    return QualityModel(low, high, minimise_risk(positives, unlabelled, prior), prior)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled data by best-bin estimation (Garg et al., 2021).

    Above a threshold that no negative reaches, the ratio of the two samples' tail fractions equals
    the prior. The threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    thresholds = np.unique(positive_scores)
    samples = (positive_scores, unlabelled_scores)
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(s), thresholds) / len(s) for s in samples
    )
    margin = sum(np.sqrt(np.log(4 / _PRIOR_RISK) / (2 * len(s))) for s in samples)
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1))


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under logistic loss:

    ``prior * R(positives, y=1) + max(0, R(unlabelled, y=0) - prior * R(positives, y=0))``.
    """
    weights = np.zeros(positives.shape[1])
    optimiser = Adam(weights, _LEARNING_RATE)
    for _ in range(_TRAINING_STEPS):
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        gradient = (
            _WEIGHT_DECAY * weights - prior * sigmoid(-positive_logits) @ positives
        ) / len(positive_logits)
        if (
            np.logaddexp(0, unlabelled_logits).mean()
            >= prior * np.logaddexp(0, positive_logits).mean()
        ):
            gradient += sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled_logits)
            gradient -= (
                prior * sigmoid(positive_logits) @ positives / len(positive_logits)
            )
        optimiser.step(gradient)
        # Keep feature weights non-positive: deviating from trusted text must never raise the score.
        np.minimum(weights[1:], 0, out=weights[1:])
    return weights


def _build_features(
    shape_features: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    spread = np.maximum(high - low, _MIN_SPREAD)
    deviations = np.hstack(
        ((low - shape_features) / spread, (shape_features - high) / spread)
    )
    return np.column_stack(
        (np.ones(len(shape_features)), np.tanh(np.maximum(deviations, 0)))
    )
