"""L2-regularized logistic regression for many rows and few features, using Newton's method.

Card features are ill-conditioned: they always sum to zero, and some cards are very rare. MLlib's
L-BFGS then takes dozens of passes over cached data and can stop before those weights converge. With
about a hundred features the full Hessian is cheap, and a handful of passes reach the minimum. Each
task computes partial sums over its own rows, and only the aggregated result is collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 100


def fit_logistic(
    examples: DataFrame, num_features: int, l2_penalty: float, tolerance: float = 1e-3
) -> np.ndarray:
    """Return the weights minimizing the total log loss plus ``l2_penalty`` times their squared norm.

    Each example has a boolean ``label`` and arrays of feature ``indices`` and ``values``; values at
    the same index are summed. The fit converges when no weight changes by more than ``tolerance``.
    """
    weights = np.zeros(num_features)
    step = np.zeros(num_features)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = _loss_and_derivatives(examples, candidate)
        loss += l2_penalty * candidate @ candidate
        if loss <= best_loss:
            weights, best_loss = candidate, loss
            step = np.linalg.solve(
                hessian + 2 * l2_penalty * np.eye(num_features),
                gradient + 2 * l2_penalty * weights,
            )
        else:
            step /= 2
        if np.abs(step).max() <= tolerance:
            return weights - step
    raise ArithmeticError(f"the fit did not converge in {_MAX_ITERATIONS} passes")


def _loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, gradient and Hessian at ``weights``."""
    num_features = len(weights)
    buffer_size = 1 + num_features + num_features * num_features

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buffer_size)
        for batch in batches:
            index_lists = batch["indices"]
            labels = batch["label"].to_numpy(zero_copy_only=False)
            flat_indices = (
                index_lists.value_parent_indices().to_numpy() * num_features
                + index_lists.flatten().to_numpy()
            )
            values = batch["values"].flatten().to_numpy()
            features = np.bincount(
                flat_indices, values, len(labels) * num_features
            ).reshape(-1, num_features)
            log_odds = features @ weights
            probabilities = np.exp(-np.logaddexp(0, -log_odds))
            sums[0] += np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            sums[1 : 1 + num_features] += (probabilities - labels) @ features
            features *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            sums[1 + num_features :] += (features.T @ features).ravel()
        yield pa.record_batch({"cell": np.arange(buffer_size), "amount": sums})

    partial_sums = examples.select("label", "indices", "values").mapInArrow(
        aggregate_partition, "cell BIGINT, amount DOUBLE"
    )
    cells, amounts = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    totals = np.bincount(cells.to_numpy(), amounts.to_numpy(), buffer_size)
    if not np.isfinite(totals).all():
        raise ValueError("a feature value is infinite or too large to fit")
    return (
        totals[0],
        totals[1 : 1 + num_features],
        totals[1 + num_features :].reshape(num_features, num_features),
    )
