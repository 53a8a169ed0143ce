"""A multilayer perceptron (MLP) with one ReLU hidden layer, trained to minimise squared error over all rows.

Gradient descent would need thousands of scans. Levenberg-Marquardt (damped Gauss-Newton) needs only a few, since each
scan also accumulates an approximate Hessian. This is practical for networks with up to a few thousand weights.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.hashing import DEFAULT_SEED
from sparkathlon.functions.numeric import finite_or_null
from sparkathlon.operators.batches import (
    add_parts,
    reduce_batches,
    map_vectors,
    deterministic_matmul,
    to_matrix,
)
from sparkathlon.runtime import materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 60
MIN_IMPROVEMENT = 1e-3
# L2 penalty coefficient, relative to the sum of squared errors on the standardised target.
WEIGHT_PENALTY = 3.0


@dataclass(frozen=True)
class MLPModel:
    """A single-hidden-layer MLP regressor.

    ``weights`` is a flat array of the hidden layer's weights followed by the output layer's, including biases.
    ``mean`` and ``deviation`` are the target's mean and standard deviation.
    """

    weights: np.ndarray
    units: int
    mean: float
    deviation: float

    def _layers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ones = np.ones((len(rows), 1))
        inputs = np.hstack([rows, ones])
        hidden_weights = self.weights[: -self.units - 1].reshape(-1, self.units)
        hidden = np.hstack(
            [np.maximum(deterministic_matmul(inputs, hidden_weights), 0), ones]
        )
        return (
            inputs,
            hidden,
            deterministic_matmul(hidden, self.weights[-self.units - 1 :, None])[:, 0],
        )

    def summarise(self, batch: pa.RecordBatch) -> tuple:
        """Return a batch's sum of squared errors and its Gauss-Newton normal equation terms, ``J^T r`` and ``J^T J``."""
        inputs, hidden, outputs = self._layers(to_matrix(batch["inputs"]))
        residuals = (batch["target"].to_numpy() - self.mean) / self.deviation - outputs
        hidden_grads = (hidden[:, :-1] > 0) * self.weights[-self.units - 1 : -1]
        jacobian = np.hstack(
            [
                (inputs[:, :, None] * hidden_grads[:, None]).reshape(len(inputs), -1),
                hidden,
            ]
        )
        return residuals @ residuals, residuals @ jacobian, jacobian.T @ jacobian

    def predict(self, inputs: ColumnOrName) -> Column:
        """Return the prediction in the target's original units."""
        return map_vectors(
            lambda rows: self.mean + self.deviation * self._layers(rows)[2],
            inputs,
            "double",
        )


def fit_mlp(
    train_df: DataFrame,
    inputs: ColumnOrName,
    num_features: int,
    target: ColumnOrName,
    units: int,
    seed: int = DEFAULT_SEED,
) -> MLPModel:
    """Fit an MLP on the rows where ``target`` is finite.

    ``inputs`` must be a standardised array of length ``num_features`` with no missing values.
    """
    labelled_df = materialize(
        train_df.select(
            as_column(inputs).alias("inputs"), finite_or_null(target).alias("target")
        ).dropna()
    )
    count, mean, stddev = labelled_df.agg(
        F.count("*"), F.avg("target"), F.stddev_pop("target")
    ).first()
    hidden_weights = np.random.default_rng(seed).normal(
        0, units**-0.25, (num_features + 1) * units
    )
    best = candidate = MLPModel(
        np.append(hidden_weights, np.zeros(units + 1)),
        units,
        mean or 0.0,
        stddev or 1.0,
    )
    best_loss, damping = np.inf, 0.01 * count
    for _ in range(MAX_ITERATIONS if stddev else 0):
        sse, *normal_equations = reduce_batches(
            labelled_df, candidate.summarise, add_parts
        )
        loss = sse + WEIGHT_PENALTY * candidate.weights @ candidate.weights
        has_converged = abs(best_loss - loss) < MIN_IMPROVEMENT * count
        if loss < best_loss:
            best, best_loss, (neg_gradient, hessian) = candidate, loss, normal_equations
        if has_converged:
            return best
        damping *= 0.5 if best is candidate else 8
        damped_hessian = hessian + (WEIGHT_PENALTY + damping) * np.eye(
            len(neg_gradient)
        )
        candidate = replace(
            best,
            weights=best.weights
            + np.linalg.solve(
                damped_hessian, neg_gradient - WEIGHT_PENALTY * best.weights
            ),
        )
    if stddev:
        logger.warning("the network was still improving after %d steps", MAX_ITERATIONS)
    return best
