"""A support vector classifier with an RBF kernel, trained on all rows without materialising the full kernel matrix.

The decision function is a kernel expansion over a bounded number of *landmarks*, fitted in the primal by Newton's
method with a smoothed hinge loss (Chapelle, 2007). Each scan aggregates the gradient and Hessian over all rows. The
exact model depends only on rows on or inside the margin, so each stage samples its landmarks from the previous stage's
support vectors and reduces the smoothing. With no more support vectors than landmarks, the fit approaches the exact one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.hashing import random_bits
from sparkathlon.learning.kmeans import squared_distances, squared_norms
from sparkathlon.operators.batches import (
    add_parts,
    reduce_batches,
    map_vectors,
    row_chunks,
    deterministic_matmul,
    to_matrix,
)
from sparkathlon.runtime import materialize, choose_num_partitions

logger = logging.getLogger(__name__)

NUM_LANDMARKS = 1_024
# Per stage: the fraction of landmarks to use, and the half-width of the hinge's smoothed region around the margin.
TRAINING_SCHEDULE = ((0.25, 0.5), (1.0, 0.2), (1.0, 0.05))
MAX_SCANS = 40
# A stage converges when the Newton step's predicted improvement is below this fraction of the objective.
MIN_IMPROVEMENT = 1e-3
LINE_SEARCH_STEPS = 0.7 ** np.arange(24)
TASK_ROWS = (4_000, 500_000)
# Keeps the kernel matrix invertible when landmarks are near-duplicates.
JITTER = 1e-7


@dataclass(frozen=True)
class KernelMachine:
    """The decision function sum(weight * exp(-gamma * squared distance to landmark)). The last weight is the intercept."""

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray

    def terms(self, rows: np.ndarray) -> np.ndarray:
        """Return the design matrix: one kernel column per landmark, followed by a column of ones for the intercept."""
        return np.column_stack(
            [
                np.exp(-self.gamma * squared_distances(rows, self.landmarks)),
                np.ones(len(rows)),
            ]
        )

    def score(self, vector: ColumnOrName) -> Column:
        """Compute the decision value. Equal vectors get exactly the same score."""
        if not len(self.landmarks):
            return F.lit(float(self.weights[-1]))

        def score_chunk(rows: np.ndarray) -> np.ndarray:
            squared_norm_sums = squared_norms(rows)[:, None] + squared_norms(
                self.landmarks
            )
            kernels = np.exp(
                -self.gamma
                * np.maximum(
                    squared_norm_sums
                    - 2 * deterministic_matmul(rows, self.landmarks.T),
                    0,
                )
            )
            return (np.nan_to_num(kernels) * self.weights[:-1]).sum(
                axis=1
            ) + self.weights[-1]

        def score_batch(rows: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    score_chunk(rows[chunk])
                    for chunk in row_chunks(len(rows), len(self.weights))
                ]
            )

        return map_vectors(score_batch, vector, "double")


def fit_kernel_classifier(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    label: ColumnOrName,
    gamma: float,
    cost: float = 1.0,
    landmarks: int = NUM_LANDMARKS,
) -> KernelMachine:
    """Minimise half the squared norm plus ``cost`` times the summed hinge loss; the intercept is not penalised.

    ``label`` is 1 or -1, and rows with a null label are skipped. With a single class the model always scores that
    label, and with no rows it scores -1. ``landmarks`` limits the model size, not the number of training rows.
    """
    train_df = df.select(
        key,
        as_column(vector).alias("vector"),
        as_column(label).cast("double").alias("sign"),
    )
    train_df = train_df.filter(F.isnotnull("sign"))
    num_rows, min_label, max_label = train_df.agg(
        F.count("*"), F.min("sign"), F.max("sign")
    ).first()
    if min_label == max_label:
        return KernelMachine(gamma, np.zeros((0, 0)), np.array([min_label or -1.0]))
    train_df = materialize(
        train_df.repartition(
            choose_num_partitions(df.sparkSession, num_rows, *TASK_ROWS), key
        ).drop(key)
    )
    model = KernelMachine(gamma, np.zeros((0, 0)), np.zeros(1))
    for fraction, smoothing in TRAINING_SCHEDULE:
        is_outside_margin = F.col("sign") * model.score("vector") > 1 + 3 * smoothing
        candidates = (
            train_df.filter(~is_outside_margin)
            .select("vector")
            .distinct()
            .orderBy(random_bits("landmarks", "vector"))
        )
        sampled_landmarks = to_matrix(
            candidates.limit(max(int(fraction * landmarks), 1)).toArrow()["vector"]
        )
        model = _run_newton(
            train_df, _project_to_landmarks(model, sampled_landmarks), cost, smoothing
        )
    return model


def _project_to_landmarks(model: KernelMachine, landmarks: np.ndarray) -> KernelMachine:
    """Return a model over the new ``landmarks`` that matches the decision values of ``model`` at each of them."""
    projected = KernelMachine(model.gamma, landmarks, np.zeros(len(landmarks) + 1))
    if not len(model.landmarks):
        return projected
    targets = model.terms(landmarks)[:, :-1] @ model.weights[:-1]
    return replace(
        projected,
        weights=np.append(
            np.linalg.solve(_penalty_matrix(projected)[:-1, :-1], targets),
            model.weights[-1],
        ),
    )


def _penalty_matrix(model: KernelMachine) -> np.ndarray:
    return np.pad(model.terms(model.landmarks)[:, :-1], (0, 1)) + JITTER * np.eye(
        len(model.weights)
    )


def _scan(
    train_df: DataFrame,
    model: KernelMachine,
    trial_weights: np.ndarray,
    smoothing: float,
) -> tuple:
    """Return the total loss for each column of ``trial_weights``, plus the negative gradient and Hessian of the first."""

    def aggregate_chunk(chunk: pa.RecordBatch) -> tuple:
        signed_features = (
            model.terms(to_matrix(chunk["vector"])) * chunk["sign"].to_numpy()[:, None]
        )
        violations = 1 + smoothing - signed_features @ trial_weights
        slopes = np.clip(violations / (2 * smoothing), 0, 1)
        quadratic_rows = signed_features[(slopes[:, 0] > 0) & (slopes[:, 0] < 1)]
        losses = (slopes * (violations - smoothing * slopes)).sum(axis=0)
        return (
            losses,
            slopes[:, 0] @ signed_features,
            quadratic_rows.T @ quadratic_rows / (2 * smoothing),
        )

    def aggregate_batch(batch: pa.RecordBatch) -> tuple:
        return reduce(
            add_parts,
            (
                aggregate_chunk(batch[chunk])
                for chunk in row_chunks(len(batch), len(trial_weights))
            ),
        )

    return reduce_batches(train_df, aggregate_batch, add_parts, fan_in=8)


def _run_newton(
    train_df: DataFrame, model: KernelMachine, cost: float, smoothing: float
) -> KernelMachine:
    """Run Newton's method. Each scan doubles as a line search, and is repeated if a shorter step is clearly better."""
    penalty = _penalty_matrix(model)
    weights = model.weights
    step = np.zeros_like(model.weights)
    for _ in range(MAX_SCANS):
        trial_weights = weights[:, None] + step[:, None] * (
            LINE_SEARCH_STEPS if step.any() else 1
        )
        losses, neg_loss_gradient, hessian = _scan(
            train_df, model, trial_weights, smoothing
        )
        objectives = (trial_weights * (penalty @ trial_weights)).sum(
            axis=0
        ) / 2 + cost * losses
        if objectives.argmin() > 1:
            weights = trial_weights[:, objectives.argmin()]
            step = np.zeros_like(step)
            continue
        weights = trial_weights[:, 0]
        neg_gradient = cost * neg_loss_gradient - penalty @ weights
        # Damp the intercept, which has no curvature when no row falls in the quadratic region of the loss.
        hessian[-1, -1] += 1
        step = np.linalg.solve(penalty + cost * hessian, neg_gradient)
        if step @ neg_gradient <= MIN_IMPROVEMENT * objectives[0]:
            break
    else:
        logger.warning(
            "the kernel classifier was still improving after %d scans", MAX_SCANS
        )
    return replace(model, weights=weights)
