"""A quality classifier trained by positive-unlabelled (PU) learning on trusted documents and unlabelled text.

If a fraction ``prior`` of the unlabelled text is positive, the loss on its negative part is the loss on all of it minus
``prior`` times the loss on the trusted documents. That estimate is unbiased, but a model can drive it below zero by
overfitting the trusted documents, so it is clipped at zero (Kiryo et al., 2017):

    risk = prior * mean_trusted loss(g) + max(0, mean_all loss(-g) - prior * mean_trusted loss(-g))

With the logistic loss and a linear ``g``, both branches of the maximum are convex, and Newton's method finds the unique
minimum. Training is full-batch: each iteration is one scan of the feature table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import total
from sparkathlon.llm.frames import materialize, text_or_empty
from sparkathlon.llm.text_features import FEATURES, text_features
from sparkathlon.operators.batches import add_parts, reduce_batches, to_matrix

logger = logging.getLogger(__name__)

L2_PENALTY = 3e-4
MAX_STEPS = 40
TOLERANCE = 1e-4
# The line search evaluates all of these Newton step sizes in a single scan.
STEP_SIZES = (2.0, 1.0, 0.5, 0.1)
SCORE_BINS = 1_000
# Overestimating the prior causes false positives, while underestimating it only lowers scores slightly, so bias it low.
PRIOR_STANDARD_ERRORS = 2.0


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per entry of ``FEATURES``, a trailing intercept, and the assumed class prior."""

    weights: np.ndarray
    prior: float
    steps: int = 0
    converged: bool = True

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, given its :func:`extract_features` output."""
        return 1 / (1 + F.exp(-_margin(self.weights, features)))


def extract_features(text_col: str = "text") -> Column:
    """Compute the feature vector of the full text, treating null as empty."""
    return F.arrow_udf(text_features, "array<float>")(text_or_empty(text_col))


def score_quality(
    documents: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return each document's ``doc_id`` and a quality ``score`` from 0 to 1 that depends only on its text.

    ``trusted`` lists the ``doc_id`` of known positive documents; null, duplicate and unknown ids in it are ignored.
    The fraction of positives is estimated unless ``prior`` is given. Null texts are treated as empty and scored
    normally, as are duplicate rows and rows with a null id. If there are no trusted documents, every score is 0.5.
    Other columns are not read.
    Texts are never truncated, so memory use is proportional to text length. Empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    trusted_ids = trusted.select(doc_id, F.lit(True).alias("is_trusted")).distinct()
    examples = documents.select(doc_id, extract_features().alias("features")).join(
        trusted_ids, "doc_id", "left"
    )
    examples = materialize(examples.fillna({"is_trusted": False}))
    return examples.select(
        "doc_id",
        fit_positive_unlabelled(examples, prior)
        .score(F.col("features"))
        .alias("score"),
    )


def fit_positive_unlabelled(
    examples: DataFrame, prior: float | None = None, penalty: float = L2_PENALTY
) -> QualityModel:
    """Minimise the non-negative risk over ``features``. All rows are unlabelled data; ``is_trusted`` flags positives."""
    weights = np.zeros(len(FEATURES) + 1)
    initial_stats = _scan(examples, weights[None])
    if initial_stats is None:
        logger.warning("there is no trusted document to learn from")
        return QualityModel(weights, 0.5)
    prior = estimate_prior(examples, initial_stats[0]) if prior is None else prior
    risk = _NonNegativeRisk.of(initial_stats[0], prior, penalty)
    for step in range(MAX_STEPS):
        direction, predicted_decrease = risk.newton_step()
        if predicted_decrease < TOLERANCE:
            return QualityModel(risk.weights, prior, step)
        candidate_stats = _scan(
            examples, risk.weights + np.outer(STEP_SIZES, direction)
        )
        best = min(
            (_NonNegativeRisk.of(stats, prior, penalty) for stats in candidate_stats),
            key=lambda r: r.values.max(),
        )
        if best.values.max() >= risk.values.max():
            break
        risk = best
    logger.warning(
        "the quality model stopped short of its least risk by about %.2g",
        predicted_decrease,
    )
    return QualityModel(risk.weights, prior, step + 1, converged=False)


@dataclass(frozen=True)
class _LossStats:
    """The mean negative-class loss with its gradient and Hessian: first over all rows, then over trusted rows."""

    weights: np.ndarray
    values: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray
    trusted_mean: np.ndarray


def _scan(
    examples: DataFrame, candidate_weights: np.ndarray
) -> list[_LossStats] | None:
    """Compute loss statistics for each row of ``candidate_weights`` in one pass; return None if no example is trusted."""

    def aggregate_batch(batch: pa.RecordBatch) -> tuple:
        inputs = np.column_stack([to_matrix(batch["features"]), np.ones(len(batch))])
        trusted = inputs[batch["is_trusted"].to_numpy(zero_copy_only=False)]
        partial_sums = []
        for rows in (inputs, trusted):
            margins = candidate_weights @ rows.T
            losses = np.logaddexp(0, margins)
            probabilities = np.exp(margins - losses)
            hessians = np.stack(
                [(rows.T * (p * (1 - p))) @ rows for p in probabilities]
            )
            partial_sums.append(
                (len(rows), losses.sum(axis=1), probabilities @ rows, hessians)
            )
        return (*map(np.array, zip(*partial_sums)), trusted.sum(axis=0))

    sums = reduce_batches(
        examples.select("features", "is_trusted"), aggregate_batch, add_parts
    )
    if sums is None or not sums[0][1]:
        return None
    counts, *loss_sums, trusted_sum = sums
    return [
        _LossStats(
            weights,
            *((stat_sum[:, i].T / counts).T for stat_sum in loss_sums),
            trusted_sum / counts[1],
        )
        for i, weights in enumerate(candidate_weights)
    ]


@dataclass(frozen=True)
class _NonNegativeRisk:
    """The unbiased and clipped branches of the regularised risk. The non-negative risk is their maximum."""

    weights: np.ndarray
    values: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray

    @classmethod
    def of(cls, stats: _LossStats, prior: float, penalty: float) -> _NonNegativeRisk:
        # For the logistic loss, loss(g) = loss(-g) - g.
        weights = stats.weights
        scale = np.array([1, prior])
        return cls(
            weights,
            scale * stats.values
            - prior * stats.trusted_mean @ weights
            + penalty * weights @ weights / 2,
            scale[:, None] * stats.gradients
            - prior * stats.trusted_mean
            + penalty * weights,
            scale[:, None, None] * stats.hessians + penalty * np.eye(len(weights)),
        )

    def newton_step(self) -> tuple[np.ndarray, float]:
        """Return the step that minimises the maximum of the branches' quadratic models, and its predicted decrease."""
        branch_weights = np.linspace((1, 0), (0, 1), 201)
        gradients = branch_weights @ self.gradients
        steps = -np.linalg.solve(
            np.tensordot(branch_weights, self.hessians, 1), gradients[..., None]
        )[..., 0]
        dual = branch_weights @ self.values + (gradients * steps).sum(axis=1) / 2
        return steps[dual.argmax()], self.values.max() - dual.max()


def estimate_prior(examples: DataFrame, initial_stats: _LossStats) -> float:
    """Estimate the fraction of positives among all rows using best bin estimation (Garg et al., 2021).

    A least-squares score separates trusted rows from all rows. Above any threshold, the fraction of all rows is at
    least ``prior`` times the fraction of trusted rows, with equality when only positives remain. The threshold with
    the lowest upper confidence bound on that ratio is selected.
    """
    # The initial weights are all zero, where the Hessian is a quarter of the second moments.
    moments = 4 * initial_stats.hessians[0]
    coefficients = np.linalg.solve(
        moments + 10 * L2_PENALTY * np.eye(len(moments)), initial_stats.trusted_mean
    )
    score = F.greatest(
        F.least(_margin(coefficients, F.col("features")), F.lit(10)), F.lit(0)
    )
    bins = (
        examples.groupBy(F.floor(score * SCORE_BINS))
        .agg(F.count("*"), F.count_if("is_trusted"))
        .collect()
    )

    tail_counts = np.array(sorted(bins, reverse=True), float)[:, 1:].cumsum(axis=0)
    counts = tail_counts[-1]
    tail_fracs = tail_counts[tail_counts[:, 1] > 0] / counts
    all_frac, trusted_frac = tail_fracs[
        ((tail_fracs[:, 0] + (counts**-0.5).sum()) / tail_fracs[:, 1]).argmin()
    ]
    rel_error = np.sqrt(
        (1 - all_frac) / (all_frac * counts[0])
        + (1 - trusted_frac + 1 / counts[1]) / (trusted_frac * counts[1])
    )
    return float(
        all_frac / trusted_frac * max(1 - PRIOR_STANDARD_ERRORS * rel_error, 0.5)
    )


def _margin(weights: np.ndarray, features: Column) -> Column:
    *coefficients, intercept = weights.tolist()
    return (
        total([features[i] * coefficient for i, coefficient in enumerate(coefficients)])
        + intercept
    )
