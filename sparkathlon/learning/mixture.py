"""Gaussian and linear regression mixtures, fitted by expectation-maximisation (EM) with one scan per iteration.

Both component types are estimated from moments weighted by each row's membership probability. MLlib's GaussianMixture
is not used because it initialises from random rows, allows covariances to collapse and does not expose densities.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.learning.kmeans import fit_kmeans, nearest_centres, squared_norms
from sparkathlon.learning.linear import LinearModel
from sparkathlon.operators.batches import (
    reduce_batches,
    map_vectors,
    deterministic_matmul,
    to_matrix,
)
from sparkathlon.operators.moments import COVARIANCE_RIDGE, Moments, vector_moments
from sparkathlon.runtime import materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100
MIN_IMPROVEMENT = 1e-3


def _expectation_step(
    points: DataFrame, evaluate: Callable[[np.ndarray], tuple]
) -> tuple[float, list[Moments]]:
    """Compute the mean log density and each component's membership-weighted moments in one scan.

    ``evaluate`` maps a matrix of rows to their membership probabilities and log densities.
    """

    def summarise(batch: pa.RecordBatch) -> tuple[float, list[Moments]]:
        rows = to_matrix(batch["vector"])
        memberships, log_densities = evaluate(rows)
        return log_densities.sum(), [
            Moments.of(rows, weights) for weights in memberships.T
        ]

    def merge(left: tuple, right: tuple) -> tuple[float, list[Moments]]:
        return left[0] + right[0], list(map(Moments.merge, left[1], right[1]))

    log_likelihood, components = reduce_batches(points, summarise, merge)
    return log_likelihood / sum(component.count for component in components), components


def _normal_log_density(deviations: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances = np.maximum(variances, 0) + COVARIANCE_RIDGE
    sq_mahalanobis = squared_norms(
        deterministic_matmul(deviations, eigenvectors / np.sqrt(variances))
    )
    return -(np.log(2 * np.pi * variances).sum() + sq_mahalanobis) / 2


@dataclass(frozen=True)
class _Mixture:
    components: list[Moments]

    def _component_log_density(self, index: int, rows: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _improved(self, points: DataFrame) -> Self:
        """Run EM until the mean log density improves by less than ``MIN_IMPROVEMENT`` and return the fitted mixture."""
        model, prev_log_density = self, -np.inf
        for _ in range(MAX_ITERATIONS):
            log_density, components = _expectation_step(points, model.evaluate)
            model = replace(model, components=components)
            if log_density - prev_log_density < MIN_IMPROVEMENT:
                break
            prev_log_density = log_density
        else:
            logger.warning(
                "the mixture was still improving after %d steps", MAX_ITERATIONS
            )
        return model

    def evaluate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's membership probabilities and log density."""
        total_count = sum(component.count for component in self.components)
        log_joint = np.full((len(rows), len(self.components)), -np.inf)
        for index, component in enumerate(self.components):
            if component.count:
                log_joint[:, index] = np.log(
                    component.count / total_count
                ) + self._component_log_density(index, rows)
        log_max = log_joint.max(axis=1, keepdims=True)
        scaled_joint = np.exp(log_joint - log_max)
        return scaled_joint / scaled_joint.sum(axis=1, keepdims=True), log_max[
            :, 0
        ] + np.log(scaled_joint.sum(axis=1))

    def memberships(self, vector: ColumnOrName) -> Column:
        """Return the vector's posterior probability for each component."""
        return map_vectors(lambda rows: self.evaluate(rows)[0], vector, "array<double>")

    def log_density(self, vector: ColumnOrName) -> Column:
        """Return the natural logarithm of the mixture's density at the vector."""
        return map_vectors(lambda rows: self.evaluate(rows)[1], vector, "double")


@dataclass(frozen=True)
class GaussianMixture(_Mixture):
    """A Gaussian mixture model with full covariance matrices."""

    @staticmethod
    def fit(
        df: DataFrame, key: str, vector: ColumnOrName, num_features: int, k: int
    ) -> GaussianMixture:
        """Fit k components to vectors of length ``num_features``, initialising with k-means."""
        points = materialize(df.select(key, as_column(vector).alias("vector")))
        centres = fit_kmeans(points, key, "vector", k, max_steps=0)
        if not len(centres):
            return GaussianMixture(
                [Moments(1.0, np.zeros(num_features), np.eye(num_features))] * k
            )
        _, components = _expectation_step(
            points,
            lambda rows: (
                np.eye(k)[nearest_centres(rows, centres)],
                np.zeros(len(rows)),
            ),
        )
        return GaussianMixture(components)._improved(points)

    def _component_log_density(self, index: int, rows: np.ndarray) -> np.ndarray:
        component = self.components[index]
        return _normal_log_density(rows - component.mean, component.covariance(ddof=0))


@dataclass(frozen=True)
class RegressionMixture(_Mixture):
    """A mixture of linear regressions on shared targets, each with its own inputs and noise covariance.

    Memberships give the probability that each regression generated a row.
    """

    inputs: list[np.ndarray]
    targets: np.ndarray

    @staticmethod
    def vector(inputs: list[list[ColumnOrName]], targets: list[ColumnOrName]) -> Column:
        """Assemble the mixture's input vector: each component's inputs, followed by the targets."""
        return F.array(*(column for group in inputs for column in group), *targets)

    @staticmethod
    def fit(
        df: DataFrame, inputs: list[list[ColumnOrName]], targets: list[ColumnOrName]
    ) -> RegressionMixture:
        """Fit one component per list in ``inputs``, initialising each from a fit to all rows. Values must be finite."""
        end_offsets = np.cumsum([len(group) for group in (*inputs, targets)])
        *input_indices, target_indices = np.split(
            np.arange(end_offsets[-1]), end_offsets[:-1]
        )
        points = materialize(
            df.select(RegressionMixture.vector(inputs, targets).alias("vector"))
        )
        global_moments = vector_moments(points, "vector", end_offsets[-1])
        initial_model = RegressionMixture(
            [global_moments] * len(inputs), input_indices, target_indices
        )
        return (
            initial_model._improved(points) if global_moments.count else initial_model
        )

    def _component_log_density(self, index: int, rows: np.ndarray) -> np.ndarray:
        moments = self.components[index].only(
            np.concatenate([self.inputs[index], self.targets])
        )
        model = LinearModel.solve(moments, len(self.targets))
        residual_transform = np.vstack([-model.weights, np.eye(len(self.targets))])
        noise_cov = (
            residual_transform.T @ moments.covariance(ddof=0) @ residual_transform
        )
        return _normal_log_density(
            rows[:, self.targets] - model.apply(rows[:, self.inputs[index]]), noise_cov
        )
