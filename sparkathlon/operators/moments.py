"""Single-pass mean and covariance of a vector column, with Mahalanobis distance and PCA derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.operators.aggregates import Aggregate, aggregate_groups
from sparkathlon.operators.batches import (
    reduce_batches,
    map_vectors,
    merge_by_key,
    group_indices_by_key,
    deterministic_matmul,
    to_matrix,
)

COVARIANCE_RIDGE = 1e-6


@dataclass(frozen=True)
class Moments:
    """Total weight, mean and scatter matrix (the sum of outer products of deviations from the mean)."""

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def empty(num_features: int) -> Moments:
        return Moments(
            0.0, np.zeros(num_features), np.zeros((num_features, num_features))
        )

    @staticmethod
    def of(matrix: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        """Compute the moments of a matrix's rows. Shifting by the first row gives constant columns exactly 0 variance."""
        weights = np.ones(len(matrix)) if weights is None else weights
        count = float(weights.sum())
        if count == 0:
            return Moments.empty(matrix.shape[1])
        shifted = matrix - matrix[0]
        shifted_mean = weights @ shifted / count
        centred = shifted - shifted_mean
        return Moments(count, matrix[0] + shifted_mean, (centred.T * weights) @ centred)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count)
        )
        return Moments(count, self.mean + delta * (other.count / count), scatter)

    def covariance(self, ddof: int = 1) -> np.ndarray:
        """Return the sample covariance, or the population covariance with ``ddof=0``; zeros if ``count <= ddof``."""
        return (
            self.scatter / (self.count - ddof)
            if self.count > ddof
            else np.zeros_like(self.scatter)
        )

    def deviations(self) -> np.ndarray:
        """Return the population standard deviation of each dimension, using 1 for constant dimensions."""
        stddevs = np.sqrt(np.diag(self.covariance(ddof=0)))
        return np.where(stddevs > 0, stddevs, 1.0)

    def only(self, indices: np.ndarray) -> Moments:
        """Return the moments restricted to the dimensions in ``indices``."""
        return Moments(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )


def collect_grouped_moments(
    df: DataFrame,
    group: ColumnOrName,
    vector: ColumnOrName,
    weight: ColumnOrName | None = None,
) -> dict[object, Moments]:
    """Collect the moments of non-null vectors for each value of a low-cardinality key, such as fold or class."""

    def summarise(batch: pa.RecordBatch) -> dict[object, Moments]:
        matrix = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        return {
            key: Moments.of(matrix[indices], weights[indices])
            for key, indices in group_indices_by_key(batch["group"])
        }

    weight_col = F.lit(1.0) if weight is None else as_column(weight).cast("double")
    input_df = df.select(
        as_column(group).alias("group"),
        as_column(vector).alias("vector"),
        weight_col.alias("weight"),
    )
    return reduce_batches(input_df, summarise, merge_by_key(Moments.merge)) or {}


def moments_per_group(
    df: DataFrame, keys: Sequence[str], vector: ColumnOrName
) -> DataFrame:
    """Compute the ``count``, ``mean`` and sample ``covariance`` of non-null vectors for any number of groups."""

    def to_tuple(moments: Moments) -> tuple:
        return moments.count, moments.mean, moments.scatter

    moments_agg = Aggregate(
        lambda batch: to_tuple(Moments.of(to_matrix(batch["_vector"]))),
        lambda left, right: to_tuple(Moments(*left).merge(Moments(*right))),
        lambda summary: (
            int(summary[0]),
            summary[1].tolist(),
            Moments(*summary).covariance().tolist(),
        ),
        "count bigint, mean array<double>, covariance array<array<double>>",
    )
    return aggregate_groups(
        df.select(*keys, as_column(vector).alias("_vector")), keys, moments_agg
    )


def vector_moments(
    df: DataFrame,
    vector: ColumnOrName,
    num_features: int,
    weight: ColumnOrName | None = None,
) -> Moments:
    """Compute the moments of a column of non-null vectors of length ``num_features``."""
    return collect_grouped_moments(df, F.lit(0), vector, weight).get(
        0, Moments.empty(num_features)
    )


def mahalanobis(
    vector: ColumnOrName, moments: Moments, ridge: float = COVARIANCE_RIDGE
) -> Column:
    """Compute the Mahalanobis distance from the mean, with ``ridge`` added to the sample covariance's diagonal."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance())
    whitening_matrix = eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + ridge)
    mean = moments.mean
    return map_vectors(
        lambda rows: np.linalg.norm(
            deterministic_matmul(rows - mean, whitening_matrix), axis=1
        ),
        vector,
        "double",
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. The columns of ``axes`` are the unit-length directions of greatest variance."""

    mean: np.ndarray
    axes: np.ndarray
    explained_share: float | None

    @staticmethod
    def of(moments: Moments, num_components: int) -> PrincipalComponents:
        """Fit the top ``num_components`` components, each signed so that its largest absolute loading is positive."""
        eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter)
        eigenvalues = np.maximum(eigenvalues[::-1], 0)
        eigenvectors = eigenvectors[:, ::-1][:, :num_components]
        signs = np.sign(
            eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(num_components)]
        )
        explained_variance_ratio = (
            float(eigenvalues[:num_components].sum() / eigenvalues.sum())
            if eigenvalues.sum()
            else None
        )
        return PrincipalComponents(
            moments.mean, eigenvectors * signs, explained_variance_ratio
        )

    def project(self, vector: ColumnOrName) -> Column:
        """Centre the vector and project it onto the principal components."""
        return map_vectors(
            lambda rows: deterministic_matmul(rows - self.mean, self.axes),
            vector,
            "array<double>",
        )

    def residual(self, vector: ColumnOrName) -> Column:
        """Compute the reconstruction error: the Euclidean distance between the vector and its PCA reconstruction."""
        residual_projection = np.eye(len(self.mean)) - self.axes @ self.axes.T
        return map_vectors(
            lambda rows: np.linalg.norm(
                deterministic_matmul(rows - self.mean, residual_projection), axis=1
            ),
            vector,
            "double",
        )
