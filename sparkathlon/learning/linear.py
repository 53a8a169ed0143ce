"""Linear models solved in closed form from moments, so fitting any number of targets takes a single scan."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.functions.numeric import finite_or_null, total
from sparkathlon.functions.vectors import array_sum
from sparkathlon.learning.features import FEATURES_COL
from sparkathlon.operators.batches import map_vectors, deterministic_matmul
from sparkathlon.operators.moments import Moments
from sparkathlon.runtime import materialize
from sparkathlon.sources.json_files import read_json, write_json

logger = logging.getLogger(__name__)

MAX_IRLS_ITERATIONS = 50
# IRLS stops once the relative improvement in mean absolute error falls below this threshold.
MIN_IMPROVEMENT = 2e-3
# Floor on residuals when computing IRLS weights, as a fraction of the target's standard deviation.
MIN_RESIDUAL = 0.02


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one column of ``weights`` and one intercept per target."""

    weights: np.ndarray
    intercepts: np.ndarray

    @staticmethod
    def solve(moments: Moments, targets: int = 1, ridge: float = 0.0) -> LinearModel:
        """Solve least squares from the moments of vectors containing the inputs followed by the targets.

        ``ridge`` is the L2 penalty added to the sum of squared errors; intercepts are not penalised. Constant
        inputs get weight 0, and collinear inputs share their weight.
        """
        num_inputs = len(moments.mean) - targets
        gram = moments.scatter[:num_inputs, :num_inputs] + ridge * np.eye(num_inputs)
        scales = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))[
            :, None
        ]
        cross_scatter = moments.scatter[:num_inputs, num_inputs:]
        weights = (
            np.linalg.lstsq(
                gram / scales / scales.T, cross_scatter / scales, rcond=1e-12
            )[0]
            / scales
        )
        return LinearModel(
            weights, moments.mean[num_inputs:] - moments.mean[:num_inputs] @ weights
        )

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Return predictions for a NumPy matrix, with one column per target."""
        return deterministic_matmul(rows, self.weights) + self.intercepts

    def predict(self, vector: ColumnOrName) -> Column:
        """Return an array column with one prediction per target."""
        return map_vectors(self.apply, vector, "array<double>")

    def expression(self, inputs: list[Column]) -> Column:
        """Return the first target's prediction as a native Spark expression over a few input columns."""
        terms = (
            value * weight for value, weight in zip(inputs, self.weights[:, 0].tolist())
        )
        return total(terms) + float(self.intercepts[0])

    def of_features(self) -> Column:
        """Predict the first target from the MLlib ``features`` column without densifying sparse vectors."""
        vector = F.unwrap_udt(FEATURES_COL)
        indices = F.coalesce(
            vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
        )
        weights = constant(self.weights[:, 0].tolist(), "array<double>")
        terms = F.zip_with(
            indices,
            vector["values"],
            lambda index, value: F.zeroifnull(F.get(weights, index)) * value,
        )
        return array_sum(terms) + float(self.intercepts[0])


def fit_lad_regression(
    train_df: DataFrame, target: ColumnOrName, ridge: float
) -> LinearModel:
    """Fit least absolute deviations regression on ``features`` using iteratively reweighted least squares (IRLS).

    Each row is weighted by the inverse of its absolute residual from the previous iteration.
    """
    labelled_df = materialize(
        train_df.select(FEATURES_COL, as_column(target).cast("double").alias("label"))
    )
    count, mean, stddev = labelled_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not stddev:
        return LinearModel(np.zeros((0, 1)), np.array([mean or 0.0]))
    estimator = LinearRegression(
        regParam=ridge * stddev / count, standardization=False, weightCol="weight"
    )
    weight, prev_mae = F.lit(1.0), math.inf
    for _ in range(MAX_IRLS_ITERATIONS):
        fitted = estimator.fit(labelled_df.withColumn("weight", weight))
        model = LinearModel(
            fitted.coefficients.toArray()[:, None], np.array([fitted.intercept])
        )
        residual = F.abs(F.col("label") - model.of_features())
        mae = labelled_df.agg(F.avg(residual)).first()[0]
        if mae >= (1 - MIN_IMPROVEMENT) * prev_mae:
            return model
        weight = 1 / F.greatest(residual, F.lit(MIN_RESIDUAL * stddev))
        prev_mae = mae
    logger.warning(
        "the absolute error was still falling after %d reweightings",
        MAX_IRLS_ITERATIONS,
    )
    return model


@dataclass(frozen=True)
class StoredModel:
    """A linear model over standardised columns that is persisted as JSON."""

    inputs: list[str]
    means: list[float]
    variances: list[float]
    weights: list[float]
    intercept: float

    def __post_init__(self):
        if (
            len(
                {
                    len(self.inputs),
                    len(self.means),
                    len(self.variances),
                    len(self.weights),
                }
            )
            > 1
        ):
            raise ValueError(
                "a stored model needs one mean, variance and weight for each input"
            )
        if min(self.variances) <= 0:
            raise ValueError("a stored model's variances must be positive")

    @staticmethod
    def load(spark: SparkSession, path: str) -> StoredModel:
        return StoredModel(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    def score(self, values: list[Column] | None = None) -> Column:
        """Score the input columns, or ``values`` if given. Null and non-finite values contribute zero."""
        features = zip(
            values or self.inputs,
            self.means,
            map(math.sqrt, self.variances),
            self.weights,
        )
        terms = (
            weight * (finite_or_null(value) - mean) / stddev
            for value, mean, stddev, weight in features
        )
        return total([F.lit(float(self.intercept)), *map(F.zeroifnull, terms)])

    def nearest_point_scoring(self, target: ColumnOrName) -> Column:
        """Project the inputs, in their original units, onto the hyperplane where the score equals ``target``."""
        normal = np.array(self.weights) / np.sqrt(self.variances)
        step = (as_column(target) - self.score()) / float(normal @ normal)
        return F.array(
            *(
                F.col(name) + step * float(slope)
                for name, slope in zip(self.inputs, normal)
            )
        )
