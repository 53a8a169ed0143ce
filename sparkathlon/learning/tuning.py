"""Cross-validated grid search for linear models in two scans, regardless of grid size or number of folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.numeric import clip
from sparkathlon.learning.linear import LinearModel
from sparkathlon.operators.moments import Moments, collect_grouped_moments

# Keeps exp() of a log-scale prediction finite and positive for any input.
LOG_LIMIT = 100.0


def clipped_exp(log_prediction: Column) -> Column:
    """Exponentiate a log-scale prediction, clipping it first so the result is finite and positive."""
    return F.exp(clip(log_prediction, -LOG_LIMIT, LOG_LIMIT))


@dataclass(frozen=True)
class RidgeParams:
    """Ridge hyperparameters: the L2 penalty and whether to log-transform the target."""

    ridge: float
    logarithmic: bool

    def __str__(self) -> str:
        return f"ridge={self.ridge:g}, target={'log' if self.logarithmic else 'plain'}"

    def in_target_units(self, prediction: Column) -> Column:
        return clipped_exp(prediction) if self.logarithmic else prediction


@dataclass(frozen=True)
class FoldMoments:
    """Per-fold moments of the features, target and log target, sufficient to fit a model on any subset of folds."""

    folds: list[Moments]

    @staticmethod
    def of(
        df: DataFrame, vector: str, target: str, num_features: int, num_folds: int
    ) -> FoldMoments:
        """Compute per-fold moments in one scan. Rows must have a ``fold`` and a positive target."""
        moments_by_fold = collect_grouped_moments(
            df, "fold", F.concat(vector, F.array(target, F.log(target)))
        )
        return FoldMoments(
            [
                moments_by_fold.get(fold, Moments.empty(num_features + 2))
                for fold in range(num_folds)
            ]
        )

    def fit(self, params: RidgeParams, without: int | None = None) -> LinearModel:
        """Fit a model on all folds, optionally holding out the fold ``without``."""
        moments = reduce(
            Moments.merge,
            (
                fold_moments
                for fold, fold_moments in enumerate(self.folds)
                if fold != without
            ),
        )
        joint_model = LinearModel.solve(moments, targets=2, ridge=params.ridge)
        target_indices = [int(params.logarithmic)]
        return LinearModel(
            joint_model.weights[:, target_indices],
            joint_model.intercepts[target_indices],
        )

    def estimate(self, params: RidgeParams, vector: ColumnOrName) -> Column:
        """Predict the target with a model refitted on all folds using ``params``."""
        return params.in_target_units(self.fit(params).predict(vector)[0])

    def fold_errors(
        self, df: DataFrame, vector: str, target: str, grid: Sequence[RidgeParams]
    ) -> list[list[float | None]]:
        """Return the mean absolute error on each held-out fold for every parameter set in ``grid``."""
        folds = range(len(self.folds))
        raw_predictions = F.col("_fitted")
        models = [self.fit(params, without=fold) for params in grid for fold in folds]
        stacked_model = LinearModel(
            np.hstack([model.weights for model in models]),
            np.hstack([model.intercepts for model in models]),
        )
        predictions = (
            params.in_target_units(raw_predictions[F.col("fold") + i * len(folds)])
            for i, params in enumerate(grid)
        )
        errors = F.array(
            *(F.avg(F.abs(prediction - F.col(target))) for prediction in predictions)
        )
        errors_by_fold = dict(
            df.withColumn("_fitted", stacked_model.predict(vector))
            .groupBy("fold")
            .agg(errors)
            .collect()
        )
        return [
            [
                errors_by_fold[fold][i] if fold in errors_by_fold else None
                for fold in folds
            ]
            for i in range(len(grid))
        ]
