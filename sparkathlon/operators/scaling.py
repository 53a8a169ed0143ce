"""Imputation and feature scaling with statistics that are fitted once and applied consistently to every split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.functions.numeric import finite_or_null, flag
from sparkathlon.operators.quantiles import compute_medians
from sparkathlon.operators.statistics import ColumnStats, compute_column_stats

SAMPLE_EPSILON = 1e-6


def _rescale(value: ColumnOrName, offset: float | None, scale: float | None) -> Column:
    if offset is None or scale is None:
        return F.lit(None).cast("double")
    return (as_column(value) - offset) / (scale or 1.0)


def z_score(value: ColumnOrName, stats: ColumnStats) -> Column:
    """Compute (value - mean) / population standard deviation, dividing by 1 if the standard deviation is 0."""
    return _rescale(value, stats.mean, stats.deviation)


def sample_z_score(value: ColumnOrName, stats: ColumnStats) -> Column:
    """Compute (value - mean) / (sample standard deviation + 1e-6); null if fitted on fewer than two values."""
    scale = (
        None
        if stats.sample_deviation is None
        else stats.sample_deviation + SAMPLE_EPSILON
    )
    return _rescale(value, stats.mean, scale)


def min_max_scale(value: ColumnOrName, stats: ColumnStats) -> Column:
    """Compute (value - min) / (max - min), dividing by 1 if they are equal. Unseen values may fall outside [0, 1]."""
    return _rescale(
        value, stats.minimum, stats.maximum - stats.minimum if stats.count else None
    )


def vector_z_scores(train_df: DataFrame, vector_col: str, dim: int) -> Column:
    """Standardise each dimension of an array column using statistics from ``train_df``. Null elements become 0."""
    stats = compute_column_stats(train_df, [F.get(vector_col, i) for i in range(dim)])
    scaling_params = constant(
        [[dim_stats.mean or 0.0, dim_stats.deviation or 1.0] for dim_stats in stats],
        "array<array<double>>",
    )
    return F.zip_with(
        vector_col,
        scaling_params,
        lambda value, params: F.zeroifnull((value - params[0]) / params[1]),
    )


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, object], indicator: str | None = None
) -> DataFrame:
    """Replace nulls with each column's fill value. ``indicator`` names an array column that flags the original nulls.

    Unlike ``fillna``, this widens an integer column to hold a fractional fill value, and filling with None is a no-op.
    """
    columns = {
        name: F.coalesce(name, F.lit(fill_value))
        for name, fill_value in fill_values.items()
    }
    if indicator:
        columns[indicator] = F.array(*(flag(F.isnull(name)) for name in fill_values))
    return df.withColumns(columns)


@dataclass(frozen=True)
class Standardiser:
    """Imputes missing values in numeric columns and scales them to zero mean and unit variance."""

    fills: dict[str, float]
    stats: dict[str, ColumnStats]

    @staticmethod
    def fit(train_df: DataFrame, columns: Sequence[str]) -> Standardiser:
        """Fit on the finite values. Missing values are imputed with the mean, so they scale to 0."""
        stats = dict(zip(columns, compute_column_stats(train_df, columns)))
        return Standardiser(
            {name: column_stats.mean or 0.0 for name, column_stats in stats.items()},
            stats,
        )

    @staticmethod
    def fit_with_medians(train_df: DataFrame, columns: Sequence[str]) -> Standardiser:
        """Impute missing values with the medians, then fit the scaling statistics on the imputed columns."""
        fill_values = {
            name: median or 0.0
            for name, median in compute_medians(train_df, columns).items()
        }
        imputed_cols = [Standardiser(fill_values, {}).filled(name) for name in columns]
        return Standardiser(
            fill_values,
            dict(zip(columns, compute_column_stats(train_df, imputed_cols))),
        )

    def filled(self, column: str) -> Column:
        """Return the column with null and non-finite values replaced by its fill value."""
        return F.coalesce(finite_or_null(column), F.lit(self.fills[column]))

    def scaled(self, column: str) -> Column:
        """Return the z-score of the imputed column."""
        stats = self.stats[column]
        return z_score(self.filled(column), stats) if stats.count else F.lit(0.0)

    def vector(self, columns: Sequence[str] | None = None) -> Column:
        """Return the z-scores of ``columns`` (default: all fitted columns) as a single array."""
        return F.array(*(self.scaled(name) for name in columns or self.stats)).cast(
            "array<double>"
        )
