"""Exact quantiles of finite values, with linear interpolation.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a first pass uses a sketch to estimate
a narrow bracket around each quantile of each large group. The second pass replaces values outside the bracket with
+/-infinity, which preserves ranks but leaves few distinct values to collect. If there are still too many for one task,
they are ranked across the cluster. A bracket that misses its quantile produces a non-finite result, which triggers a
fallback to ranking all values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.vectors import is_finite_vector, vector_to_columns
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.operators.reshape import unpivot_numeric_columns
from sparkathlon.runtime import materialize

SKETCH_ACCURACY = 2_000
# As a fraction of the rows: the sketch's relative error, plus the same again for each of the two ranks around a quantile.
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
MAX_BRACKET_VALUES = 1_000_000


def compute_group_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: ColumnOrName,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a finite value, and one column per named level. Scales to many or very large groups."""
    values = df.select(
        F.struct(*group_by).alias("group"),
        as_column(value).cast("double").alias("value"),
    )
    values = values.filter(is_finite("value"))
    probabilities = list(levels.values())
    brackets_df = materialize(_estimate_quantile_brackets(values, probabilities))
    max_group_size = brackets_df.agg(F.max("rows")).first()[0] or 0
    quantiles_df = materialize(
        _quantiles_from_brackets(
            lookup_join(values, brackets_df.drop("rows"), "group"),
            probabilities,
            max_group_size,
        )
    )
    if not quantiles_df.filter(
        ~is_finite_vector("quantiles", len(probabilities))
    ).isEmpty():
        quantiles_df = materialize(
            _quantiles_by_rank(
                values, [F.col("value")] * len(probabilities), probabilities
            )
        )
    return quantiles_df.select("group.*", *vector_to_columns("quantiles", list(levels)))


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[ColumnOrName], levels: Sequence[float]
) -> list[list[float | None]]:
    """Return each column's quantiles at ``levels``. They are None for a column with no finite values."""
    values = unpivot_numeric_columns(df, columns).withColumnRenamed("place", "group")
    brackets = {
        row.group: row for row in _estimate_quantile_brackets(values, levels).collect()
    }
    bounds = [brackets[i].ends if i in brackets else None for i in range(len(columns))]
    bracketed_df = values.withColumn(
        "ends", constant(bounds, "array<array<double>>")[F.col("group")]
    )
    results = dict(
        _quantiles_from_brackets(
            bracketed_df,
            levels,
            max((row.rows for row in brackets.values()), default=0),
        ).collect()
    )
    if not all(
        math.isfinite(quantile) for result in results.values() for quantile in result
    ):
        results = dict(
            _quantiles_by_rank(values, [F.col("value")] * len(levels), levels).collect()
        )
    return [results.get(i, [None] * len(levels)) for i in range(len(columns))]


def quantiles(
    df: DataFrame, column: ColumnOrName, levels: Sequence[float]
) -> list[float | None]:
    """Return the quantiles of a single column."""
    return compute_column_quantiles(df, [column], levels)[0]


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column."""
    return {
        column: result[0]
        for column, result in zip(columns, compute_column_quantiles(df, columns, [0.5]))
    }


def _estimate_quantile_brackets(
    values: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """Return each large group's row count (``rows``) and its interleaved lower and upper bounds per level (``ends``)."""
    bound_levels = [
        min(max(level + sign * BRACKET_MARGIN, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    bounds = F.percentile_approx("value", bound_levels, SKETCH_ACCURACY).alias("ends")
    return (
        values.groupBy("group")
        .agg(F.count("*").alias("rows"), bounds)
        .filter(F.col("rows") >= SKETCH_ACCURACY)
    )


def _quantiles_from_brackets(
    values: DataFrame, levels: Sequence[float], max_group_size: int
) -> DataFrame:
    """Compute each group's ``quantiles`` within its brackets. Small groups have null ``ends`` and keep all their values."""
    value, bounds = F.col("value"), F.col("ends")
    clamped_cols = [
        F.when(value < bounds[2 * i], -math.inf)
        .when(value > bounds[2 * i + 1], math.inf)
        .otherwise(value)
        for i in range(len(levels))
    ]
    if 3 * BRACKET_MARGIN * max_group_size > MAX_BRACKET_VALUES:
        return _quantiles_by_rank(values, clamped_cols, levels)
    percentiles = (
        F.percentile(column, float(level))
        for column, level in zip(clamped_cols, levels)
    )
    return values.groupBy("group").agg(F.array(*percentiles).alias("quantiles"))


def _quantiles_by_rank(
    values: DataFrame, value_cols: Sequence[Column], levels: Sequence[float]
) -> DataFrame:
    """Compute each group's ``quantiles`` from cumulative counts of its distinct values, given one column per level."""
    exploded_df = values.select(
        "group", F.posexplode(F.array(*value_cols)).alias("place", "value")
    )
    counts_df = materialize(exploded_df.groupBy(*exploded_df.columns).count())
    ranked_df = with_running_totals(
        counts_df,
        ["value"],
        ["group", "place"],
        so_far={"through": "count"},
        overall={"rows": "count"},
    )

    def interpolate_quantile(level_index: int, level: float) -> Column:
        position = (F.col("rows") - 1) * float(level)
        conditions = (
            (F.col("place") == level_index) & (F.col("through") > round_fn(position))
            for round_fn in (F.floor, F.ceil)
        )
        lower, upper = (
            F.min(F.when(condition, F.col("value"))) for condition in conditions
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked_df.groupBy("group").agg(
        F.array(*(interpolate_quantile(*args) for args in enumerate(levels))).alias(
            "quantiles"
        )
    )
