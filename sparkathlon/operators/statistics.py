"""Descriptive statistics of numeric and categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.functions.numeric import (
    clip,
    equal_width_bin,
    finite_or_null,
    is_finite,
)
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.operators.reshape import name_at_index, unpivot_numeric_columns
from sparkathlon.runtime import materialize


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics of a column's finite values. Undefined statistics are None."""

    count: int = 0
    mean: float | None = None
    deviation: float | None = None
    sample_deviation: float | None = None
    minimum: float | None = None
    maximum: float | None = None


def compute_column_stats(
    df: DataFrame, columns: Sequence[ColumnOrName]
) -> list[ColumnStats]:
    """Compute per-column statistics in a single scan. A constant column's standard deviation is exactly 0."""
    aggregates = (F.count, F.avg, F.stddev_pop, F.stddev_samp, F.min, F.max)
    rows = (
        unpivot_numeric_columns(df, columns)
        .groupBy("place")
        .agg(*(aggregate("value") for aggregate in aggregates))
        .collect()
    )
    stats = [ColumnStats()] * len(columns)
    for index, count, mean, stddev_pop, stddev_samp, minimum, maximum in rows:
        if minimum == maximum:
            mean = minimum
            stddev_pop = 0.0
            stddev_samp = 0.0 if count > 1 else None
        stats[index] = ColumnStats(
            count, mean, stddev_pop, stddev_samp, minimum, maximum
        )
    return stats


def is_non_constant(value: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Compares min and max because rounding errors can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def sample_deviation(value: ColumnOrName) -> Column:
    """Return a sample standard deviation aggregate: null for fewer than two values, exactly 0 if all are equal."""
    return F.when(is_non_constant(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson_correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a Pearson correlation aggregate, which is null if either column is constant.

    Both columns must be null in the same rows.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clip(correlation, -1.0, 1.0))


def get_top_groups(
    df: DataFrame, columns: Sequence[str], score: Column, limit: int = 1
) -> list[Row]:
    """Return the top ``limit`` non-null group keys by aggregate ``score``, breaking ties by ascending key."""
    scored = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(score.alias("_score"))
        .dropna(subset="_score")
    )
    return (
        scored.orderBy(F.desc("_score"), *columns)
        .limit(limit)
        .select(*columns)
        .collect()
    )


def get_nth_ranked_value(
    df: DataFrame, column: str, score: Column, place: int = 1
) -> object:
    """Return the value with the ``place``-th highest aggregate ``score``, or None if there are too few groups."""
    top_groups = get_top_groups(df, [column], score, place)
    return top_groups[-1][0] if len(top_groups) == place else None


def compute_joint_mode(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return the most frequent combination of non-null values, or None for each column if no row is complete."""
    top_groups = get_top_groups(df, columns, F.count("*"))
    return top_groups[0].asDict() if top_groups else dict.fromkeys(columns)


def compute_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value with its count (``rows``) and fraction of non-null rows (``share``)."""
    counts = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("rows"))
    )
    return counts.withColumn(
        "share", F.col("rows") / F.lit(counts.agg(F.sum("rows")).first()[0])
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, sample covariance and correlation for each ordered column pair, using pairwise-complete rows."""
    index_pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    values = df.select(
        F.array(*(finite_or_null(column) for column in columns)).alias("values")
    )
    # Append a null row so that every pair appears in the output even if the input is empty.
    values = values.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(F.lit(None).alias("values"))
    )
    exploded = values.select(
        "values", F.inline(constant(index_pairs, "array<struct<a:int,b:int>>"))
    )
    x = F.col("values")[F.col("a")]
    y = F.col("values")[F.col("b")]
    paired = exploded.select(
        "a",
        "b",
        F.when(y.isNotNull(), x).alias("x"),
        F.when(x.isNotNull(), y).alias("y"),
    )
    covariance = F.when(
        is_non_constant("x") & is_non_constant("y"), F.covar_samp("x", "y")
    ).when(F.count("x") > 1, 0.0)
    stats = paired.groupBy("a", "b").agg(
        F.count("x").alias("pair_count"),
        covariance.alias("covariance"),
        pearson_correlation("x", "y").alias("correlation"),
    )
    symmetric = stats.withColumn(
        "pair",
        F.explode(F.array_distinct(F.array(F.array("a", "b"), F.array("b", "a")))),
    )
    return symmetric.select(
        name_at_index(columns, F.col("pair")[0]).alias("column_a"),
        name_at_index(columns, F.col("pair")[1]).alias("column_b"),
        "pair_count",
        "covariance",
        "correlation",
    )


def _with_centred_ranks(
    counts: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Add each distinct value's average rank, centred on the group mean. ``ties`` must hold the value's row count."""
    counts = materialize(counts)
    ranked = with_running_totals(
        counts,
        [value_col],
        group_by,
        so_far={"through": "ties"},
        overall={"rows": "ties"},
    )
    return ranked.withColumn(
        "rank", F.col("through") - (F.col("ties") + F.col("rows")) / 2
    )


def spearman_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> dict[str, float | None]:
    """Compute each column's Spearman correlation with the target, using average ranks for ties.

    Only rows in which the target and all ``columns`` are finite are used.
    """
    complete = df.filter(
        is_finite(*(F.col(name).cast("double") for name in (*columns, target)))
    )
    target_ranks = _with_centred_ranks(
        complete.groupBy(target).agg(F.count("*").alias("ties")), target, []
    )
    joined = lookup_join(
        complete,
        materialize(target_ranks.select(target, F.col("rank").alias("_other"))),
        target,
    )
    target_rank, rank = F.col("_other"), F.col("rank")
    counts = (
        unpivot_numeric_columns(joined, columns, keep=["_other"])
        .groupBy("place", "value")
        .agg(
            F.count("*").alias("ties"),
            F.sum(target_rank).alias("other_sum"),
            F.sum(target_rank * target_rank).alias("other_squares"),
        )
    )
    denominator = F.sqrt(F.sum(F.col("ties") * rank * rank) * F.sum("other_squares"))
    correlation = F.try_divide(F.sum(rank * F.col("other_sum")), denominator)
    correlations = dict(
        _with_centred_ranks(counts, "value", ["place"])
        .groupBy("place")
        .agg(correlation)
        .collect()
    )
    return {column: correlations.get(index) for index, column in enumerate(columns)}


def with_bin_counts(
    df: DataFrame, output_col: str, value: ColumnOrName, bins: int, group: ColumnOrName
) -> DataFrame:
    """Add the number of rows in the same group and equal-width bin, including the row itself; null for null values."""
    keyed = df.withColumns({"_value": as_column(value), "_pool": as_column(group)})
    ranges = materialize(
        keyed.groupBy("_pool").agg(
            F.min("_value").alias("_low"), F.max("_value").alias("_high")
        )
    )
    binned = lookup_join(keyed, ranges, "_pool").withColumn(
        "_bin", equal_width_bin("_value", "_low", "_high", bins)
    )
    counts = materialize(
        binned.groupBy("_pool", "_bin").agg(F.count("*").alias(output_col))
    )
    return lookup_join(binned, counts, ["_pool", "_bin"]).select(
        *df.columns, output_col
    )


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-empty equal-width bins of each column's finite values. Bin edges are shared across groups."""
    stats = compute_column_stats(df, columns)
    low = constant([column.minimum for column in stats], "array<double>")[
        F.col("place")
    ]
    high = constant([column.maximum for column in stats], "array<double>")[
        F.col("place")
    ]
    binned = unpivot_numeric_columns(df, columns, keep=group_by).withColumn(
        "bin", equal_width_bin("value", low, high, bins)
    )
    return (
        binned.groupBy(*group_by, "place", "bin")
        .agg(F.count("*").alias("row_count"))
        .select(
            *group_by,
            name_at_index(columns, "place").alias("column_name"),
            "bin",
            (low + (high - low) * F.col("bin") / bins).alias("bin_start"),
            (low + (high - low) * (F.col("bin") + 1) / bins).alias("bin_end"),
            "row_count",
        )
    )
