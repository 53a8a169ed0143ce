"""Out-of-fold target encoding: represent each category or token by its smoothed deviation from the target mean.

The statistics stay in a DataFrame, so columns may have any cardinality. Each training row is encoded from the other
folds only, since a rare category would otherwise leak the row's own label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import random_index
from sparkathlon.operators.joins import lookup_join
from sparkathlon.runtime import materialize

NUM_FOLDS = 10
# Smoothing pseudo-count: each category's effect is shrunk as if it had this many extra rows with zero effect.
PRIOR_WEIGHT = 2.0


def with_target_encoding(
    df: DataFrame,
    key: str,
    token_lists: Sequence[Column],
    targets: Sequence[Column],
    is_train: Column,
) -> DataFrame:
    """Add ``_statistics``, the mean effect of the row's tokens for each token array and target.

    Statistics come only from ``is_train`` rows with non-null targets. Unseen tokens and empty arrays have effect 0.
    """
    if not token_lists:
        return df.withColumn("_statistics", F.array().cast("array<double>"))
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    is_labelled_train = is_train & targets[0].isNotNull()
    means = (
        df.filter(is_labelled_train)
        .agg(*(F.zeroifnull(F.avg(target)) for target in targets))
        .first()
    )
    tokens_df = df.select(
        "_row",
        F.when(is_labelled_train, random_index(NUM_FOLDS, "statistics", key)).alias(
            "fold"
        ),
        F.array(*(target - mean for target, mean in zip(targets, means))).alias("gaps"),
        F.posexplode(F.array(*map(F.array_distinct, token_lists))).alias(
            "place", "tokens"
        ),
    ).select("_row", "fold", "gaps", "place", F.explode("tokens").alias("token"))

    target_indices = range(len(targets))
    sums = F.array(
        F.count("*"),
        *(F.sum(F.col("gaps")[target_index]) for target_index in target_indices),
    ).alias("sums")
    fold_stats_df = (
        tokens_df.filter(F.isnotnull("fold"))
        .groupBy("place", "token", "fold")
        .agg(sums)
    )
    lookup_df = fold_stats_df.groupBy("place", "token").agg(
        F.sort_array(F.collect_list(F.struct("fold", "sums"))).alias("folds")
    )
    other_fold_sums = F.filter(
        "folds", lambda stats: ~stats["fold"].eqNullSafe(F.col("fold"))
    )["sums"]
    zeros = F.array_repeat(F.lit(0.0), len(targets) + 1)
    out_of_fold_sums = F.aggregate(
        other_fold_sums, zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
    )
    matched_df = lookup_join(
        tokens_df, materialize(lookup_df), ["place", "token"], "inner"
    ).select("_row", "place", out_of_fold_sums.alias("seen"))

    smoothed_count = F.col("seen")[0] + PRIOR_WEIGHT
    effects = [
        F.zeroifnull(
            F.avg(
                F.when(
                    F.col("place") == list_index,
                    F.col("seen")[target_index + 1] / smoothed_count,
                )
            )
        )
        for list_index in range(len(token_lists))
        for target_index in target_indices
    ]
    row_effects_df = matched_df.groupBy("_row").agg(
        F.array(*effects).alias("_statistics")
    )
    encoded_df = df.join(row_effects_df, "_row", "left").drop("_row")
    return encoded_df.withColumn(
        "_statistics",
        F.coalesce("_statistics", F.array_repeat(F.lit(0.0), len(effects))),
    )
