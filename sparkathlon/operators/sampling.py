"""Deterministic splits, folds and samples that depend only on row keys and a seed, never on partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.hashing import (
    DEFAULT_SEED,
    random_bits,
    random_index,
    seeded_hash,
    seeded_fraction,
)
from sparkathlon.operators.joins import lookup_join, lookup_both_sides
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import materialize, choose_num_partitions

DRAWS_PER_TASK = (10_000, 5_000_000)
MAX_TOP_ROWS = 100_000
MAX_DENOMINATOR = 1_000_000
# Oversampling margin for the hash pre-filter, in standard deviations, so that it almost never returns too few rows.
SPARE_DEVIATIONS = 6


def generate_draw_ids(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Generate the IDs ``0..count-1``, choosing the number of partitions based on ``count``."""
    return spark.range(
        0, count, 1, choose_num_partitions(spark, count, *DRAWS_PER_TASK)
    ).toDF(name)


def with_shuffled_position(
    df: DataFrame,
    key: str,
    position: str,
    size: str,
    group_by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's 0-based ``position`` in a seeded random permutation of its group, and the group's ``size``."""
    return with_row_number(
        df, position, [seeded_hash(key, seed), key], group_by, start=0, size=size
    )


def is_within_fraction(
    position: ColumnOrName, size: ColumnOrName, share: float
) -> Column:
    """Check whether a 0-based position is among the first ``ceil(share * size)``, using exact arithmetic."""
    ratio = Fraction(share).limit_denominator(MAX_DENOMINATOR)
    return as_column(position) * ratio.denominator < as_column(size) * ratio.numerator


def assign_contiguous_folds(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    num_folds: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``fold``, splitting each ordered group into contiguous folds whose sizes differ by at most one, larger first."""
    numbered_df = with_row_number(
        df, "_place", order_by, group_by, start=0, size="_rows"
    )
    row_index = F.col("_place")
    base_size = F.expr(f"_rows div {num_folds}")
    num_larger_folds = F.col("_rows") % num_folds
    in_larger_fold = row_index < num_larger_folds * (base_size + 1)
    fold = F.when(in_larger_fold, row_index / (base_size + 1)).otherwise(
        F.try_divide(row_index - num_larger_folds, base_size)
    )
    return numbered_df.select(*df.columns, F.floor(fold).cast("int").alias("fold"))


def bernoulli_sample_by_key(
    df: DataFrame,
    key: ColumnOrName,
    probability: Column | float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each key with the given probability, keeping all rows of the sampled keys."""
    return df.filter(seeded_fraction(key, seed) < probability)


def sample_fixed_size(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes of their unique key, or all rows if there are fewer.

    Hashes are uniformly distributed, so a pre-filter leaves only slightly more than ``size`` rows to sort.
    """
    probability = (size + SPARE_DEVIATIONS * (math.sqrt(size) + 2)) / max(df.count(), 1)
    while (
        candidates_df := materialize(
            bernoulli_sample_by_key(df, key, probability, seed)
        )
    ).count() < size and probability < 1:
        probability *= 2
    sort_keys = [seeded_hash(key, seed), key]
    if size <= MAX_TOP_ROWS:
        return candidates_df.orderBy(*sort_keys).limit(size)
    return (
        with_row_number(candidates_df, "_place", sort_keys)
        .filter(F.col("_place") <= size)
        .drop("_place")
    )


def stratified_sample(
    df: DataFrame, key: str, label: str, share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the ``ceil(share * m)`` rows with the smallest hashes from each class of m rows. Null is its own class.

    As in :func:`sample_fixed_size`, rows are pre-filtered by hash so that only likely candidates are shuffled.
    """
    ratio = Fraction(share).limit_denominator(MAX_DENOMINATOR)
    labeled_df = df.withColumn("_class", F.struct(label))
    target_size = F.col("_wanted")
    quota = F.expr(
        f"(count(*) * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    quotas_df = materialize(
        labeled_df.groupBy("_class").agg(
            quota.alias("_wanted"), F.count("*").alias("_rows")
        )
    )
    joined_df = lookup_join(labeled_df, quotas_df, "_class")
    expected_count = quotas_df.agg(F.sum(target_size)).first()[0] or 0

    def take_smallest_hashes(candidates_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            materialize(candidates_df), "_place", [seeded_hash(key, seed), key], [label]
        )
        return materialize(
            ranked_df.filter(F.col("_place") <= target_size).select(*df.columns)
        )

    probability = (target_size + SPARE_DEVIATIONS * (F.sqrt(target_size) + 2)) / F.col(
        "_rows"
    )
    sample_df = take_smallest_hashes(
        bernoulli_sample_by_key(joined_df, key, probability, seed)
    )
    return (
        sample_df
        if sample_df.count() == expected_count
        else take_smallest_hashes(joined_df)
    )


def replicate_rows(df: DataFrame, num_copies: int, name: str = "copy_no") -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a 0-based copy index."""
    return df.withColumn(
        name, F.explode(F.lit(list(range(num_copies))).cast("array<int>"))
    )


def balanced_resample(
    df: DataFrame, key: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample with replacement as many rows as there are labelled rows, giving each class equal probability.

    Each draw picks a class and then a row index within it, so the row can be fetched with an equi-join.
    """
    indexed_df = materialize(
        with_row_number(
            df.filter(F.isnotnull(label)), "_place", [key], [label], start=0
        )
    )
    classes_df = materialize(
        with_row_number(
            materialize(indexed_df.groupBy(label).count()), "_class", [label], start=0
        )
    )
    class_count, row_count = classes_df.agg(F.count("*"), F.sum("count")).first()
    draws_df = generate_draw_ids(df.sparkSession, row_count or 0, "draw_no").withColumn(
        "_class", random_index(max(class_count, 1), "class", "draw_no", seed=seed)
    )
    row_index = random_index(F.col("count"), "member", "draw_no", seed=seed)
    indexed_draws_df = lookup_join(draws_df, classes_df, "_class").withColumn(
        "_place", row_index
    )
    return lookup_join(indexed_draws_df, indexed_df, [label, "_place"], "inner").select(
        "draw_no", *df.columns
    )


def symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Add the reverse of each pair and deduplicate the result."""
    swapped = F.struct(F.col(right).alias(left), F.col(left).alias(right))
    return pairs.select(F.inline(F.array(F.struct(left, right), swapped))).distinct()


def negative_pairs(
    positives_df: DataFrame, items_df: DataFrame, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample as many negative pairs (ordered, of two different items) as there are positive pairs.

    ``positives_df`` holds distinct ``left_<key>``, ``right_<key>`` pairs of different items. Pairs are drawn by index
    with rejection sampling, so the cost scales with the number of positives rather than the square of the item count.
    If there are too few negative pairs, all of them are returned.
    """
    spark = items_df.sparkSession
    pair_cols = [f"left_{key}", f"right_{key}"]
    indexed_df = materialize(
        with_row_number(items_df.select(key), "place", [key], start=0)
    )
    item_count = indexed_df.count()
    positive_count = positives_df.count()
    total_pairs = item_count * (item_count - 1)
    target_count = min(positive_count, total_pairs - positive_count)
    pairs_per_item = max(item_count - 1, 1)
    num_draws = math.ceil(1.2 * target_count) + 100
    while True:
        if 2 * num_draws >= total_pairs:
            # The positives are so dense that enumerating all pairs costs about as much as sampling them.
            draws_df = generate_draw_ids(spark, total_pairs, "draw")
            left_index = F.expr(f"draw div {pairs_per_item}")
            offset = F.col("draw") % pairs_per_item
        else:
            draws_df = generate_draw_ids(spark, num_draws, "draw")
            left_index = random_index(item_count, "left", "draw", seed=seed)
            offset = random_index(pairs_per_item, "step", "draw", seed=seed)
        index_pairs_df = draws_df.select(
            left_index.alias("left_place"),
            ((left_index + offset + 1) % (pairs_per_item + 1)).alias("right_place"),
        )
        candidates_df = lookup_both_sides(
            index_pairs_df.distinct(), indexed_df, "place"
        ).select(*pair_cols)
        negatives_df = materialize(
            candidates_df.join(positives_df, pair_cols, "left_anti")
        )
        if negatives_df.count() >= target_count:
            ranked_df = with_row_number(
                negatives_df,
                "_place",
                [random_bits("keep", *pair_cols, seed=seed), *pair_cols],
            )
            return ranked_df.filter(F.col("_place") <= target_count).select(*pair_cols)
        num_draws *= 2
