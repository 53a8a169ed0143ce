"""Seeded holdouts, samples and training pairs. The same input gives the same result on any cluster."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import seeded_fraction
from sparkathlon.operators import sampling
from sparkathlon.operators.joins import lookup_both_sides
from sparkathlon.plans.job import filter_splits
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.tables import RELEVANCE_GRADES, load_table

RANDOM_HOLDOUT = 1 / 5
STRATIFIED_HOLDOUT = 1 / 10
GROUP_HOLDOUT = 3 / 16
NUM_FOLDS = 5
FIXED_SAMPLE_SIZE = 10_000
STRATIFIED_SAMPLE_FRACTION = 0.1
SAMPLE_PROBABILITY = 0.01
NUM_COPIES = 3
POSITIVE_GRADES = ("relevant", "relevant_plus")


def seeded_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each labelled pair a shuffle position, a fold, and random, stratified and group holdout flags."""
    pairs = load_table(spark, tables_dir, "post_pairs").select(
        "pair_id", "left_post_id", "relevance"
    )
    with_global_position = sampling.with_shuffled_position(
        pairs.filter(F.isnotnull("relevance")), "pair_id", "shuffle_position", "pairs"
    )
    with_class_position = sampling.with_shuffled_position(
        materialize(with_global_position),
        "pair_id",
        "class_position",
        "class_pairs",
        ["relevance"],
    )
    return with_class_position.select(
        "pair_id",
        "shuffle_position",
        sampling.is_within_fraction("shuffle_position", "pairs", RANDOM_HOLDOUT).alias(
            "random_holdout"
        ),
        sampling.is_within_fraction(
            "class_position", "class_pairs", STRATIFIED_HOLDOUT
        ).alias("stratified_holdout"),
        (F.col("class_position") % NUM_FOLDS).cast("int").alias("fold"),
        (seeded_fraction("left_post_id") < GROUP_HOLDOUT).alias("group_holdout"),
    )


def seeded_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw three samples of the pings: fixed-size, 10% stratified by vehicle type, and Bernoulli with three copies."""
    pings = load_table(spark, tables_dir, "vehicle_positions")
    pings = materialize(
        pings.select("ping_id", "vehicle_id", "vehicle_type").distinct()
    )
    fixed_size, stratified = run_concurrently(
        spark,
        lambda: sampling.sample_fixed_size(pings, "ping_id", FIXED_SAMPLE_SIZE),
        lambda: sampling.stratified_sample(
            pings, "ping_id", "vehicle_type", STRATIFIED_SAMPLE_FRACTION
        ),
    )
    samples = {
        "fixed_size": sampling.replicate_rows(fixed_size, 1),
        "per_class": sampling.replicate_rows(stratified, 1),
        "by_chance": sampling.replicate_rows(
            sampling.bernoulli_sample_by_key(pings, "ping_id", SAMPLE_PROBABILITY),
            NUM_COPIES,
        ),
    }
    named_samples = (
        sample.withColumn("sample_name", F.lit(name))
        for name, sample in samples.items()
    )
    combined = reduce(DataFrame.unionByName, named_samples)
    return combined.select(
        "sample_name", "ping_id", "copy_no", "vehicle_id", "vehicle_type"
    )


def balanced_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample the labelled training pairs with replacement so that all relevance grades are equally likely."""
    pairs = filter_splits(load_table(spark, tables_dir, "post_pairs"), "train").filter(
        F.col("relevance").isin(*RELEVANCE_GRADES)
    )
    return sampling.balanced_resample(
        pairs.select("pair_id", "relevance"), "pair_id", "relevance"
    )


def negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a balanced training set from all positive training pairs in both directions and as many random negatives."""
    posts = load_table(spark, tables_dir, "posts").select("post_id")
    is_positive = F.col("relevance").isin(*POSITIVE_GRADES) & (
        F.col("left_post_id") != F.col("right_post_id")
    )
    relevant_pairs = filter_splits(
        load_table(spark, tables_dir, "post_pairs"), "train"
    ).filter(is_positive)
    matched_pairs = lookup_both_sides(relevant_pairs, posts, "post_id", "left_semi")
    positives = materialize(
        sampling.symmetrize_pairs(matched_pairs, "left_post_id", "right_post_id")
    )
    negatives = sampling.negative_pairs(positives, posts, "post_id")
    return positives.withColumn("is_positive", F.lit(1)).unionByName(
        negatives.withColumn("is_positive", F.lit(0))
    )
