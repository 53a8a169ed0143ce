"""Anomaly scoring by nearest-neighbour distance to a memory bank of normal embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.matching import Metric
from sparkathlon.learning.neighbours import nearest
from sparkathlon.operators.sampling import sample_fixed_size
from sparkathlon.plans.job import JobResult, held_out, filter_splits, run_on_tables
from sparkathlon.plans.vectors.embeddings import filter_usable_embeddings
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import write_csv
from sparkathlon.sources.tables import load_table

POSTS_PER_MEMORY_BANK_ENTRY = 10
MAX_QUANTIZATION_LEVEL = 255
RANGE_EPSILON = 1e-9


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``posts.parquet``; write ``levels`` with an 8-bit quantized anomaly score per validation or test post."""
    posts = materialize(
        filter_usable_embeddings(load_table(spark, input_dir, "posts")).select(
            "post_id", "embedding", "split"
        )
    )
    train = filter_splits(posts, "train").drop("split")
    queries = held_out(posts).drop("split")
    train_count = train.count()
    memory_bank = sample_fixed_size(
        train, "post_id", max(train_count // POSTS_PER_MEMORY_BANK_ENTRY, 1)
    )
    distances = materialize(
        nearest(queries, memory_bank, metric=Metric.EUCLIDEAN).selectExpr(
            "query_id AS post_id", "distance"
        )
    )
    min_dist, max_dist = (
        bound or 0.0
        for bound in distances.agg(F.min("distance"), F.max("distance")).first()
    )
    level = F.floor(
        MAX_QUANTIZATION_LEVEL
        * (F.col("distance") - min_dist)
        / (max_dist - min_dist + RANGE_EPSILON)
    )
    levels = distances.withColumn("level", level.cast("int"))

    expected_count = queries.count() if train_count else 0
    if (
        in_range_count := levels.filter(
            F.col("level").between(0, MAX_QUANTIZATION_LEVEL)
        ).count()
    ) != expected_count:
        raise ValueError(
            f"only {in_range_count} of {expected_count} posts have a level that fits one byte"
        )
    write_csv(levels.drop("distance"), f"{output_dir}/levels")
    return JobResult(levels)


def vector_anomaly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each held-out post's exact nearest-neighbour distance to a seeded 10% sample of the training posts.

    Distances are also min-max scaled to 0-255. Posts without a usable embedding are excluded.
    """
    return run_on_tables(spark, tables_dir, run)
