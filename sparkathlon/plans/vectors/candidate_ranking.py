"""Rank each query's candidate posts by cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import dot, norm
from sparkathlon.operators.joins import lookup_join, lookup_both_sides
from sparkathlon.operators.ordering import concat_ordered
from sparkathlon.plans.job import JobResult
from sparkathlon.plans.vectors.embeddings import filter_usable_embeddings
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.delimited import read_csv
from sparkathlon.sources.tables import load_table

RECORD_SCHEMA = "type string, left_post_id bigint, right_post_id bigint"


def compute_pair_cosines(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the ``cosine`` similarity of each distinct pair whose posts both have a usable embedding.

    Norms are computed once per post, before the join.
    """
    pairs = pairs.select("left_post_id", "right_post_id").distinct()
    lookup = materialize(
        filter_usable_embeddings(posts).select(
            "post_id", "embedding", norm("embedding").alias("length")
        )
    )
    cosine = dot("left_embedding", "right_embedding") / (
        F.col("left_length") * F.col("right_length")
    )
    return lookup_both_sides(pairs, lookup, "post_id").select(
        *pairs.columns, cosine.alias("cosine")
    )


def rank_candidates(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Rank each left post's candidates by descending cosine similarity, as a semicolon-separated string of ids."""
    scored = materialize(compute_pair_cosines(pairs, posts))
    sort_keys = [-F.col("cosine"), "right_post_id"]
    rankings = concat_ordered(
        scored, "ranking", "right_post_id", ";", sort_keys, ["left_post_id"]
    )
    summary = scored.groupBy("left_post_id").agg(
        F.count("*").alias("candidates"), F.max("cosine").alias("best_cosine")
    )
    return summary.join(rankings, "left_post_id").select(
        "left_post_id", "candidates", "ranking", "best_cosine"
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, posts_dir: str
) -> JobResult:
    """Read CSV records of type 'query' and 'candidate', and ``posts.parquet`` in ``posts_dir``; write ``answers``."""
    records = materialize(read_csv(spark, input_dir, RECORD_SCHEMA, line_breaks=False))
    queries, candidates = (
        records.filter(F.col("type") == kind).drop("type")
        for kind in ("query", "candidate")
    )
    query_candidates = lookup_join(
        candidates, queries.select("left_post_id"), "left_post_id", "left_semi"
    )
    ranked = materialize(
        rank_candidates(query_candidates, load_table(spark, posts_dir, "posts"))
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(ranked, "left_post_id", {1: "ranking"}),
        quote_all=True,
    )
    return JobResult(ranked)
