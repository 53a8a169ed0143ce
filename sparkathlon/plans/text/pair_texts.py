"""Enrich relevance-labelled post pairs with the text of both posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import band, flag, recode
from sparkathlon.functions.text import null_to_empty, word_count
from sparkathlon.operators.joins import lookup_both_sides
from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.runtime import materialize, spread
from sparkathlon.sources.tables import RELEVANCE_GRADES, load_table

# Relevance labels for pairs that could not be graded.
EXCLUDED_GRADES = ("doubles", "unavailable")
LENGTH_BAND_BOUNDARIES = (50, 100)
LENGTH_BANDS = ("Short", "Medium", "Long")


def with_pair_texts(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Add both texts and comparison features to each pair, dropping pairs with an excluded grade or a missing post.

    Word counts are computed once per post, before the join.
    """
    text = F.concat_ws("\n\n", null_to_empty("title"), null_to_empty("body"))
    lookup = materialize(
        posts.select(
            "post_id", "author_id", text.alias("text"), word_count(text).alias("words")
        )
    )
    left_length = F.length("left_text")
    right_length = F.length("right_text")
    return lookup_both_sides(
        pairs.filter(~null_to_empty("relevance").isin(*EXCLUDED_GRADES)),
        lookup,
        "post_id",
    ).select(
        "pair_id",
        recode(
            "relevance", {name: grade for grade, name in enumerate(RELEVANCE_GRADES)}
        ).alias("grade"),
        flag(F.col("left_author_id") == F.col("right_author_id")).alias("same_author"),
        "left_text",
        "right_text",
        F.abs(left_length - right_length).alias("length_gap"),
        band(
            (left_length + right_length) / 2, LENGTH_BAND_BOUNDARIES, LENGTH_BANDS
        ).alias("length_band"),
        (F.col("left_words") + F.col("right_words")).alias("total_words"),
        "split",
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``post_pairs.parquet`` and ``posts.parquet``; write ``pairs`` as Parquet, partitioned by split."""
    pairs = spread(load_table(spark, input_dir, "post_pairs"), "pair_id")
    enriched = with_pair_texts(pairs, load_table(spark, input_dir, "posts"))
    enriched.write.partitionBy("split").parquet(f"{output_dir}/pairs")
    return JobResult(
        spark.read.schema(enriched.schema).parquet(f"{output_dir}/pairs").drop("split")
    )


def pair_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each gradable pair with its grade, both texts, and author and length comparison features."""
    return run_on_tables(spark, tables_dir, run)
