"""One-to-one matching of question posts to answer posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.operators.pairing import match_pairs_greedily
from sparkathlon.plans.vectors.candidate_ranking import compute_pair_cosines
from sparkathlon.sources.tables import load_table


def one_to_one_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedily match candidate pairs by descending cosine similarity, excluding self-pairs.

    Each post appears at most once on each side.
    """
    pairs = load_table(spark, tables_dir, "post_pairs").filter(
        F.col("left_post_id") != F.col("right_post_id")
    )
    scored = compute_pair_cosines(pairs, load_table(spark, tables_dir, "posts"))
    return match_pairs_greedily(scored, "left_post_id", "right_post_id", "cosine")
