"""Group posts by their nearest neighbour in a given set of reference posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.neighbours import nearest
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import concat_ordered
from sparkathlon.plans.job import JobResult
from sparkathlon.plans.vectors.embeddings import filter_usable_embeddings
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import read_csv, write_csv
from sparkathlon.sources.tables import load_table

SEPARATOR = "|"


def group_by_nearest_reference(posts: DataFrame, reference_ids: DataFrame) -> DataFrame:
    """Assign each non-reference post to its nearest reference by cosine similarity.

    Return one row per reference post with its member count and member ids.
    """
    reference_flags = materialize(
        reference_ids.distinct().withColumn("is_reference", F.lit(True))
    )
    flagged = lookup_join(
        filter_usable_embeddings(posts).select("post_id", "embedding"),
        reference_flags,
        "post_id",
    )
    references = materialize(flagged.filter("is_reference").drop("is_reference"))
    assigned = nearest(
        flagged.filter(F.isnull("is_reference")).drop("is_reference"), references
    )
    # A null-member placeholder row per reference preserves empty groups and avoids a join after the aggregation.
    placeholders = references.selectExpr("post_id AS reference_id", "NULL AS member_id")
    rows = materialize(
        assigned.selectExpr(
            "item_id AS reference_id", "query_id AS member_id"
        ).unionByName(placeholders)
    )
    groups = concat_ordered(
        rows,
        "member_ids",
        "member_id",
        SEPARATOR,
        ["member_id"],
        ["reference_id"],
        count="members",
    )
    return groups.select("reference_id", "members", "member_ids")


def run(
    spark: SparkSession, input_dir: str, output_dir: str, posts_dir: str
) -> JobResult:
    """Read a CSV of reference ``post_id`` values, and ``posts.parquet`` in ``posts_dir``; write ``groups``."""
    reference_ids = read_csv(spark, input_dir, "post_id bigint", line_breaks=False)
    groups = materialize(
        group_by_nearest_reference(load_table(spark, posts_dir, "posts"), reference_ids)
    )
    write_csv(groups.drop("members"), f"{output_dir}/groups")
    return JobResult(groups)
