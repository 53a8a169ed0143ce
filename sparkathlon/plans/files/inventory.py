"""Build an inventory table from a directory tree with one folder per text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import parse_id_suffix
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.item_folders import (
    few_listing_tasks,
    list_item_files,
    read_metadata_tree,
)

METADATA_SCHEMA = "readings bigint, participant_ids array<bigint>"


def build_folder_inventory(spark: SparkSession, root_dir: str) -> DataFrame:
    """Return one row per folder with its name, numeric suffix, row number in suffix order and metadata."""
    with few_listing_tasks(spark):
        folders, metadata = run_concurrently(
            spark,
            lambda: materialize(
                list_item_files(spark, root_dir).select("item").distinct()
            ),
            lambda: materialize(read_metadata_tree(spark, root_dir, METADATA_SCHEMA)),
        )
    with_suffix = folders.withColumn("text_no", parse_id_suffix("item"))
    ranked = with_row_number(
        with_suffix, "place", [F.isnull("text_no"), "text_no", "item"]
    )
    return ranked.join(metadata, "item", "left").withColumnRenamed("item", "text_name")
