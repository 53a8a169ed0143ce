"""Rank car listings by guide price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import first_per_group, with_row_number
from sparkathlon.operators.quantiles import quantiles
from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.tables import load_table

NUM_REPORTED_LISTINGS = 3


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``car_listings.parquet``; write the top listings to ``report.json``."""
    listings = load_table(spark, input_dir, "car_listings").select(
        "listing_id", "body_type", "guide_price"
    )
    listings = listings.filter(is_finite("guide_price"))
    sort_keys = [-F.col("guide_price"), "listing_id"]
    ranked, top_per_body_type, (upper_quartile,), top_listings = run_concurrently(
        spark,
        lambda: materialize(with_row_number(listings, "price_rank", sort_keys)),
        lambda: materialize(first_per_group(listings, sort_keys, ["body_type"])),
        lambda: quantiles(listings, "guide_price", [0.75]),
        lambda: listings.orderBy(*sort_keys).limit(NUM_REPORTED_LISTINGS).collect(),
    )
    numbered = with_row_number(ranked, "row_no", ["listing_id"], start=0)
    result_df = lookup_join(
        numbered,
        top_per_body_type.selectExpr("body_type", "listing_id AS leader"),
        "body_type",
    ).select(
        "listing_id",
        "price_rank",
        "row_no",
        F.col("listing_id").eqNullSafe(F.col("leader")).alias("best_of_body"),
        (F.col("guide_price") > F.lit(upper_quartile)).alias("above_upper_quartile"),
    )
    return JobResult(
        result_df, {"top_listings": [row.asDict() for row in top_listings]}
    ).reported(output_dir)


def price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank and number the priced listings, flagging the top one per body type and those above the upper quartile."""
    return run_on_tables(spark, tables_dir, run)
