"""Learning to rank the listings in each lot by price, trained only on pairwise price comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sparkathlon.learning.boosting import BoostingParams
from sparkathlon.learning.features import category_tokens
from sparkathlon.learning.tabular import fit_predict_boosted
from sparkathlon.operators.ordering import concat_ordered
from sparkathlon.plans.features.listings import LISTING_CATEGORIES
from sparkathlon.plans.job import JobResult, filter_splits
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.folders import parent_folder_name
from sparkathlon.sources.tables import LISTING_NUMERIC_COLUMNS, SCHEMAS


def _lot_window(*order_cols: Column | str) -> WindowSpec:
    return Window.partitionBy("split", "lot_no").orderBy(*order_cols)


def read_lots(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read listings from Parquet files in directories such as ``train/lot_17``.

    Each lot must be small enough for its full ranking to fit in a single output field.
    """
    listings_df = spark.read.schema(SCHEMAS["car_listings"]).parquet(
        root_dir, recursiveFileLookup=True
    )
    lot_no = F.substring_index(parent_folder_name(), "_", -1).cast("bigint")
    return listings_df.withColumns({"split": parent_folder_name(2), "lot_no": lot_no})


def net_win_rate() -> Column:
    """Return (wins - losses) / (wins + losses) for a listing's price comparisons within its lot; null if all tie."""
    wins = F.rank().over(_lot_window("price")) - 1
    losses = F.rank().over(_lot_window(F.desc("price"))) - 1
    return F.try_divide(wins - losses, wins + losses)


def compute_pairwise_accuracy(scored_df: DataFrame) -> float | None:
    """Return the fraction of differently priced pairs within lots where the higher-priced listing scores higher.

    Avoids enumerating the pairs. Any two distinct price ranks have exactly one most significant differing bit. For
    each bit, a listing with that bit set counts the lower-scored listings that share all higher bits but have it unset.
    """
    ranked_df = scored_df.withColumn("rank", F.rank().over(_lot_window("price")) - 1)
    top_bit = (
        F.length(F.bin(F.max("rank").over(Window.partitionBy("split", "lot_no")))) - 1
    )
    bits_df = ranked_df.withColumn("top_bit", top_bit).withColumn(
        "bit", F.explode(F.sequence(F.lit(0), "top_bit"))
    )
    is_higher_priced = F.getbit("rank", F.col("bit")) == 1
    prefix_window = Window.partitionBy(
        "split", "lot_no", "bit", F.expr("shiftright(rank, bit + 1)")
    )
    # Sort higher-priced listings first among equal scores so that ties do not count as concordant pairs.
    concordant_count = F.count_if(~is_higher_priced).over(
        prefix_window.orderBy("score", ~is_higher_priced)
    )
    pair_count = F.when(F.col("bit") == 0, F.col("rank"))
    counts_df = bits_df.select(
        F.when(is_higher_priced, concordant_count).alias("beaten"),
        pair_count.alias("pairs"),
    )
    return counts_df.agg(F.try_divide(F.sum("beaten"), F.sum("pairs"))).first()[0]


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read one directory per lot and write the test lots' rankings to ``answers``, plus ``report.json``."""
    feature_cols = (*LISTING_NUMERIC_COLUMNS, *LISTING_CATEGORIES)
    listings_df = read_lots(spark, input_dir).select(
        "listing_id", "split", "lot_no", "price", *feature_cols
    )
    categorical_features = [category_tokens([name]) for name in LISTING_CATEGORIES]
    # Validation lots are only used for evaluation, so they get no label and the number of trees is fixed.
    labelled_df = listings_df.withColumn(
        "wins", F.when(F.col("split") == "train", net_win_rate())
    )
    params = BoostingParams("squared", trees=90, depth=4)
    fit_result = fit_predict_boosted(
        labelled_df,
        "listing_id",
        "wins",
        params,
        LISTING_NUMERIC_COLUMNS,
        categorical_features,
    )
    scored_df = fit_result.rows.withColumnRenamed("predicted", "score")
    ranked_df = scored_df.withColumn(
        "place", F.row_number().over(_lot_window("score", "listing_id"))
    )

    lot_rankings_df = concat_ordered(
        filter_splits(scored_df, "test"),
        "order",
        "listing_id",
        " ",
        ["score", "listing_id"],
        ["lot_no"],
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(lot_rankings_df, "lot_no", {1: "order"}),
    )
    result_df = ranked_df.select("listing_id", "split", "lot_no", "score", "place")
    return JobResult(
        result_df,
        {
            "valid_pairs_in_order": compute_pairwise_accuracy(
                filter_splits(scored_df, "valid")
            )
        },
    ).reported(output_dir)
