"""Cleaning, imputation and encoding of used-car listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag, is_finite, safe_divide, recode
from sparkathlon.functions.text import first_match, first_word, split_delimited
from sparkathlon.learning.features import MISSING_CATEGORY
from sparkathlon.operators.encoding import (
    multi_hot,
    one_hot,
    collect_sorted_levels,
    substring_multi_hot,
)
from sparkathlon.operators.profiling import missing_count
from sparkathlon.operators.quantiles import compute_medians
from sparkathlon.operators.scaling import fill_nulls
from sparkathlon.operators.statistics import compute_joint_mode
from sparkathlon.runtime import (
    new_scratch_path,
    run_concurrently,
    create_local_df,
    spread,
)
from sparkathlon.sources.delimited import write_csv
from sparkathlon.sources.tables import LISTING_NUMERIC_COLUMNS, load_table

LISTING_CATEGORIES = ("fuel_type", "body_type", "gearbox", "colour", "drive")
ADVERT_COLUMNS = (
    "title",
    "place",
    *LISTING_NUMERIC_COLUMNS,
    "engine_size",
    *LISTING_CATEGORIES,
    "doors",
    "mot_till",
    "extras",
)
MAX_NULL_FIELDS = 7
# Numeric value for each category of the doors column.
DOOR_COUNTS = {"2 - 3 doors": 2.5, "4 - 5 doors": 4.5, "6 doors": 6.0}
# The extras that count as safety equipment.
SAFETY_EXTRAS = ["Alarm", "Camera", "Lane assist", "Parking sensors"]


def has_valid_price() -> Column:
    """Return whether the price is finite and positive, and therefore usable as a training label."""
    return is_finite("price") & (F.col("price") > 0)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Parse compound strings into typed columns, and flag listings with too many nulls or no parseable engine size."""
    litres = F.translate(
        first_match("engine_size", r"\A([0-9][,.][0-9])L\z", 1), ",", "."
    ).cast("double")
    is_electric = F.col("engine_size").eqNullSafe("Electric")
    month, year = (
        first_match("mot_till", r"\A([0-9]{2})/([0-9]{4})\z", group).cast("int")
        for group in (1, 2)
    )
    null_count = missing_count(listings, ADVERT_COLUMNS)
    return listings.withColumns(
        {
            "make": first_word("title"),
            "town": F.substring_index("place", ",", 1),
            "mot_month": month,
            "mot_year": year,
            "litres": F.zeroifnull(litres),
            "electric": flag(is_electric),
            "door_count": recode("doors", DOOR_COUNTS),
            "colour": F.coalesce("colour", F.lit(MISSING_CATEGORY)),
            "null_cells": null_count,
            "abnormal": (null_count > MAX_NULL_FIELDS)
            | (litres.isNull() & ~is_electric),
        }
    )


def listing_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's make, town, MOT expiry, engine and doors as typed columns, with data quality flags."""
    cleaned = clean_listings(load_table(spark, tables_dir, "car_listings"))
    typed_columns = (
        "make",
        "town",
        "mot_month",
        "mot_year",
        "litres",
        "electric",
        "door_count",
        "colour",
    )
    return cleaned.select("listing_id", *typed_columns, "null_cells", "abnormal")


def listing_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute nulls in all splits with the train split's median, mean, mode or joint mode, depending on the column."""
    listings = load_table(spark, tables_dir, "car_listings")
    train = listings.filter(F.col("split") == "train")
    train_stats = run_concurrently(
        spark,
        lambda: compute_medians(train, ["power_hp"]),
        lambda: train.agg(F.avg("mileage_km").alias("mileage_km")).first().asDict(),
        lambda: compute_joint_mode(train, ["colour"]),
        lambda: compute_joint_mode(train, ["fuel_type", "body_type", "gearbox"]),
    )
    fill_values = {
        name: value for stats in train_stats for name, value in stats.items()
    }
    widened = listings.withColumns(
        {name: F.col(name).cast("double") for name in ("power_hp", "mileage_km")}
    )
    return fill_nulls(widened, fill_values, indicator="was_null").select(
        "listing_id", *fill_values, "was_null"
    )


def encode_indicators(listings: DataFrame, vocabulary_dir: str) -> DataFrame:
    """One-hot encode body types, multi-hot encode extras, and write both vocabularies to ``vocabulary_dir``."""
    vocabularies = {
        # Drop the first level to avoid collinearity with the intercept.
        "body_type": collect_sorted_levels(
            listings.filter(F.col("split") == "train"), "body_type"
        )[1:],
        "extras": collect_sorted_levels(listings, F.explode(split_delimited("extras"))),
    }
    vocabulary_rows = (
        (name, *entry)
        for name, levels in vocabularies.items()
        for entry in enumerate(levels)
    )
    schema = "vocabulary string, position int, value string"
    write_csv(
        create_local_df(listings.sparkSession, vocabulary_rows, schema), vocabulary_dir
    )
    return listings.withColumn("entries", split_delimited("extras")).select(
        "listing_id",
        one_hot("body_type", vocabularies["body_type"]).alias("body_flags"),
        multi_hot("entries", vocabularies["extras"]).alias("extra_flags"),
        substring_multi_hot("extras", vocabularies["extras"]).alias(
            "extra_substring_flags"
        ),
        safe_divide(
            F.size(F.array_intersect("entries", F.lit(SAFETY_EXTRAS))),
            F.size("entries"),
        ).alias("safety_share"),
    )


def indicator_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each listing's body type and extras as indicator arrays, using the same vocabularies for all splits."""
    listings = load_table(spark, tables_dir, "car_listings").select(
        "listing_id", "split", "body_type", "extras"
    )
    return encode_indicators(
        spread(listings, "listing_id"), new_scratch_path(spark, "vocabularies")
    )
