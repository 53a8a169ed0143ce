"""Parse detector output stored as JSON arrays in CSV columns and quarantine invalid rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.json_text import integer_list, number_list, number_table
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.runtime import materialize, spread
from sparkathlon.sources.delimited import read_splits, write_csv
from sparkathlon.sources.tables import SCHEMAS

_parse_boxes = partial(number_table, width=4)
_LIST_PARSERS = {
    "boxes": ("pred_boxes", _parse_boxes),
    "scores": ("pred_scores", number_list),
    "labels": ("pred_labels", integer_list),
    "truths": ("gt_boxes", _parse_boxes),
}


def parse_detection_columns(images: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse each image's ``boxes``, ``scores`` and any ``extra_cols`` ('labels', 'truths') into arrays.

    The ``problem`` column holds the first validation error, or null if the row is valid.
    """
    array_cols, validation_errors = {}, []
    for name in ("boxes", "scores", *extra_cols):
        source_col, parse = _LIST_PARSERS[name]
        array_cols[name] = parse(source_col)
        validation_errors += [
            F.when(F.isnull(source_col), f"{source_col} is missing"),
            F.when(F.isnull(name), f"{source_col} is unreadable"),
        ]
        if name in ("scores", "labels"):
            validation_errors.append(
                F.when(
                    F.size(name) != F.size("boxes"),
                    f"{source_col} and pred_boxes differ in length",
                )
            )
    parsed_df = with_columns_evaluated_once(spread(images, "image_id"), array_cols)
    return parsed_df.select(
        "image_id",
        "split",
        *array_cols,
        F.coalesce(*validation_errors).alias("problem"),
    )


def filter_valid_images(parsed_df: DataFrame) -> DataFrame:
    """Return the images that passed validation."""
    return parsed_df.filter(F.isnull("problem")).drop("problem")


def read_images(
    spark: SparkSession, input_dir: str, output_dir: str, *extra_cols: str
) -> DataFrame:
    """Return the valid images from the CSV splits. Write the rest to ``set_aside`` with their validation error."""
    parsed_df = materialize(
        parse_detection_columns(
            read_splits(spark, input_dir, SCHEMAS["image_detections"]), *extra_cols
        )
    )
    write_csv(
        parsed_df.filter(F.isnotnull("problem")).select("image_id", "split", "problem"),
        f"{output_dir}/set_aside",
    )
    return filter_valid_images(parsed_df)
