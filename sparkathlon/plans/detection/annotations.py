"""Convert ground-truth annotations into training targets for an object detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.boxes import xywh_to_xyxy
from sparkathlon.functions.json_text import get_int_field, parse_object_array
from sparkathlon.functions.vectors import is_finite_vector
from sparkathlon.operators.joins import lookup_join
from sparkathlon.plans.detection.detection_export import build_category_index
from sparkathlon.plans.job import filter_splits
from sparkathlon.sources.tables import load_table


def annotation_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the class index and xyxy box of each training annotation that has a category and a valid box."""
    train_df = filter_splits(load_table(spark, tables_dir, "image_detections"), "train")
    annotations_df = train_df.select(
        "image_id",
        F.posexplode(parse_object_array("annotation")).alias("position", "object"),
    ).select(
        "image_id",
        "position",
        get_int_field("object", "category_id").alias("category_id"),
        F.try_variant_get("object", "$.bbox", "array<double>").alias("extent"),
    )
    valid_df = lookup_join(
        annotations_df.filter(is_finite_vector("extent", 4)),
        build_category_index(train_df),
        "category_id",
        "inner",
    )
    box = xywh_to_xyxy(F.col("extent")).alias("box")
    return valid_df.select("image_id", "position", "category_id", "class_index", box)
