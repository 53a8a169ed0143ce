"""Compute the score-weighted centroid of the detections in each image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.boxes import box_area, box_perimeter
from sparkathlon.functions.numeric import clip
from sparkathlon.functions.vectors import array_sum
from sparkathlon.plans.detection.cells import (
    parse_detection_columns,
    filter_valid_images,
)
from sparkathlon.sources.tables import load_table

IMAGE_SIZE = 640
# Prevents floating-point error from flooring an integer coordinate to the previous pixel.
PIXEL_EPSILON = 1e-9


def _weighted_centroid(axis: int) -> Column:
    total_weight = array_sum("scores")
    weighted_sum = array_sum(
        F.zip_with(
            "boxes",
            "scores",
            lambda box, score: (box[axis] + box[axis + 2]) / 2 * score,
        )
    )
    return F.when(total_weight > 0, weighted_sum / total_weight).otherwise(
        IMAGE_SIZE / 2
    )


def _to_pixel_index(coordinate_col: str) -> Column:
    return F.floor(clip(F.col(coordinate_col) + PIXEL_EPSILON, 1, IMAGE_SIZE)).cast(
        "int"
    )


def weighted_box_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the score-weighted centroid, total area and total perimeter of each valid image's boxes.

    The centroid defaults to the image centre when the total score is not positive.
    """
    images = filter_valid_images(
        parse_detection_columns(load_table(spark, tables_dir, "image_detections"))
    )
    return images.withColumns(
        {"centre_x": _weighted_centroid(0), "centre_y": _weighted_centroid(1)}
    ).select(
        "image_id",
        "centre_x",
        "centre_y",
        _to_pixel_index("centre_x").alias("pixel_x"),
        _to_pixel_index("centre_y").alias("pixel_y"),
        array_sum(F.transform("boxes", box_area)).alias("total_area"),
        array_sum(F.transform("boxes", box_perimeter)).alias("total_perimeter"),
    )
