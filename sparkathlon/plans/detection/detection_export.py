"""Export high-confidence detections of known categories in xywh (x, y, width, height) format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.boxes import xyxy_to_xywh
from sparkathlon.functions.json_text import get_int_field, parse_object_array
from sparkathlon.operators.encoding import numbered_values
from sparkathlon.operators.joins import lookup_join
from sparkathlon.plans.detection.cells import read_images
from sparkathlon.plans.job import JobResult, filter_splits, run_on_csv_splits
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.delimited import read_splits
from sparkathlon.sources.tables import SCHEMAS


def build_category_index(train_df: DataFrame) -> DataFrame:
    """Map each annotated ``category_id`` to a ``class_index``. Indexes start at 1 because 0 is the background class."""
    annotations_df = train_df.select(
        F.explode(parse_object_array("annotation")).alias("object")
    )
    categories = annotations_df.select(
        get_int_field("object", "category_id").alias("category_id")
    )
    return numbered_values(categories, "category_id", "class_index", start=1)


def get_confident_detections(
    images: DataFrame, categories: DataFrame, least_score: float
) -> DataFrame:
    """Return one row per detection of a known category scoring at least ``least_score``, with an xywh ``bbox``."""
    detections = F.posexplode(F.arrays_zip("boxes", "scores", "labels")).alias(
        "position", "detection"
    )
    confident_df = (
        images.select("image_id", "split", detections)
        .filter(F.col("detection.scores") >= least_score)
        .withColumn("category_id", F.col("detection.labels").try_cast("int"))
    )
    bbox = F.transform(
        xyxy_to_xywh(F.col("detection.boxes")), lambda value: F.bround(value, 2)
    ).alias("bbox")
    score = F.bround("detection.scores", 4).alias("score")
    matched_df = lookup_join(confident_df, categories, "category_id", "inner")
    return matched_df.select(
        "image_id", "split", "position", "category_id", "class_index", bbox, score
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, least_score: float = 0.42
) -> JobResult:
    """Read the detection CSV splits and write one JSON array per test image to ``answers``.

    Invalid images are recorded in ``set_aside``.
    """
    raw_df = read_splits(spark, input_dir, SCHEMAS["image_detections"])
    images, categories = run_concurrently(
        spark,
        lambda: read_images(spark, input_dir, output_dir, "labels"),
        lambda: build_category_index(filter_splits(raw_df, "train")),
    )
    detections = materialize(get_confident_detections(images, categories, least_score))

    entries = F.collect_list(
        F.struct("position", F.struct("bbox", "category_id", "score").alias("entry"))
    )
    json_df = (
        filter_splits(detections, "test")
        .groupBy("image_id")
        .agg(F.to_json(F.sort_array(entries)["entry"]).alias("cell"))
    )
    export_df = (
        filter_splits(raw_df, "test")
        .select("image_id")
        .join(json_df, "image_id", "left")
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(export_df, "image_id", {1: F.coalesce("cell", F.lit("[]"))}),
    )
    return JobResult(detections.drop("split"))


def detection_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per high-confidence detection whose category appears in the training annotations."""
    return run_on_csv_splits(spark, tables_dir, "image_detections", run)
