"""Remove overlapping detections with non-maximum suppression (NMS)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.boxes import (
    rank_detections,
    filter_by_score,
    non_max_suppression,
)
from sparkathlon.plans.detection.cells import read_images
from sparkathlon.plans.job import JobResult, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import ANSWER_KEY, write_answers

# Each pair holds the score a box must exceed and the maximum IoU it may have with a higher-scoring box.
DEFAULT_NMS_THRESHOLDS = (-math.inf, 0.05)
STRICT_NMS_THRESHOLDS = (0.97, 0.4)
SUBTASK_THRESHOLDS = {1: DEFAULT_NMS_THRESHOLDS, 2: STRICT_NMS_THRESHOLDS}


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the detection CSV splits, write the boxes kept by NMS to ``answers`` and invalid images to ``set_aside``."""
    images = read_images(spark, input_dir, output_dir).withColumn(
        "ranked", rank_detections("boxes", "scores")
    )
    subtask_results = (
        F.struct(
            F.lit(subtask),
            non_max_suppression(
                filter_by_score("ranked", score_threshold), iou_threshold
            ),
        )
        for subtask, (score_threshold, iou_threshold) in SUBTASK_THRESHOLDS.items()
    )
    nms_df = materialize(
        images.select(
            "image_id", F.inline(F.array(*subtask_results)).alias("subtask_id", "kept")
        )
    )
    answers = nms_df.select(
        "subtask_id", F.col("image_id").cast("string"), F.to_json("kept.box")
    )
    write_answers(f"{output_dir}/answers", answers.toDF(*ANSWER_KEY, "answer"))
    result_df = nms_df.selectExpr(
        "image_id",
        "subtask_id",
        "kept.position AS kept_positions",
        "kept.box AS kept_boxes",
    )
    return JobResult(result_df)


def box_suppression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the boxes kept by NMS for each valid image, under both the default and strict thresholds."""
    return run_on_csv_splits(spark, tables_dir, "image_detections", run)
