"""Evaluate filtered detections against ground-truth boxes and tune the score and NMS thresholds."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.boxes import (
    match_greedily,
    rank_detections,
    filter_by_score,
    non_max_suppression,
)
from sparkathlon.functions.numeric import safe_divide
from sparkathlon.functions.vectors import array_sum
from sparkathlon.operators.metrics import f_score
from sparkathlon.operators.ordering import top_n_rows
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.plans.detection.box_suppression import STRICT_NMS_THRESHOLDS
from sparkathlon.plans.detection.cells import (
    parse_detection_columns,
    read_images,
    filter_valid_images,
)
from sparkathlon.plans.job import JobResult, run_on_csv_splits
from sparkathlon.runtime import materialize, create_local_df
from sparkathlon.sources.tables import load_table

MATCH_IOU_THRESHOLD = 0.5
F1_WEIGHT, F2_WEIGHT = 0.6, 0.4
SCORE_THRESHOLDS = [0.8, 0.9, 0.97]
NMS_IOU_THRESHOLDS = [0.05, 0.2, 0.4]

COUNT_COLUMNS = ("tp", "fp", "fn")


def detection_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the weighted average of F1 and F2 used to rank detectors, or 0 if there are no true positives."""
    return F1_WEIGHT * f_score(tp, fp, fn) + F2_WEIGHT * f_score(tp, fp, fn, beta=2)


def with_matches(
    images: DataFrame, score_threshold: float, iou_threshold: Column | float
) -> DataFrame:
    """Add the detections ``kept`` after score filtering and NMS, and their ``matches`` with the ground-truth boxes."""
    kept_detections = non_max_suppression(
        filter_by_score(rank_detections("boxes", "scores"), score_threshold),
        iou_threshold,
    )
    filtered_df = with_columns_evaluated_once(images, {"kept": kept_detections})
    return with_columns_evaluated_once(
        filtered_df, {"matches": match_greedily("kept", "truths", MATCH_IOU_THRESHOLD)}
    )


def _confusion_count_columns(detections: Column, matches: Column) -> list[Column]:
    tp = F.size(matches)
    return [
        tp.alias("tp"),
        (F.size(detections) - tp).alias("fp"),
        (F.size("truths") - tp).alias("fn"),
    ]


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the detection CSV splits, write overall metrics to ``report.json`` and invalid images to ``set_aside``."""
    matched_df = with_matches(
        read_images(spark, input_dir, output_dir, "truths"), *STRICT_NMS_THRESHOLDS
    )
    stat_cols = array_sum("matches.iou").alias("matched_iou"), F.size("boxes").alias(
        "predicted"
    )
    image_stats = materialize(
        matched_df.select(
            "image_id",
            *_confusion_count_columns(F.col("kept"), F.col("matches")),
            *stat_cols,
        )
    )

    tp, fp, fn = map(F.sum, COUNT_COLUMNS)
    overall_metrics = {
        "precision": safe_divide(tp, tp + fp, 0.0),
        "recall": safe_divide(tp, tp + fn, 0.0),
        "f1": f_score(tp, fp, fn),
        "f2": f_score(tp, fp, fn, beta=2),
        "score": detection_score(tp, fp, fn),
        "mean_true_boxes": safe_divide(tp + fn, F.count("*")),
        "mean_predicted_boxes": F.avg("predicted"),
        "mean_kept_boxes": safe_divide(tp + fp, F.count("*")),
    }
    report = (
        image_stats.agg(
            *(metric.alias(name) for name, metric in overall_metrics.items())
        )
        .first()
        .asDict()
    )
    f_score_cols = {
        f"f{beta}": f_score(*map(F.col, COUNT_COLUMNS), beta=beta, default=1.0)
        for beta in (1, 2)
    }
    result_df = image_stats.drop("predicted").withColumns(
        {**f_score_cols, "overall_score": F.lit(report["score"])}
    )
    return JobResult(result_df, report).reported(output_dir)


def detection_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return TP, FP, FN and F-scores per labelled image under the strict thresholds, plus the overall score."""
    return run_on_csv_splits(spark, tables_dir, "image_detections", run)


def detection_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the nine combinations of score threshold and NMS IoU threshold by overall detection score.

    NMS and matching process boxes in descending score order, so a higher score threshold only truncates the result
    of the lowest one. Each image is therefore matched once per IoU threshold rather than once per combination.
    """
    images = filter_valid_images(
        parse_detection_columns(
            load_table(spark, tables_dir, "image_detections"), "truths"
        )
    )
    thresholded_cols = (
        filter_by_score(name, F.col("score_cut")) for name in ("kept", "matches")
    )
    counts_df = (
        with_matches(
            images.withColumn("iou_limit", F.explode(F.lit(NMS_IOU_THRESHOLDS))),
            min(SCORE_THRESHOLDS),
            F.col("iou_limit"),
        )
        .withColumn("score_cut", F.explode(F.lit(SCORE_THRESHOLDS)))
        .select("score_cut", "iou_limit", *_confusion_count_columns(*thresholded_cols))
    )
    grid_rows = [
        (*thresholds, 0, 0, 0)
        for thresholds in product(SCORE_THRESHOLDS, NMS_IOU_THRESHOLDS)
    ]
    scored_df = (
        counts_df.unionByName(create_local_df(spark, grid_rows, counts_df.schema))
        .groupBy("score_cut", "iou_limit")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .withColumn("score", detection_score(*map(F.col, COUNT_COLUMNS)))
    )
    return top_n_rows(
        scored_df, len(grid_rows), [-F.col("score"), "score_cut", "iou_limit"]
    )
