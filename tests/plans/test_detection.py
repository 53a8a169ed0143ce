"""Test non-maximum suppression (NMS) and box matching against sequential reference implementations."""

from __future__ import annotations

import json
from itertools import product

import numpy as np
import pytest

from sparkathlon.plans.detection import (
    box_suppression,
    detection_export,
    detection_scoring,
)
from tests.support import (
    assert_same_rows,
    read_table,
    read_output_csv,
    read_output_report,
)


def parse_json_array(raw_json: str | None, row_shape: tuple) -> np.ndarray | None:
    """Parse a JSON list into a float array, or return None unless it holds finite numeric rows of `row_shape`."""
    try:
        values = np.array(json.loads(raw_json))
    except (TypeError, ValueError):
        return None
    if (
        values.dtype.kind in "if"
        and (values.shape[1:] == row_shape or values.shape == (0,))
        and np.isfinite(values).all()
    ):
        return values.reshape(-1, *row_shape).astype(float)
    return None


@pytest.fixture(scope="module")
def images(tables) -> dict[int, tuple]:
    """Map each image with valid predictions to its boxes, scores and ground truth (None if invalid)."""
    valid_images = {}
    for image in read_table(tables, "image_detections").itertuples():
        boxes = parse_json_array(image.pred_boxes, (4,))
        scores = parse_json_array(image.pred_scores, ())
        if boxes is not None and scores is not None and len(boxes) == len(scores):
            valid_images[image.image_id] = (
                boxes,
                scores,
                parse_json_array(image.gt_boxes, (4,)),
            )
    return valid_images


def box_iou(a: np.ndarray, b: np.ndarray) -> float:
    def area(x1, y1, x2, y2) -> float:
        return max(x2 - x1, 0) * max(y2 - y1, 0)

    intersection = area(*map(max, a[:2], b[:2]), *map(min, a[2:], b[2:]))
    return intersection / max(area(*a) + area(*b) - intersection, 1e-6)


def reference_nms(
    boxes: np.ndarray, scores: np.ndarray, score_threshold: float, iou_threshold: float
) -> list[int]:
    keep_indices = []
    for i in sorted(range(len(scores)), key=lambda i: -scores[i]):
        if scores[i] > score_threshold and all(
            box_iou(boxes[j], boxes[i]) <= iou_threshold for j in keep_indices
        ):
            keep_indices.append(i)
    return keep_indices


def outcome(
    boxes, scores, gt_boxes, score_threshold: float, iou_threshold: float
) -> tuple[int, int, int, float]:
    unmatched_gt = list(gt_boxes)
    keep_indices = reference_nms(boxes, scores, score_threshold, iou_threshold)
    matched_ious = []
    for i in keep_indices:
        ious = [box_iou(boxes[i], gt_box) for gt_box in unmatched_gt]
        if max(ious, default=0) >= 0.5:
            matched_ious.append(max(ious))
            del unmatched_gt[np.argmax(ious)]
    return (
        len(matched_ious),
        len(keep_indices) - len(matched_ious),
        len(unmatched_gt),
        float(sum(matched_ious)),
    )


def f_scores(tp: int, fp: int, fn: int) -> tuple[float, float]:
    return (
        (2 * tp / (2 * tp + fp + fn), 5 * tp / (5 * tp + 4 * fn + fp))
        if tp + fp + fn
        else (1.0, 1.0)
    )


def evaluate_detections(
    images: dict, score_threshold: float, iou_threshold: float
) -> tuple[dict, list[int], float]:
    per_image = {
        image_id: outcome(*image, score_threshold, iou_threshold)
        for image_id, image in images.items()
        if image[2] is not None
    }
    totals = [sum(counts[i] for counts in per_image.values()) for i in range(3)]
    return per_image, totals, float(np.dot(f_scores(*totals), (0.6, 0.4)))


def test_box_suppression(spark, tables, images, exported, tmp_path):
    expected = []
    for (image_id, (boxes, scores, _)), (subtask, thresholds) in product(
        images.items(), box_suppression.SUBTASK_THRESHOLDS.items()
    ):
        keep_indices = reference_nms(boxes, scores, *thresholds)
        expected.append((image_id, subtask, keep_indices, boxes[keep_indices].tolist()))
    assert_same_rows(
        box_suppression.run(spark, exported("image_detections"), str(tmp_path)).rows,
        expected,
    )
    rejected = {
        int(row["image_id"]): row["problem"]
        for row in read_output_csv(tmp_path / "set_aside")
    }
    assert set(rejected) == set(read_table(tables, "image_detections").index) - set(
        images
    )
    assert {
        "pred_boxes is unreadable",
        "pred_scores and pred_boxes differ in length",
    } <= set(rejected.values())


def test_detection_scoring(spark, images, exported, tmp_path):
    per_image, (tp, fp, _), score = evaluate_detections(images, 0.97, 0.4)
    result_df = detection_scoring.run(
        spark, exported("image_detections"), str(tmp_path)
    ).rows
    assert_same_rows(
        result_df,
        (
            (image_id, *counts, *f_scores(*counts[:3]), score)
            for image_id, counts in per_image.items()
        ),
    )
    assert read_output_report(tmp_path)["mean_kept_boxes"] == pytest.approx(
        (tp + fp) / len(per_image)
    )


def test_threshold_sweep_matches_individual_evaluations(spark, tables, images):
    evaluations = []
    for thresholds in product((0.8, 0.9, 0.97), (0.05, 0.2, 0.4)):
        _, totals, score = evaluate_detections(images, *thresholds)
        evaluations.append((*thresholds, *totals, score))
    expected = (
        (*row, rank)
        for rank, row in enumerate(sorted(evaluations, key=lambda row: -row[-1]), 1)
    )
    assert_same_rows(
        detection_scoring.detection_threshold_sweep(spark, tables), expected
    )


def test_every_test_image_is_exported_as_a_json_list(spark, tables, exported, tmp_path):
    rows = (
        detection_export.run(spark, exported("image_detections"), str(tmp_path))
        .rows.orderBy("position")
        .collect()
    )
    expected = {
        image_id: []
        for image_id in read_table(tables, "image_detections")
        .query("split == 'test'")
        .index
    }
    for row in rows:
        expected.get(row.image_id, []).append(
            {"bbox": row.bbox, "category_id": row.category_id, "score": row.score}
        )
    assert {
        int(row["datapointID"]): json.loads(row["answer"])
        for row in read_output_csv(tmp_path / "answers")
    } == expected
