"""Bounding box operations for object detection. A box is [x1, y1, x2, y2]; each row holds one image's array of boxes.

Non-maximum suppression and matching are sequential within an image, so they are implemented as folds over that array.
They run in the JVM, in parallel across images and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, let

MIN_UNION_AREA = 1e-6

_DETECTIONS_SCHEMA = "array<struct<score:double,position:int,box:array<double>>>"
_MATCHES_SCHEMA = "array<struct<score:double,iou:double,truth:int>>"


def _sides(box: Column) -> tuple[Column, Column]:
    return F.greatest(box[2] - box[0], F.lit(0.0)), F.greatest(
        box[3] - box[1], F.lit(0.0)
    )


def box_area(box: Column) -> Column:
    """Return the box area, clamping a negative width or height to 0."""
    width, height = _sides(box)
    return width * height


def box_perimeter(box: Column) -> Column:
    """Return the box perimeter, clamping a negative width or height to 0."""
    width, height = _sides(box)
    return 2 * (width + height)


def xyxy_to_xywh(box: Column) -> Column:
    """Convert a box to [x, y, width, height]. Negative sizes are preserved."""
    return F.array(box[0], box[1], box[2] - box[0], box[3] - box[1])


def xywh_to_xyxy(xywh: Column) -> Column:
    """Convert [x, y, width, height] to corner coordinates. Inverse of :func:`xyxy_to_xywh`."""
    return F.array(xywh[0], xywh[1], xywh[0] + xywh[2], xywh[1] + xywh[3])


def iou(box_a: Column, box_b: Column) -> Column:
    """Compute intersection over union. Most pairs do not overlap and short-circuit after one or two comparisons."""
    a = [box_a[i] for i in range(4)]
    b = [box_b[i] for i in range(4)]
    width, height = (
        F.least(a[axis + 2], b[axis + 2]) - F.greatest(a[axis], b[axis])
        for axis in (0, 1)
    )
    intersection = width * height
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - intersection
    return F.when(
        (width > 0) & (height > 0),
        intersection / F.greatest(union, F.lit(MIN_UNION_AREA)),
    ).otherwise(0.0)


def rank_detections(boxes: ColumnOrName, scores: ColumnOrName) -> Column:
    """Return structs of ``score``, input ``position`` and ``box``, sorted by descending score and then by position."""
    keys = F.sort_array(
        F.transform(
            scores, lambda score, i: F.struct((-score).alias("key"), i.alias("place"))
        )
    )
    ranked = F.transform(
        keys,
        lambda key: F.struct(-key["key"], key["place"], F.get(boxes, key["place"])),
    )
    return ranked.cast(_DETECTIONS_SCHEMA)


def filter_by_score(detections: ColumnOrName, threshold: Column | float) -> Column:
    """Keep the detections or matches whose score exceeds the threshold."""
    return F.filter(detections, lambda detection: detection["score"] > threshold)


def non_max_suppression(
    ranked_detections: ColumnOrName, iou_threshold: Column | float
) -> Column:
    """Apply non-maximum suppression: drop a detection if its IoU with an already selected one exceeds the threshold."""

    def add_unless_suppressed(selected: Column, candidate: Column) -> Column:
        is_suppressed = F.exists(
            selected,
            lambda previous: iou(previous["box"], candidate["box"]) > iou_threshold,
        )
        return F.when(is_suppressed, selected).otherwise(
            F.concat(selected, F.array(candidate))
        )

    return F.aggregate(
        ranked_detections, F.array().cast(_DETECTIONS_SCHEMA), add_unless_suppressed
    )


def match_greedily(
    ranked_detections: ColumnOrName, gt_boxes: ColumnOrName, min_iou: float
) -> Column:
    """Greedily match detections to ground truth boxes, returning structs of ``score``, ``iou`` and ``truth`` index.

    Each detection, in order, is assigned the unmatched ground truth box with the highest IoU, provided that it is at
    least ``min_iou``. Ties are broken by the lowest index.
    """

    def match_detection(matches: Column, detection: Column) -> Column:
        def score_candidate(gt_box: Column, index: Column) -> Column:
            return F.struct(
                iou(detection["box"], gt_box).alias("iou"), (-index).alias("earliness")
            )

        def is_eligible(candidate: Column) -> Column:
            return (candidate["iou"] >= min_iou) & ~F.array_contains(
                matches["truth"], -candidate["earliness"]
            )

        def append_match(best: Column) -> Column:
            match = F.array(
                F.struct(detection["score"], best["iou"], -best["earliness"])
            ).cast(_MATCHES_SCHEMA)
            return F.when(best.isNull(), matches).otherwise(F.concat(matches, match))

        return let(
            F.array_max(
                F.filter(F.transform(as_column(gt_boxes), score_candidate), is_eligible)
            ),
            append_match,
        )

    return F.aggregate(
        ranked_detections, F.array().cast(_MATCHES_SCHEMA), match_detection
    )
