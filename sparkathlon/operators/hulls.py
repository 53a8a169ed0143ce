"""Convex hulls per group. Partial hulls are mergeable: the hull of two hulls equals the hull of all their points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.operators.aggregates import Aggregate, aggregate_groups


def convex_hull_vertices(points: np.ndarray) -> np.ndarray:
    """Return the convex hull's vertices, anticlockwise from the lexicographically smallest point.

    Uses Quickhull (Barber et al., 1996).
    """
    points = np.unique(points, axis=0)
    vertices = []
    edge_stack = [(points[-1], points[0], points), (points[0], points[-1], points)][
        : len(points)
    ]
    while edge_stack:
        start, end, candidates = edge_stack.pop()
        (dx, dy), offsets = end - start, candidates - start
        cross_products = offsets[:, 0] * dy - offsets[:, 1] * dx
        if len(outside_points := candidates[cross_products > 0]):
            farthest = candidates[cross_products.argmax()]
            edge_stack += [
                (farthest, end, outside_points),
                (start, farthest, outside_points),
            ]
        else:
            vertices.append(start)
    return np.array(vertices)


def convex_hulls_by_group(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Return each group's point count (``points``), hull vertices (``corners``) and hull ``area``.

    Non-finite points are ignored, and groups with no finite points are omitted.
    """

    def summarise(batch: pa.RecordBatch) -> tuple:
        return len(batch), convex_hull_vertices(
            np.column_stack([batch[x_col], batch[y_col]])
        )

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], convex_hull_vertices(np.vstack([left[1], right[1]]))

    def finalize(summary: tuple) -> tuple:
        count, vertices = summary
        dx, dy = (vertices - vertices[0]).T
        return count, vertices.tolist(), float(dx[:-1] @ dy[1:] - dy[:-1] @ dx[1:]) / 2

    points_df = df.filter(is_finite(x_col, y_col)).select(
        *keys, *(F.col(name).cast("double") for name in (x_col, y_col))
    )
    hull_agg = Aggregate(
        summarise,
        merge,
        finalize,
        "points bigint, corners array<array<double>>, area double",
    )
    return aggregate_groups(points_df, keys, hull_agg)
