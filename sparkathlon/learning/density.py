"""Exact 2D DBSCAN that avoids enumerating neighbour pairs in dense regions.

Points are bucketed into grid cells whose diagonal equals the radius (Gunawan, 2013), so all points in a cell are
neighbours. Every point in a dense cell is a core point, so neighbour counts are only needed for the few points in
sparse cells. Clusters are computed as connected components over cells rather than points.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.operators.components import connected_components
from sparkathlon.operators.joins import lookup_join, with_group_totals
from sparkathlon.runtime import materialize

# Each level splits a subcell into a ZOOM x ZOOM grid. After MAX_ZOOMS levels, subcells are finer than double precision.
ZOOM, MAX_ZOOMS = 4, 28

_CELL_COLUMNS = ["cell_x", "cell_y"]
_NEIGHBOUR_CELL_OFFSETS = [
    {"dx": dx, "dy": dy} for dx, dy in product(range(-2, 3), repeat=2)
]


def dbscan(
    df: DataFrame,
    key: str,
    x: ColumnOrName,
    y: ColumnOrName,
    radius: float,
    min_samples: int,
) -> DataFrame:
    """Return each ``key`` with its ``is_core`` flag and ``cluster_id``, which is null for noise points.

    A core point has at least ``min_samples`` points within ``radius``, including itself. A cluster's id is its
    smallest core point key. A border point is assigned the smallest cluster id among its core neighbours.
    """
    side = radius / math.sqrt(2) * (1 - 1e-9)
    x, y = as_column(x), as_column(y)
    cell_cols = F.floor(x / side).alias("cell_x"), F.floor(y / side).alias("cell_y")
    points = materialize(
        df.select(
            F.col(key).alias("id"),
            F.struct(x.alias("x"), y.alias("y")).alias("at"),
            *cell_cols,
        )
    )

    flagged = with_group_totals(
        points, _CELL_COLUMNS, (F.count("*") >= min_samples).alias("is_dense")
    )
    sparse = _aggregate_neighbours(
        flagged.filter(~F.col("is_dense")),
        points,
        radius,
        F.count("*").alias("neighbours"),
    )
    sparse = materialize(sparse)
    is_core = F.col("neighbours") >= min_samples
    cores = (
        flagged.filter("is_dense")
        .drop("is_dense")
        .unionByName(sparse.filter(is_core).drop("neighbours"))
    )
    cores = materialize(
        with_group_totals(cores, _CELL_COLUMNS, F.min("id").alias("node"))
    )

    components = connected_components(_find_connected_cells(cores, side, radius))
    cores = lookup_join(cores, components, "node").withColumn(
        "cluster_id", F.coalesce("component", "node")
    )
    non_cores = sparse.filter(~is_core)
    borders = _aggregate_neighbours(
        non_cores, cores, radius, F.min("cluster_id").alias("cluster_id")
    )
    non_cores = (
        non_cores.select("id")
        .join(borders, "id", "left")
        .select("id", F.lit(False).alias("is_core"), "cluster_id")
    )
    cores = cores.select("id", F.lit(True).alias("is_core"), "cluster_id")
    return cores.unionByName(non_cores).withColumnRenamed("id", key)


def _is_within_radius(dx: Column, dy: Column, radius: float) -> Column:
    return F.sqrt(dx * dx + dy * dy) <= radius


def _are_neighbours(a: Column, b: Column, radius: float) -> Column:
    return _is_within_radius(a["x"] - b["x"], a["y"] - b["y"], radius)


def _explode_to_neighbour_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to every cell that may contain a neighbour, overwriting its cell coordinates."""
    exploded = df.select(
        "*", F.inline(constant(_NEIGHBOUR_CELL_OFFSETS, "array<struct<dx:int,dy:int>>"))
    )
    return exploded.withColumns(
        {"cell_x": F.expr("cell_x + dx"), "cell_y": F.expr("cell_y + dy")}
    ).drop("dx", "dy")


def _aggregate_neighbours(
    sparse: DataFrame, points: DataFrame, radius: float, agg_expr: Column
) -> DataFrame:
    """Compute ``agg_expr`` over each sparse point's neighbours in ``points``.

    Sparse cells contain few points, so the join fan-out per row of ``points`` is bounded.
    """
    queries = _explode_to_neighbour_cells(
        materialize(
            sparse.select(
                *_CELL_COLUMNS, F.struct("id", "at", *_CELL_COLUMNS).alias("visitor")
            )
        )
    )
    neighbours = lookup_join(points, queries, _CELL_COLUMNS, "inner").filter(
        _are_neighbours(F.col("at"), F.col("visitor.at"), radius)
    )
    return (
        neighbours.groupBy("visitor")
        .agg(agg_expr)
        .select("visitor.*", "*")
        .drop("visitor")
    )


def _build_subcells(cores: DataFrame, side: float, depth: int) -> DataFrame:
    """Return the non-empty subcells at ``depth``, with their extreme points (min/max x, min/max y) in ``rim``."""

    def subcell_key(level: int) -> Column:
        offsets = (
            F.least(
                F.col(f"at.{axis}") / side - F.col(f"cell_{axis}"), F.lit(1 - 2**-53)
            )
            for axis in "xy"
        )
        return F.struct(
            "node",
            *(
                F.floor(offset * ZOOM**level).alias(axis)
                for offset, axis in zip(offsets, "xy")
            ),
        )

    extreme_points = F.array(
        *(
            agg_fn("at", f"at.{axis}")
            for axis in "xy"
            for agg_fn in (F.min_by, F.max_by)
        )
    )
    grouped = cores.groupBy(
        *_CELL_COLUMNS,
        subcell_key(depth).alias("patch"),
        subcell_key(max(depth - 1, 0)).alias("parent"),
    )
    return grouped.agg(extreme_points.alias("rim"))


def _find_connected_cells(cores: DataFrame, side: float, radius: float) -> DataFrame:
    """Return edges (``left_node``, ``right_node``) between cells that contain neighbouring core points.

    Two subcells are connected if any of their extreme points are neighbours, and are pruned if their bounding boxes
    are more than ``radius`` apart. This resolves nearly all pairs. The rest are subdivided until either case applies.
    """
    left = F.col("left_rim")
    right = F.col("right_rim")
    bbox_gaps = (
        F.greatest(
            left[min_idx][axis] - right[min_idx + 1][axis],
            right[min_idx][axis] - left[min_idx + 1][axis],
            F.lit(0.0),
        )
        for min_idx, axis in ((0, "x"), (2, "y"))
    )
    is_candidate = _is_within_radius(*bbox_gaps, radius)
    is_connected = F.exists(
        left, lambda a: F.exists(right, lambda b: _are_neighbours(a, b, radius))
    )
    node_cols = {
        f"{prefix}_node": F.col(f"{prefix}_patch.node") for prefix in ("left", "right")
    }

    cells = materialize(
        _build_subcells(cores, side, 0).select(*_CELL_COLUMNS, "patch", "rim")
    )
    exploded = _explode_to_neighbour_cells(
        cells.toDF(*_CELL_COLUMNS, "left_patch", "left_rim")
    )
    pairs = exploded.join(
        cells.toDF(*_CELL_COLUMNS, "right_patch", "right_rim"), _CELL_COLUMNS
    )
    pairs = pairs.filter(node_cols["left_node"] < node_cols["right_node"])
    edges = []
    for depth in range(1, MAX_ZOOMS + 1):
        candidates = pairs.filter(is_candidate).select(
            "left_patch", "right_patch", is_connected.alias("touches")
        )
        pairs = materialize(candidates.withColumns(node_cols))
        edges.append(pairs.filter("touches").select(*node_cols))
        unresolved = materialize(
            pairs.filter(~F.col("touches")).join(
                edges[-1], list(node_cols), "left_anti"
            )
        )
        if unresolved.isEmpty():
            break
        unresolved_nodes = unresolved.select(
            F.explode(F.array(*node_cols)).alias("node")
        ).distinct()
        subcells = materialize(
            _build_subcells(
                lookup_join(cores, unresolved_nodes, "node", "left_semi"), side, depth
            ).drop(*_CELL_COLUMNS)
        )
        pairs = unresolved.selectExpr(
            "left_patch AS left_parent", "right_patch AS right_parent"
        )
        for prefix in ("left", "right"):
            pairs = pairs.join(
                subcells.toDF(*(f"{prefix}_{name}" for name in subcells.columns)),
                f"{prefix}_parent",
            )
    return reduce(DataFrame.unionByName, edges)
