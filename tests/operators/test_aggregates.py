"""Test custom aggregates against Spark's built-ins, and convex hulls against their geometric definition."""

from __future__ import annotations

import math
from operator import add

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkathlon.operators.aggregates import Aggregate, aggregate_groups
from sparkathlon.operators.hulls import convex_hull_vertices
from sparkathlon.operators.moments import moments_per_group
from sparkathlon.plans.profiles.territories import KM_PER_DEGREE, vehicle_territories
from sparkathlon.runtime import create_local_df
from tests.support import assert_same_rows, settings, write_table


def test_moments_match_builtins_with_many_groups_and_hot_key(spark):
    df = spark.range(450_000).selectExpr(
        "IF(id < 300000, id div 3, 0) AS key", "hash(id) / 1e9 AS x", "id % 7 AS y"
    )
    actual_df = moments_per_group(df, ["key"], F.array("x", "y"))
    actual_df = actual_df.selectExpr("key", "count", "mean[0]", "covariance[0][1]")
    expected_df = df.groupBy("key").agg(
        F.count("*"), F.avg("x"), F.covar_samp("x", "y")
    )
    actual, expected = (
        np.column_stack(table.toArrow().sort_by("key").columns)
        for table in (actual_df, expected_df)
    )
    assert actual.shape == (100_000, 4) and np.allclose(actual, expected)


def test_edge_case_keys_across_batches_and_two_merge_levels(spark):
    keys = [
        (name, number) for name in ("a", "", None) for number in (1.0, math.nan, None)
    ]
    repeated_keys = [
        key for index, key in enumerate(keys) for _ in range(1 + 4 * index)
    ]
    df = create_local_df(spark, repeated_keys, "a string, b double")
    count_aggregate = Aggregate(len, add, lambda count: [count], "count long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual_df = aggregate_groups(
            df.repartition(4), ["a", "b"], count_aggregate, fan_in=2
        )
        assert_same_rows(actual_df, df.groupBy("a", "b").count().collect())
    assert aggregate_groups(df.limit(0), ["a"], count_aggregate).isEmpty()


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=25)
)
def test_hull_contains_all_points_and_is_strictly_convex(points):
    def cross_product(start, end, point):
        return (end[0] - start[0]) * (point[1] - start[1]) - (end[1] - start[1]) * (
            point[0] - start[0]
        )

    vertices = list(map(tuple, convex_hull_vertices(np.array(points, float))))
    assert (
        vertices[0] == min(points)
        and max(points) in vertices
        and len(vertices) == len(set(vertices) & set(points))
    )
    for edge in zip(vertices, [*vertices[1:], vertices[0]]):
        assert all(cross_product(*edge, point) >= 0 for point in points)
        assert all(
            cross_product(*edge, vertex) > 0
            for vertex in vertices
            if vertex not in edge
        )


def test_vehicle_territories_returns_hull_and_area(spark, tmp_path):
    positions = [(1, 10, 59), (1, 12, 59), (1, 11, 60), (1, 12, 61), (1, 10, 61)]
    positions += [(1, 0, 0), (1, 99, None), (2, 0, 5), (3, 0, 0)]
    records = (
        dict(zip(("vehicle_id", "longitude", "latitude"), position))
        for position in positions * 2
    )
    square = [[10, 59], [12, 59], [12, 61], [10, 61]]
    actual_df = vehicle_territories(
        spark, write_table(tmp_path, "vehicle_positions", records)
    )
    assert_same_rows(actual_df, [(1, square, 2 * KM_PER_DEGREE**2), (2, [[0, 5]], 0.0)])
