"""Test connected components computed in a single task and by graph contraction."""

from __future__ import annotations

import random

import pytest

from sparkathlon.operators.components import connected_components
from tests.support import assert_same_rows


@pytest.mark.parametrize("task_edges", [1000, 90])
def test_labels_path_star_and_pair_components_with_min_node(spark, task_edges):
    path = random.Random(0).sample(range(100, 220), 120)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 50)),
        (-1, 7),
        (7, -1),
        (3, 3),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "left_node bigint, right_node bigint"), task_edges
    )
    assert_same_rows(
        components,
        [
            (node, min(nodes))
            for nodes in (path, range(10, 51), (-1, 7))
            for node in nodes
        ],
    )
