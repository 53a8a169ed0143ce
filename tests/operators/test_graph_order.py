"""Test that graph node ordering respects edge direction and locality."""

from __future__ import annotations

import numpy as np
import pytest

from sparkathlon.operators.graph_order import (
    compute_graph_order,
    strongly_connected_components,
)
from sparkathlon.runtime import create_local_df

EDGES_SCHEMA = "left_node bigint, right_node bigint, weight bigint"


@pytest.mark.parametrize("links", [0, 20, 45, 90])
def test_strongly_connected_components_match_mutual_reachability(links):
    for seed in range(20):
        edges = np.random.default_rng(seed).integers(30, size=(2, links))
        reachable = np.eye(30, dtype=bool)
        reachable[*edges] = True
        reachable = np.linalg.matrix_power(reachable, 32)
        components = strongly_connected_components(edges, 30)
        assert ((components[:, None] == components) == (reachable & reachable.T)).all()
        assert (components[edges[0]] >= components[edges[1]]).all()


def test_cycles_are_contiguous_and_in_reverse_topological_order(spark):
    rings = np.random.default_rng(0).permutation(40).reshape(8, 5).tolist()
    edges = [(ring[index - 1], ring[index], 1) for ring in rings for index in range(5)]
    edges += [(later[0], earlier[2], 9) for earlier, later in zip(rings, rings[1:])] + [
        (99, 99, 1)
    ]
    positions = dict(
        compute_graph_order(create_local_df(spark, edges, EDGES_SCHEMA)).collect()
    )
    assert {node: position // 5 for node, position in positions.items()} == {
        n: r for r in range(8) for n in rings[r]
    }
    assert compute_graph_order(create_local_df(spark, [], EDGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize("task_links", [500, 10_000])
def test_range_partitions_of_shuffled_ring_cut_few_edges(spark, task_links):
    ring = np.random.default_rng(0).permutation(400).tolist()
    edges = [
        (ring[index], ring[(index + step) % 400], 3 - abs(step))
        for index in range(400)
        for step in (-2, -1, 1)
    ]
    positions = dict(
        compute_graph_order(
            create_local_df(spark, edges, EDGES_SCHEMA), task_links
        ).collect()
    )
    assert sorted(positions.values()) == list(range(400))
    assert (
        np.mean(
            [
                positions[left] // 100 != positions[right] // 100
                for left, right, _ in edges
            ]
        )
        < 0.1
    )
