"""Locality-preserving node ordering for directed graphs, based on graph structure rather than node IDs.

Range-partitioning on this order keeps high-weight edges, and whole cycles where they fit, within a single block.
The graph is contracted with joins until it fits in one task. That task sorts the strongly connected components
topologically and orders the nodes of each component by hierarchical clustering on the heaviest edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import random_index
from sparkathlon.operators.components import find_local_components
from sparkathlon.operators.joins import lookup_join, lookup_both_sides
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.runtime import as_table

MAX_EDGES_PER_TASK = 250_000

_ENDPOINT_COLS = ("left_node", "right_node")


def compute_graph_order(
    links: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Assign a 0-based ``position`` to every ``node`` that shares an edge with another node.

    ``links`` has columns ``left_node``, ``right_node`` and a positive integer ``weight``; the weights of duplicate
    edges are summed. No task holds more than ``max_task_edges`` edges. Node IDs are used only for tie-breaking and
    for the random choices made during contraction.
    """
    links = links.filter(F.col("left_node") != F.col("right_node"))
    links = as_table(
        links.groupBy(*_ENDPOINT_COLS).agg(F.sum("weight").alias("weight"))
    )
    if links.count() <= max_task_edges:
        return as_table(
            links.groupBy().applyInArrow(_order_nodes, "node bigint, position bigint")
        )

    parents_df = as_table(_assign_parents(links, seed))
    contracted_df = lookup_both_sides(links, parents_df, "node").select(
        "left_parent", "right_parent", "weight"
    )
    coarse_order_df = compute_graph_order(
        contracted_df.toDF(*links.columns), max_task_edges, seed + 1
    ).toDF("parent", "coarse")
    nodes_df = as_table(
        lookup_join(parents_df, coarse_order_df, "parent")
        .fillna({"coarse": -1})
        .withColumn("one", F.lit(1))
    )
    ranked_df = with_running_totals(
        nodes_df, ["coarse", "parent", "node"], so_far={"through": "one"}
    )
    return as_table(ranked_df.select("node", (F.col("through") - 1).alias("position")))


def _assign_parents(links: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``parent`` by random-mate contraction: tails merge along their heaviest edge to a head."""
    symmetric_df = links.union(links.select("right_node", "left_node", "weight"))
    is_head = {
        name: random_index(2, "coin", name, seed=seed) == 1 for name in _ENDPOINT_COLS
    }
    heaviest_edge = F.max(
        F.when(
            ~is_head["left_node"] & is_head["right_node"],
            F.struct("weight", "right_node"),
        )
    )
    return (
        symmetric_df.groupBy("left_node")
        .agg(F.coalesce(heaviest_edge["right_node"], F.col("left_node")))
        .toDF("node", "parent")
    )


def _order_nodes(links: pa.Table) -> pa.Table:
    nodes, edges = np.unique(
        np.stack([links[name].to_numpy() for name in _ENDPOINT_COLS]),
        return_inverse=True,
    )
    weights = links["weight"].to_numpy().astype(np.float64)
    # Reindex the nodes by weighted degree so that the remaining steps do not depend on node IDs.
    degree_order = np.lexsort(
        [np.bincount(endpoints, weights, len(nodes)) for endpoints in edges]
    )
    nodes, edges = nodes[degree_order], np.argsort(degree_order)[edges]
    components = strongly_connected_components(edges, len(nodes))
    is_internal = components[edges[0]] == components[edges[1]]
    order = np.lexsort(
        [
            *_build_cluster_hierarchy(
                edges[:, is_internal], weights[is_internal], len(nodes)
            ),
            components,
        ]
    )
    return pa.table({"node": nodes[order], "position": np.arange(len(nodes))})


def strongly_connected_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's strongly connected component ID for an in-memory edge array of shape (2, num_edges).

    IDs are in reverse topological order, so no edge points to a component with a higher ID. Uses path-based
    depth-first search (Gabow, 2000).
    """
    sources, targets = edges[:, np.lexsort(edges[::-1])]
    successor_iters = [
        iter(successors.tolist())
        for successors in np.split(
            targets, np.searchsorted(sources, np.arange(1, num_nodes))
        )
    ]
    stack_indices = [-1] * num_nodes
    components = [-1] * num_nodes
    num_components = 0
    for root in range(num_nodes):
        path = [root] * (stack_indices[root] < 0)
        stack = []
        boundaries = []
        while path:
            if stack_indices[node := path[-1]] < 0:
                stack_indices[node] = len(stack)
                boundaries.append(len(stack))
                stack.append(node)
            if (target := next(successor_iters[node], None)) is None:
                if boundaries[-1] == stack_indices[path.pop()]:
                    for _ in range(len(stack) - boundaries.pop()):
                        components[stack.pop()] = num_components
                    num_components += 1
            elif stack_indices[target] < 0:
                path.append(target)
            elif components[target] < 0:
                while boundaries[-1] > stack_indices[target]:
                    boundaries.pop()
    return np.array(components)


def _build_cluster_hierarchy(
    edges: np.ndarray, weights: np.ndarray, num_nodes: int
) -> list[np.ndarray]:
    """Return the cluster label of every node at each level of the hierarchy, finest first.

    At each level, every cluster merges with the neighbour that has the highest ratio of edge weight to node count.
    """
    edges = np.hstack([edges, edges[::-1]])
    weights = np.tile(weights, 2)
    levels = [np.arange(num_nodes)]
    while len(weights):
        edge_keys, inverse_indices = np.unique(
            edges[0] * num_nodes + edges[1], return_inverse=True
        )
        edges = np.stack(np.divmod(edge_keys, num_nodes))
        weights = np.bincount(inverse_indices, weights)
        ranked_edges = edges[
            :, np.lexsort((-weights / np.bincount(levels[-1])[edges[1]], edges[0]))
        ]
        clusters, roots = find_local_components(
            ranked_edges[:, np.unique(ranked_edges[0], return_index=True)[1]]
        )
        cluster_map = np.arange(num_nodes)
        cluster_map[clusters] = roots
        levels.append(cluster_map[levels[-1]])
        is_inter_cluster = cluster_map[edges[0]] != cluster_map[edges[1]]
        edges = cluster_map[edges[:, is_inter_cluster]]
        weights = weights[is_inter_cluster]
    return levels
