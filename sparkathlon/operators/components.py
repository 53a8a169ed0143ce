"""Connected components of an undirected graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import random_index
from sparkathlon.operators.joins import (
    lookup_join,
    lookup_both_sides,
    with_group_totals,
)
from sparkathlon.operators.sampling import symmetrize_pairs
from sparkathlon.runtime import as_table, materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node ID in that component.

    ``edges`` has columns ``left_node`` and ``right_node``. Self-loops are ignored.

    Uses random-mate contraction: each node is randomly assigned heads or tails, and tails merge into an adjacent
    head. Each round shrinks the graph by a constant factor regardless of its diameter. Once at most
    ``max_task_edges`` edges remain, they are processed in a single task.
    """
    left = F.col("left_node")
    right = F.col("right_node")
    undirected_df = edges.select(
        F.least(left, right).alias("left_node"),
        F.greatest(left, right).alias("right_node"),
    )
    edges = as_table(undirected_df.filter(left != right).distinct())
    if edges.count() <= max_task_edges:
        return materialize(
            edges.groupBy().applyInArrow(_label_nodes, "node bigint, component bigint")
        )

    is_head = {
        side: random_index(2, "coin", side, seed=seed) == 1 for side in edges.columns
    }
    min_adjacent_head = F.min(
        F.when(~is_head["left_node"] & is_head["right_node"], right)
    )
    nodes_df = (
        symmetrize_pairs(edges, *edges.columns)
        .groupBy(left)
        .agg(F.coalesce(min_adjacent_head, left))
    )
    parents_df = materialize(nodes_df.toDF("node", "parent"))
    contracted_df = (
        lookup_both_sides(edges, parents_df, "node")
        .select("left_parent", "right_parent")
        .toDF(*edges.columns)
    )
    roots_df = connected_components(contracted_df, max_task_edges, seed + 1).toDF(
        "parent", "root"
    )
    node_roots_df = materialize(
        lookup_join(parents_df, roots_df, "parent").select(
            "node", F.coalesce("root", "parent").alias("root")
        )
    )
    return as_table(
        with_group_totals(
            node_roots_df, ["root"], F.min("node").alias("component")
        ).drop("root")
    )


def _label_nodes(edges: pa.Table) -> pa.Table:
    nodes, roots = find_local_components(
        np.stack([column.to_numpy() for column in edges.columns])
    )
    return pa.table({"node": nodes, "component": roots})


def find_local_components(edges: np.ndarray) -> np.ndarray:
    """Find the connected components of an in-memory edge array of shape (2, num_edges).

    Returns two rows: the node IDs and the smallest node ID in each node's component. Alternates between hooking
    each tree to its smallest adjacent tree and path compression, until no edge connects two different trees.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])
