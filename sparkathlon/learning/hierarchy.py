"""Exact row-level agglomerative clustering using rounds of reciprocal nearest neighbours (Sumengen et al., 2021).

Ward and average linkage are reducible: a merged cluster is never closer to a third cluster than the nearer of its
children was. Reciprocal nearest neighbours are therefore always merged eventually, regardless of other merges, so each
round can merge all such pairs in parallel. The result matches sequential closest-pair merging at any table size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.vectors import as_doubles, l2_normalize
from sparkathlon.learning.box_tree import prepared_items, suits_boxes
from sparkathlon.learning.kmeans import squared_norms
from sparkathlon.learning.matching import SIZE, SPREAD, Metric
from sparkathlon.learning.own_neighbours import own_matches
from sparkathlon.operators.batches import map_vectors, to_matrix
from sparkathlon.operators.components import connected_components
from sparkathlon.operators.encoding import numbered_values
from sparkathlon.operators.joins import lookup_join, salted_join
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import as_table, map_concurrently, materialize

# Once at most this many clusters remain, a single task runs the final rounds. The merges match the distributed ones.
MAX_CLUSTERS_PER_TASK = 4_096
# When a tree index prunes most comparisons, one task can merge this many clusters in the time of one distributed round.
MAX_BOXED_CLUSTERS_PER_TASK = 32_768

_MERGES_SCHEMA = "left_id bigint, right_id bigint, height double, members bigint"


@dataclass(frozen=True)
class Dendrogram:
    """A tree of ``merges`` (``left_id``, ``right_id``, ``height``, ``members``) over ``leaves``, the distinct vectors.

    A cluster's id is its smallest row id, and ``left_id`` is always less than ``right_id``.
    """

    rows: DataFrame
    leaves: DataFrame
    merges: DataFrame

    def cut(self, num_clusters: int) -> DataFrame:
        """Cut the tree into ``num_clusters`` clusters (at most one per leaf) and return each ``id`` with its ``cluster``.

        Clusters are numbered from 0 in order of their smallest id.
        """
        ranked_merges = with_row_number(
            self.merges,
            "place",
            [-F.col(name) for name in ("height", "members", "right_id")],
        )
        edges = ranked_merges.filter(F.col("place") >= num_clusters).selectExpr(
            "left_id AS left_node", "right_id AS right_node"
        )
        leaf_roots = self.leaves.join(
            connected_components(edges).toDF("id", "root"), "id", "left"
        )
        leaf_roots = materialize(
            leaf_roots.select("mean", F.coalesce("root", "id").alias("root"))
        )
        leaf_clusters = materialize(
            lookup_join(
                leaf_roots, numbered_values(leaf_roots, "root", "cluster"), "root"
            ).drop("root")
        )
        # There is nearly one leaf per row, so a broadcast join would collect all vectors on the driver.
        return salted_join(self.rows, leaf_clusters, ["mean"], "left").select(
            "id", "cluster"
        )


def build_dendrogram(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    linkage: Metric = Metric.WARD,
    task_clusters: int | None = None,
) -> Dendrogram:
    """Merge rows until one cluster remains. ``key`` must be a unique integer. Duplicate vectors share a leaf.

    Ties are broken by the smaller left id, then the smaller right id. A merge is never lower than its child merges.
    A round typically removes a fifth of the clusters, but merges only one pair in a chain with increasing gaps.
    """
    rows = materialize(
        df.select(
            F.col(key).cast("bigint").alias("id"), as_doubles(vector).alias("mean")
        )
    )
    leaves = as_table(
        rows.groupBy("mean").agg(
            F.min("id").alias("id"), F.sum(F.lit(1.0)).alias("size")
        )
    )
    cluster_stats = F.concat("mean", F.array("size", F.lit(0.0)))
    clusters = leaves.select(
        "id", cluster_stats.alias("vector"), F.lit(0.0).alias("height")
    )
    if task_clusters is None:
        vector_size = sum(len(row.vector) for row in clusters.take(1))
        task_clusters = (
            MAX_BOXED_CLUSTERS_PER_TASK
            if suits_boxes(vector_size, linkage)
            else MAX_CLUSTERS_PER_TASK
        )
    merges = []
    while clusters.count() > max(task_clusters, 1):
        next_clusters = as_table(_merge_reciprocal_pairs(clusters, linkage))
        cluster_size = F.element_at("vector", SIZE).cast("bigint")
        merges.append(
            next_clusters.filter(F.isnotnull("right_id")).select(
                "id", "right_id", "height", cluster_size
            )
        )
        clusters = next_clusters.drop("right_id")
    final_merges = clusters.groupBy().applyInArrow(
        lambda table: _merge_locally(table, linkage), _MERGES_SCHEMA
    )
    return Dendrogram(
        rows, leaves, as_table(reduce(DataFrame.union, merges, final_merges))
    )


def _merge_cluster_stats(pairs: np.ndarray) -> np.ndarray:
    """Return the merged mean, size and spread for each row, which holds the concatenated stats of two clusters."""
    left, right = np.hsplit(pairs, 2)
    sizes = left[:, SIZE] + right[:, SIZE]
    merged = left + (right - left) * (right[:, SIZE] / sizes)[:, None]
    merged[:, SIZE] = sizes
    merged[:, SPREAD] += (
        left[:, SIZE]
        * right[:, SIZE]
        / sizes**2
        * squared_norms((left - right)[:, :SIZE])
    )
    return merged


def _merge_reciprocal_pairs(clusters: DataFrame, linkage: Metric) -> DataFrame:
    """Run one distributed merge round. ``right_id`` is the id of the absorbed cluster, or null if there was no merge."""
    neighbours = own_matches(
        clusters.select("id", "vector"), 2, linkage, has_copies=False
    ).filter("query_id != item_id")
    nearest = F.min(F.struct(F.col("cost").alias("gap"), "item_id")).alias("closest")
    with_nearest = clusters.join(
        neighbours.groupBy(F.col("query_id").alias("id")).agg(nearest).hint("merge"),
        "id",
    )
    # Reciprocal nearest neighbours share the same unordered pair key. Every other cluster forms a single-row group.
    by_pair = with_nearest.groupBy(
        *(fn("id", "closest.item_id") for fn in (F.least, F.greatest))
    )
    pair_members = F.sort_array(
        F.collect_list(F.struct("id", "vector", "height", "closest.gap"))
    )
    left, right = (F.get("asking", i) for i in range(2))
    merged_stats = map_vectors(
        _merge_cluster_stats, F.concat(left["vector"], right["vector"]), "array<double>"
    )
    return by_pair.agg(pair_members.alias("asking")).select(
        left["id"].alias("id"),
        F.coalesce(merged_stats, left["vector"]).alias("vector"),
        F.greatest(left["height"], right["height"], right["gap"]).alias("height"),
        right["id"].alias("right_id"),
    )


def _merge_locally(clusters: pa.Table, linkage: Metric) -> pa.Table:
    """Run all remaining merge rounds in a single task."""
    clusters = clusters.sort_by("id")
    ids, heights = (clusters[name].to_numpy().copy() for name in ("id", "height"))
    vectors = to_matrix(clusters["vector"])
    merges = [(ids[:0], ids[:0], heights[:0], ids[:0])]
    while len(ids) > 1:
        indices = np.arange(len(ids))
        matches = prepared_items(indices, vectors, 2, linkage).best_matches(
            indices, vectors
        )
        neighbours, distances = (
            matches[name].to_numpy().reshape(-1, 2) for name in ("item_id", "cost")
        )
        non_self_rank = (neighbours[:, 0] == indices).astype(int)
        nearest = neighbours[indices, non_self_rank]
        distances = distances[indices, non_self_rank]
        left = np.flatnonzero((nearest[nearest] == indices) & (nearest > indices))
        right = nearest[left]
        vectors[left] = _merge_cluster_stats(np.hstack([vectors[left], vectors[right]]))
        heights[left] = np.maximum.reduce(
            [heights[left], heights[right], distances[left]]
        )
        merges.append(
            (ids[left], ids[right], heights[left], vectors[left, SIZE].astype(np.int64))
        )
        ids, vectors, heights = map(
            partial(np.delete, obj=right, axis=0), (ids, vectors, heights)
        )
    return pa.table(
        [*map(np.concatenate, zip(*merges))],
        ["left_id", "right_id", "height", "members"],
    )


def with_ward_clusters(
    df: DataFrame, key: str, vector: ColumnOrName, levels: dict[str, int]
) -> DataFrame:
    """Add nested Ward cluster labels, one column per entry of ``levels`` (column name to number of clusters).

    Clusters are numbered in order of their smallest ``key``.
    """
    rows = materialize(with_row_number(df, "_place", [key]))
    cuts = map_concurrently(
        df.sparkSession, build_dendrogram(rows, "_place", vector).cut, levels.values()
    )
    for name, cut in zip(levels, cuts):
        rows = rows.join(cut.toDF("_place", name), "_place")
    return materialize(rows.drop("_place"))


def agglomerative_cluster(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    num_clusters: int,
    task_clusters: int = MAX_CLUSTERS_PER_TASK,
) -> DataFrame:
    """Cluster rows by average-linkage cosine distance and return each ``key`` with its zero-based ``cluster``.

    Suitable when ``num_clusters`` grows with the table. Fewer clusters are returned only if there are fewer distinct
    normalised vectors.
    """
    return (
        build_dendrogram(df, key, l2_normalize(vector), Metric.AVERAGE, task_clusters)
        .cut(num_clusters)
        .toDF(key, "cluster")
    )
