"""Distributed k-means for a whole DataFrame or per group.

MLlib's k-means runs a single initialisation that depends on partitioning, and fits one model at a time. This module
runs multiple restarts on a small weighted sample of each group, a lightweight coreset (Bachem, Lucic and Krause, 2018).
Lloyd's algorithm then refines the best centres on all rows, with all groups sharing each scan. Between scans, many more
iterations run locally on a bounded number of boundary rows, the only rows that a small centre update can reassign.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.hashing import DEFAULT_SEED, random_index, random_uniform
from sparkathlon.operators.batches import (
    add_parts,
    split_sparse_batches,
    reduce_batches,
    map_vectors,
    merge_by_key,
    row_chunks,
    group_indices_by_key,
    to_matrix,
)
from sparkathlon.operators.joins import lookup_join
from sparkathlon.runtime import as_table, materialize, parallelism, create_local_df

logger = logging.getLogger(__name__)

# Maps each group key to a matrix with one centre per row.
CentresByGroup = dict[object, np.ndarray]

CORESET_ROWS = 2048
NUM_RESTARTS = 12
MAX_ITERATIONS = 300
SEED_CANDIDATES = 4
# A row is a boundary row if the ratio of its squared distances to the nearest and second-nearest centres exceeds this.
BOUNDARY_RATIO = 0.6
# Maximum number of matrix cells of boundary rows collected per scan, across all groups.
MAX_BOUNDARY_CELLS = 2**17
TASK_ROWS = 50_000
GROUPS_PER_SCAN = 256
# Fixed per-group cell limit, used when a group's centres must not depend on which other groups share its scans.
MAX_GROUP_BOUNDARY_CELLS = 2**12


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", rows, rows)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centre distances, shifting the origin to the centres' mean for numerical stability."""
    origin = centres.mean(axis=0)
    points = points - origin
    centres = centres - origin
    distances = points @ (-2 * centres.T)
    distances += squared_norms(centres)
    distances += squared_norms(points)[:, None]
    return np.maximum(distances, 0, out=distances)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    chunks = row_chunks(len(points), max(centres.shape))
    return np.concatenate(
        [squared_distances(points[chunk], centres).argmin(axis=1) for chunk in chunks]
    )


def assign_cluster(vector: ColumnOrName, centres: np.ndarray) -> Column:
    """Return the index of the vector's nearest centre, or null if there are no centres."""
    if not len(centres):
        return F.lit(None).cast("int")
    return map_vectors(lambda points: nearest_centres(points, centres), vector, "int")


def sums_by_label(rows: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows for each of ``count`` labels."""
    num_cols = rows.shape[1]
    flat_indices = (labels[:, None] * num_cols + np.arange(num_cols)).ravel()
    return np.bincount(flat_indices, rows.ravel(), count * num_cols).reshape(
        count, num_cols
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Returns fewer than k centres if there are fewer than k distinct points.
    """
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * squared_norms(points - points[centre_indices[0]])
    while len(centre_indices) < k and costs.any():
        candidates = rng.choice(len(points), SEED_CANDIDATES, p=costs / costs.sum())
        candidate_costs = [
            np.minimum(costs, weights * squared_norms(points - points[index]))
            for index in candidates
        ]
        best = np.argmin([point_costs.sum() for point_costs in candidate_costs])
        centre_indices.append(candidates[best])
        costs = candidate_costs[best]
    return points[centre_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on a weighted sample and return the cost and the centres."""
    labels = nearest_centres(points, centres)
    for _ in range(MAX_ITERATIONS):
        sizes = np.bincount(labels, weights, len(centres))
        offset_sums = sums_by_label(
            (points - centres[labels]) * weights[:, None], labels, len(centres)
        )
        centres = centres + offset_sums / np.where(sizes > 0, sizes, 1)[:, None]
        prev_labels = labels
        labels = nearest_centres(points, centres)
        if (prev_labels == labels).all():
            break
    return float(weights @ squared_norms(points - centres[labels])), centres


def fit_local_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    restarts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit weighted k-means in memory and return the lowest-cost centres across ``restarts`` runs."""
    runs = (
        _run_lloyd(points, weights, _kmeans_plus_plus(points, weights, k, rng))
        for _ in range(restarts)
    )
    return min(runs, key=lambda run: np.float32(run[0]))[1]


def _cluster_stats(members: np.ndarray) -> tuple[int, np.ndarray, float]:
    return len(members), members.sum(axis=0), squared_norms(members).sum()


def _chances(
    members: np.ndarray, count: int, vector_sum: np.ndarray, sum_squares: float
) -> np.ndarray:
    """Return each row's coreset sampling probability, given its group's :func:`_cluster_stats`.

    Half of the probability mass is uniform and half is proportional to the squared distance from the group mean, so
    small, distant clusters are not missed. Values may exceed 1.
    """
    scatter = (
        max(sum_squares - vector_sum @ vector_sum / count, sum_squares * 1e-12) or 1.0
    )
    return (
        CORESET_ROWS
        / 2
        * (1 / count + squared_norms(members - vector_sum / count) / scatter)
    )


def _importance_sample(
    rows: pa.RecordBatch | pa.Table, probs: np.ndarray
) -> pa.RecordBatch | pa.Table:
    return rows.append_column("weight", pa.array(1 / np.minimum(probs, 1))).filter(
        rows["luck"].to_numpy() < probs
    )


def _fit_coreset(coreset: pa.Table, k: int, restarts: int, seed: int) -> np.ndarray:
    coreset = coreset.sort_by("luck")
    rng = np.random.default_rng(seed)
    return fit_local_kmeans(
        to_matrix(coreset["vector"]), coreset["weight"].to_numpy(), k, restarts, rng
    )


def _init_centres_from_coresets(
    points: DataFrame, k: int, restarts: int, seed: int
) -> CentresByGroup:
    """Initialise each group's centres from the best of several restarts on its coreset, using one task per group."""

    def summarise(batch: pa.RecordBatch) -> dict:
        matrix = to_matrix(batch["vector"])
        return {
            key: _cluster_stats(matrix[indices])
            for key, indices in group_indices_by_key(batch["group"])
        }

    group_stats = reduce_batches(points, summarise, merge_by_key(add_parts))
    if not group_stats:
        return {}

    def sample_coreset(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_sparse_batches(batches):
            matrix = to_matrix(batch["vector"])
            probs = np.empty(batch.num_rows)
            for key, indices in group_indices_by_key(batch["group"]):
                probs[indices] = _chances(matrix[indices], *group_stats[key])
            yield _importance_sample(batch, probs)

    def fit_group(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "group": sample["group"][:1],
                "centres": [_fit_coreset(sample, k, restarts, seed).tolist()],
            }
        )

    coreset_df = points.mapInArrow(
        sample_coreset, points.withColumn("weight", F.lit(None).cast("double")).schema
    )
    centres_df = coreset_df.groupBy("group").applyInArrow(
        fit_group, _model_schema(points)
    )
    return {key: np.array(centres) for key, centres in centres_df.collect()}


def _model_schema(points: DataFrame) -> str:
    return f"group {points.schema['group'].dataType.simpleString()}, centres array<array<double>>"


class _IterationStats(NamedTuple):
    """Statistics aggregated for one group in a single scan.

    Attributes:
        sizes: Number of rows assigned to each centre.
        pull: Sum of the assigned rows' offsets from each centre.
        moved: Number of rows that changed cluster, or all rows if there are no previous centres.
        farthest: Squared distance and coordinates of the row farthest from its centre.
        border: Boundary rows retained for local iterations.
    """

    sizes: np.ndarray
    pull: np.ndarray
    moved: int
    farthest: tuple[float, tuple[float, ...]]
    border: np.ndarray


def _select_boundary_rows(
    rows: np.ndarray, centres: np.ndarray, max_cells: int
) -> np.ndarray:
    """Return the rows most nearly equidistant from their two nearest centres, limited to ``max_cells`` matrix cells."""
    if len(centres) < 2 or not max_cells:
        return rows[:0]
    nearest, second = np.partition(squared_distances(rows, centres), 1, axis=1)[:, :2].T
    indices = np.flatnonzero(nearest > BOUNDARY_RATIO * second)
    return rows[
        indices[
            np.argsort(second[indices] / nearest[indices], kind="stable")[
                : max_cells // max(centres.shape)
            ]
        ]
    ]


def _reassign_boundary_rows(
    stats: _IterationStats, centres: np.ndarray, means: np.ndarray
) -> np.ndarray | None:
    """Run Lloyd iterations that reassign only boundary rows; return the updated means, or None if none is reassigned."""
    if not len(stats.border):
        return None
    updated_means = None
    sizes, labels = stats.sizes, nearest_centres(stats.border, centres)
    for _ in range(MAX_ITERATIONS):
        new_labels = nearest_centres(stats.border, means)
        moved_rows, src, dst = (
            values[new_labels != labels]
            for values in (stats.border, labels, new_labels)
        )
        sizes = (
            sizes
            + np.bincount(dst, minlength=len(means))
            - np.bincount(src, minlength=len(means))
        )
        if not len(moved_rows) or not sizes.all():
            break
        added, removed = (
            sums_by_label(moved_rows - means[clusters], clusters, len(means))
            for clusters in (dst, src)
        )
        updated_means = means = means + (added - removed) / sizes[:, None]
        labels = new_labels
    return updated_means


def _steps(
    groups: dict, centres: CentresByGroup, earlier: CentresByGroup, border_cells: int
) -> dict[object, _IterationStats]:
    """Compute iteration statistics for in-memory rows, given as one matrix per group."""
    stats_by_group = {}
    for key, members in groups.items():
        num_centres = len(centres[key])
        labels = nearest_centres(members, centres[key])
        num_moved = (
            (labels != nearest_centres(members, earlier[key])).sum()
            if key in earlier
            else len(members)
        )
        offsets = members - centres[key][labels]
        sq_distances = squared_norms(offsets)
        farthest = (
            float(sq_distances.max()),
            tuple(members[sq_distances.argmax()].tolist()),
        )
        sizes = np.bincount(labels, minlength=num_centres)
        boundary = _select_boundary_rows(members, centres[key], border_cells)
        stats_by_group[key] = _IterationStats(
            sizes,
            sums_by_label(offsets, labels, num_centres),
            num_moved,
            farthest,
            boundary,
        )
    return stats_by_group


def _scan(
    points: DataFrame,
    centres: CentresByGroup,
    earlier: CentresByGroup,
    border_cells: int,
) -> dict[object, _IterationStats]:
    def merge(
        left: dict[object, _IterationStats], right: dict[object, _IterationStats]
    ) -> dict[object, _IterationStats]:
        for key, stats in right.items():
            if other := left.get(key):
                boundary = _select_boundary_rows(
                    np.vstack([other.border, stats.border]), centres[key], border_cells
                )
                stats = _IterationStats(
                    *add_parts(other[:3], stats[:3]),
                    max(other.farthest, stats.farthest),
                    boundary,
                )
            left[key] = stats
        return left

    def summarise(batch: pa.RecordBatch) -> dict[object, _IterationStats]:
        matrix = to_matrix(batch["vector"])
        groups = {
            key: matrix[indices]
            for key, indices in group_indices_by_key(batch["group"])
            if key in centres
        }
        return _steps(groups, centres, earlier, border_cells)

    return reduce_batches(points, summarise, merge)


def refine_centres(
    points: DataFrame,
    centres: CentresByGroup,
    k: int,
    moved_share: float,
    max_steps: int,
) -> CentresByGroup:
    """Run Lloyd's algorithm on a materialized DataFrame with ``group`` and ``vector`` columns.

    A group converges once a centre update reassigns a fraction of at most ``moved_share`` of its rows.
    Empty or missing clusters are reinitialised at the group's row that is farthest from its centre.
    """
    # A reduced iteration limit or a non-zero tolerance means an approximate fit is enough, so skip boundary refinement.
    is_exact = not moved_share and max_steps >= MAX_ITERATIONS

    def compute_stats(
        centres: CentresByGroup, earlier: CentresByGroup
    ) -> dict[object, _IterationStats]:
        return _scan(
            points, centres, earlier, is_exact * MAX_BOUNDARY_CELLS // len(centres)
        )

    return _iterate_until_converged(compute_stats, centres, k, moved_share, max_steps)


def _iterate_until_converged(
    compute_stats: Callable[
        [CentresByGroup, CentresByGroup], dict[object, _IterationStats]
    ],
    centres: CentresByGroup,
    k: int,
    moved_share: float = 0.0,
    max_steps: int = MAX_ITERATIONS,
) -> CentresByGroup:
    converged = {}
    centres = dict(centres)
    prev_centres = {}
    for _ in range(max_steps):
        if not centres:
            break
        for key, stats in compute_stats(centres, prev_centres).items():
            non_empty = stats.sizes > 0
            means = (
                centres[key][non_empty]
                + stats.pull[non_empty] / stats.sizes[non_empty, None]
            )
            if key in prev_centres and stats.moved <= moved_share * stats.sizes.sum():
                current = centres.pop(key)
                converged[key] = prev_centres[key] if stats.moved else current
            elif len(means) < k and stats.farthest[0] > 0:
                prev_centres.pop(key, None)
                centres[key] = np.vstack([means, stats.farthest[1]])
            elif not non_empty.all():
                prev_centres.pop(key, None)
                centres[key] = means
            elif (
                updated_means := _reassign_boundary_rows(stats, centres[key], means)
            ) is not None:
                prev_centres.pop(key, None)
                centres[key] = updated_means
            else:
                prev_centres[key] = centres[key]
                centres[key] = means
    if centres:
        level = logging.WARNING if max_steps >= MAX_ITERATIONS else logging.INFO
        logger.log(
            level,
            "the centres of %d groups were still moving after %d scans",
            len(centres),
            max_steps,
        )
    return {**converged, **centres}


def _prepare_points(
    df: DataFrame, key: str, vector: ColumnOrName, group: ColumnOrName, seed: int
) -> DataFrame:
    random_col = random_uniform("coreset", key, seed=seed).alias("luck")
    return df.select(
        as_column(group).alias("group"), as_column(vector).alias("vector"), random_col
    )


def fit_kmeans_by_group(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    group: ColumnOrName,
    k: int,
    *,
    moved_share: float = 0.0,
    restarts: int = NUM_RESTARTS,
    max_steps: int = MAX_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> CentresByGroup:
    """Fit k centres per group, or fewer if a group has fewer than k distinct vectors. Groups may be of any size."""
    points = materialize(_prepare_points(df, key, vector, group, seed))
    return refine_centres(
        points,
        _init_centres_from_coresets(points, k, restarts, seed),
        k,
        moved_share,
        max_steps,
    )


def fit_centres_table(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    group: ColumnOrName,
    k: int,
    task_rows: int = TASK_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a DataFrame of ``centres`` for each non-null ``group``. Supports any number of groups of any size.

    Each centre is the mean of its assigned rows. Groups of up to ``task_rows`` rows are fitted in a single task.
    Larger groups stay distributed and share scans in batches of about ``GROUPS_PER_SCAN``. Both paths run the same
    iterations from the same coreset, so ``task_rows`` affects the centres only through floating-point rounding.
    """

    def fit_group(rows: pa.Table) -> pa.Table:
        points = to_matrix(rows["vector"])
        initial = _fit_coreset(
            _importance_sample(rows, _chances(points, *_cluster_stats(points))),
            k,
            NUM_RESTARTS,
            seed,
        )
        centres = _iterate_until_converged(
            partial(_steps, {0: points}, border_cells=MAX_GROUP_BOUNDARY_CELLS),
            {0: initial},
            k,
        )[0]
        return pa.table({"group": rows["group"][:1], "centres": [centres.tolist()]})

    spark = df.sparkSession
    points_df = materialize(
        _prepare_points(df, key, vector, group, seed).filter(F.isnotnull("group"))
    )
    large_keys_df = materialize(
        points_df.groupBy("group")
        .count()
        .filter(F.col("count") > task_rows)
        .select("group")
    )
    small_groups_df = lookup_join(
        points_df, large_keys_df, "group", "left_anti"
    ).repartition(parallelism(spark), "group")
    models_df = small_groups_df.groupBy("group").applyInArrow(
        fit_group, _model_schema(points_df)
    )
    num_batches = math.ceil(large_keys_df.count() / GROUPS_PER_SCAN)
    for batch_id in range(num_batches):
        batch_df = lookup_join(
            points_df,
            large_keys_df.filter(
                random_index(num_batches, "wave", "group") == batch_id
            ),
            "group",
            "left_semi",
        )
        initial_centres = _init_centres_from_coresets(
            batch_df := materialize(batch_df), k, NUM_RESTARTS, seed
        )
        fitted_centres = _iterate_until_converged(
            partial(_scan, batch_df, border_cells=MAX_GROUP_BOUNDARY_CELLS),
            initial_centres,
            k,
        )
        model_rows = (
            (group_key, centres.tolist())
            for group_key, centres in fitted_centres.items()
        )
        models_df = models_df.unionByName(
            as_table(create_local_df(spark, model_rows, _model_schema(points_df)))
        )
    return materialize(models_df)


def fit_kmeans(
    df: DataFrame, key: str, vector: ColumnOrName, k: int, **options
) -> np.ndarray:
    """Fit k centres to the whole DataFrame, returning an empty array if it has no rows.

    ``options`` are passed to :func:`fit_kmeans_by_group`.
    """
    return fit_kmeans_by_group(df, key, vector, F.lit(0), k, **options).get(
        0, np.empty((0, 0))
    )
