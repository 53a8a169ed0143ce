"""Outlier-robust model fitting with RANSAC (Fischler and Bolles, 1981).

Surface hypotheses assume most rows are inliers and come from a fixed-size sample. Subspace hypotheses assume few
inliers and are generated on the executors from all rows. Hypotheses are then scored on the full table in one scan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.hashing import DEFAULT_SEED, random_uniform
from sparkathlon.learning.kmeans import squared_distances, squared_norms
from sparkathlon.operators.batches import (
    add_parts,
    reduce_batches,
    map_vectors,
    row_chunks,
    to_arrow,
    to_matrix,
)
from sparkathlon.operators.moments import Moments, PrincipalComponents
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import materialize, choose_num_partitions

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 1_024
SURFACE_TRIALS = 1_000
SUBSPACE_TRIALS = 50_000
SEARCH_ROWS = 256
NUM_NEIGHBOURS = 24
ROWS_PER_REGION = 32_768
NUM_HYPERPLANES = 48
# Number of affine subspaces each row tries through its nearest neighbours, per sweep.
SWEEP_SCHEDULE = (8, 32, 128)
NUM_FINALISTS = 16
NUM_HYPOTHESES = 16 * NUM_FINALISTS
REFINEMENT_STEPS = 2
MAX_CONCENTRATION_STEPS = 20


def _collect_sample(rows: DataFrame, seed: int) -> np.ndarray:
    """Collect a sample of about ``SAMPLE_ROWS`` ``row`` vectors, sorted by key."""
    sample_df = rows.filter(
        random_uniform("consensus", "key", seed=seed)
        < SAMPLE_ROWS / max(rows.count(), 1)
    )
    return np.array([row for _, row in sorted(sample_df.collect())])


def _random_subsets(
    sample: np.ndarray, size: int, trials: int, seed: int
) -> np.ndarray:
    """Draw ``trials`` subsets of ``size`` rows without replacement, using all rows if the sample is smaller."""
    rng = np.random.default_rng(seed)
    return sample[
        [
            rng.choice(len(sample), min(size, len(sample)), replace=False)
            for _ in range(trials)
        ]
    ]


def _solve_least_squares(grams: np.ndarray) -> np.ndarray:
    """Return the least-squares weights for each stacked Gram matrix of terms and target."""
    term_grams = grams[:, :-1, :-1]
    scales = np.sqrt(np.einsum("hii->hi", grams)[:, :-1, None])
    scales = np.where(scales > 0, scales, 1.0)
    inverses = np.linalg.pinv(
        term_grams / scales / scales.swapaxes(1, 2), rcond=1e-14, hermitian=True
    )
    return (inverses @ (grams[:, :-1, -1:] / scales) / scales)[:, :, 0]


def _inlier_mask(
    matrix: np.ndarray, surfaces: np.ndarray, threshold: float
) -> np.ndarray:
    residuals = matrix @ np.column_stack([surfaces, -np.ones(len(surfaces))]).T
    return np.abs(residuals, out=residuals) <= threshold


def _count_inliers(
    rows: DataFrame, surfaces: np.ndarray, threshold: float
) -> np.ndarray:
    def count_batch_inliers(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["row"])
        chunks = row_chunks(len(matrix), len(surfaces))
        return sum(
            _inlier_mask(matrix[chunk], surfaces, threshold).sum(axis=0)
            for chunk in chunks
        )

    return reduce_batches(rows, count_batch_inliers, np.add)


def _refit_on_inliers(
    rows: DataFrame, surfaces: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each surface's inlier count and its least-squares refit on those inliers."""

    def compute_inlier_stats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        matrix = to_matrix(batch["row"])
        inliers = _inlier_mask(matrix, surfaces, threshold)
        return inliers.sum(axis=0), np.array(
            [matrix[mask].T @ matrix[mask] for mask in inliers.T]
        )

    counts, grams = reduce_batches(rows, compute_inlier_stats, add_parts)
    return counts, np.where(counts[:, None] > 0, _solve_least_squares(grams), surfaces)


def fit_robust_surface(
    df: DataFrame,
    key: str,
    terms: list[ColumnOrName],
    target: ColumnOrName,
    threshold: float,
    seed: int = DEFAULT_SEED,
) -> list[float]:
    """Return the weights of ``terms`` for the surface with the most rows within ``threshold``, refitted on its inliers.

    The top hypotheses are refitted several times before one is selected (LO-RANSAC; Chum, Matas and Kittler, 2003).
    All values must be finite. Empty input yields all-zero weights.
    """
    rows = materialize(
        df.select(F.col(key).alias("key"), F.array(*terms, target).alias("row"))
    )
    if not len(sample := _collect_sample(rows, seed)):
        return [0.0] * len(terms)
    subsets = _random_subsets(sample, len(terms), SURFACE_TRIALS, seed)
    surfaces = _solve_least_squares(subsets.swapaxes(1, 2) @ subsets)
    surfaces = surfaces[
        np.argsort(-_count_inliers(rows, surfaces, threshold), kind="stable")[
            :NUM_FINALISTS
        ]
    ]
    max_inliers, best_surface = -1, None
    for _ in range(REFINEMENT_STEPS + 1):
        counts, surfaces = _refit_on_inliers(rows, surfaces, threshold)
        if counts.max() >= max_inliers:
            max_inliers = counts.max()
            best_surface = surfaces[counts.argmax()]
    return best_surface.tolist()


@dataclass(frozen=True)
class _ClosestRows:
    """The closest rows found so far for each hypothesis, with their squared residuals."""

    squares: np.ndarray
    rows: np.ndarray

    def trimmed(self, count: int) -> _ClosestRows:
        indices = np.argsort(self.squares, axis=1, kind="stable")[:, :count]
        hypothesis_ids = np.arange(len(indices))[:, None]
        return _ClosestRows(
            self.squares[hypothesis_ids, indices], self.rows[hypothesis_ids, indices]
        )


def _find_closest_rows(
    rows: DataFrame, members: np.ndarray, rank: int, count: int
) -> _ClosestRows:
    """Find the ``count`` rows closest to the best-fit subspace of each set of ``members``, in one scan."""
    centroids = members.mean(axis=1, keepdims=True)
    normals = np.linalg.svd(members - centroids)[2][:, rank:]
    planes = np.concatenate(
        [normals, -normals @ centroids.swapaxes(1, 2)], axis=2
    ).reshape(-1, members.shape[2] + 1)

    def merge(left: _ClosestRows, right: _ClosestRows) -> _ClosestRows:
        return _ClosestRows(
            np.hstack([left.squares, right.squares]), np.hstack([left.rows, right.rows])
        ).trimmed(count)

    def find_closest_in_batch(batch: pa.RecordBatch) -> _ClosestRows:
        matrix = to_matrix(batch["row"])
        squared_residuals = []
        indices = []
        homogeneous = np.vstack([matrix.T, np.ones(len(matrix))])
        top_k = min(count, len(matrix))
        for plane in planes.reshape(len(members), -1, len(homogeneous)):
            residuals = squared_norms((plane @ homogeneous).T)
            indices.append(np.argpartition(residuals, top_k - 1)[:top_k])
            squared_residuals.append(residuals[indices[-1]])
        return _ClosestRows(
            np.array(squared_residuals), matrix[np.array(indices)]
        ).trimmed(count)

    return reduce_batches(rows, find_closest_in_batch, merge)


def _complete_subsets(
    pools: np.ndarray, base_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each pool's ``base_indices`` points with two more, and return the fit errors and extended subsets.

    The error is the squared sine of the angle by which a subset deviates from a single subspace. After projecting out
    the affine span of the base points, all other points of a common subspace are collinear, so sorting by direction
    makes two of them adjacent.
    """
    pool_ids = np.arange(len(pools))[:, None]
    origins = pools[pool_ids, base_indices[:, :1]]
    normals = np.linalg.svd(pools[pool_ids, base_indices] - origins)[2][
        :, base_indices.shape[1] - 1 :
    ].mT
    directions = pools @ normals - origins @ normals
    directions[pool_ids, base_indices] = 0
    directions /= (
        np.sqrt(np.einsum("tpd,tpd->tp", directions, directions))[..., None]
        + np.finfo(float).tiny
    )
    order = np.argsort(np.abs(directions[..., 0]), axis=1)
    directions = directions[pool_ids, order]
    errors = 1 - np.einsum("tpd,tpd->tp", directions[:, 1:], directions[:, :-1]) ** 2
    pairs = order[pool_ids, errors.argmin(axis=1)[:, None] + [0, 1]]
    return errors.min(axis=1), pools[pool_ids, np.hstack([base_indices, pairs])]


def _select_best_hypotheses(
    *found: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    errors, members = map(np.concatenate, zip(*found))
    best_indices = np.argsort(errors, kind="stable")[:NUM_HYPOTHESES]
    return errors[best_indices], members[best_indices]


def _fallback_hypothesis(
    points: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a placeholder hypothesis with the maximum error, for when there are too few points to fit one."""
    return np.ones(1), np.resize(points, (1, rank + 2, points.shape[1]))


def _search_random_subsets(
    points: np.ndarray, rank: int, num_passes: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Complete a subset from ``rank`` random points per pass and point. Odd passes sample only nearest neighbours."""
    point_ids = np.arange(len(points))[:, None]
    pools = np.broadcast_to(points, (len(points), *points.shape))
    neighbours = np.argsort(squared_distances(points, points), axis=1)[:, 1:]
    hypotheses = []
    for pass_index in range(num_passes):
        candidates = neighbours[:, :NUM_NEIGHBOURS] if pass_index % 2 else neighbours
        hypotheses.append(
            _complete_subsets(
                pools,
                np.hstack([point_ids, rng.permuted(candidates, axis=1)[:, : rank - 1]]),
            )
        )
    return hypotheses


def _generate_random_hypotheses(
    rows: DataFrame, rank: int, num_passes: int, seed: int
) -> np.ndarray:
    """Return the lowest-error random subsets. Each task searches all its rows in chunks of a few hundred."""

    def search_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(seed)
        unique_points = rng.permutation(np.unique(to_matrix(batch["row"]), axis=0))
        best = _fallback_hypothesis(unique_points, rank)
        for points in np.array_split(
            unique_points, max(len(unique_points) // SEARCH_ROWS, 1)
        ):
            if len(points) >= rank + 2:
                best = _select_best_hypotheses(
                    best, *_search_random_subsets(points, rank, num_passes, rng)
                )
        return best

    return reduce_batches(rows, search_batch, _select_best_hypotheses)[1]


def _with_lsh_regions(rows: DataFrame, region_rows: int, seed: int) -> DataFrame:
    """Assign a ``region`` of at most ``region_rows`` nearby rows by sorting on a random-hyperplane LSH signature."""
    sample = _collect_sample(rows, seed)
    left, right = sample[
        np.random.default_rng(seed).integers(len(sample), size=(2, NUM_HYPERPLANES))
    ]

    def compute_signatures(matrix: np.ndarray) -> np.ndarray:
        return (
            squared_distances(matrix, left) < squared_distances(matrix, right)
        ) @ 2 ** np.arange(NUM_HYPERPLANES)

    hashed_df = materialize(
        rows.withColumn("sides", map_vectors(compute_signatures, "row", "bigint"))
    )
    numbered_df = with_row_number(hashed_df, "place", ["sides", "key"], start=0)
    return numbered_df.select(
        "row", F.floor(F.col("place") / region_rows).alias("region")
    )


def _search_neighbourhoods(
    points: np.ndarray, anchors: np.ndarray, rank: int, draws: int
) -> tuple[np.ndarray, ...]:
    """Return the lowest-error subsets of each anchor's neighbours, completed from its ``draws`` nearest base subsets."""
    best = _fallback_hypothesis(points, rank)
    if (pool_size := min(SEARCH_ROWS, len(points))) < rank + 2:
        return best
    nearest_first = (
        (0, *rest, last)
        for last in range(1, pool_size)
        for rest in combinations(range(1, last), rank - 2)
    )
    bases = list(islice(nearest_first, draws)) if rank > 1 else [(0,)]
    for chunk in row_chunks(
        len(anchors), max(len(points), pool_size * points.shape[1])
    ):
        distances = squared_distances(anchors[chunk], points)
        neighbours = np.argpartition(distances, pool_size - 1, axis=1)[:, :pool_size]
        pools = points[
            np.take_along_axis(
                neighbours,
                np.argsort(np.take_along_axis(distances, neighbours, 1), axis=1),
                1,
            )
        ]
        best = _select_best_hypotheses(
            best,
            *(
                _complete_subsets(pools, np.tile(base, (len(pools), 1)))
                for base in bases
            ),
        )
    return best


def _neighbourhood_hypotheses(
    rows: DataFrame, total: int, rank: int, draws: int, region_rows: int, seed: int
) -> np.ndarray:
    """Return the lowest-error subsets that rows form with their neighbours. Regions are sharded to use idle cores."""
    num_regions = math.ceil(total / region_rows)
    num_shards = math.ceil(
        choose_num_partitions(rows.sparkSession, total, SEARCH_ROWS, region_rows)
        / num_regions
    )

    def search_region(region: pa.Table) -> pa.Table:
        points = np.unique(to_matrix(region["row"]), axis=0)
        errors, members = _search_neighbourhoods(
            points, points[region["share"][0].as_py() :: num_shards], rank, draws
        )
        return pa.table(
            {"lacking": errors, "members": to_arrow(members.reshape(len(members), -1))}
        )

    regions_df = _with_lsh_regions(rows, math.ceil(total / num_regions), seed)
    regions_df = regions_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    regions_df = regions_df.withColumn(
        "task", (F.col("region") * num_shards + F.col("share")).cast("int")
    )
    by_task = regions_df.repartitionById(num_regions * num_shards, "task").groupBy(
        "task"
    )
    hypotheses_df = by_task.applyInArrow(
        search_region, "lacking double, members array<double>"
    )
    top_hypotheses = hypotheses_df.orderBy("lacking", "members").take(NUM_HYPOTHESES)
    return np.array([row.members for row in top_hypotheses]).reshape(
        len(top_hypotheses), rank + 2, -1
    )


def _run_concentration_steps(
    rows: DataFrame, members: np.ndarray, rank: int, count: int
) -> tuple[float, np.ndarray]:
    """Refit hypotheses on their closest rows while the cost improves, and return the best one's RMSE and rows."""
    best_cost = np.inf
    for _ in range(MAX_CONCENTRATION_STEPS):
        closest = _find_closest_rows(rows, members, rank, count)
        costs = closest.squares.mean(axis=1)
        members = closest.rows[np.argsort(costs, kind="stable")[: 4 * NUM_FINALISTS]]
        if costs.min() >= best_cost * (1 - 1e-9):
            break
        best_cost = costs.min()
    return math.sqrt(costs.min()), members[0]


def fit_robust_subspace(
    df: DataFrame,
    key: str,
    vector: ColumnOrName,
    size: int,
    rank: int,
    count: int,
    trials: int = SUBSPACE_TRIALS,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-9,
    sweeps: Sequence[int] = SWEEP_SCHEDULE,
    region_rows: int = ROWS_PER_REGION,
) -> PrincipalComponents:
    """Search for the affine subspace of dimension ``rank`` that best fits its ``count`` closest rows.

    Every row seeds at least two of the random ``trials``, which can find a subspace containing 2% of the rows. The
    lowest-error subsets are scored on their closest rows in the full table, and the best are refitted on those rows
    while the residuals decrease, as in least trimmed squares (Rousseeuw and Van Driessen, 2006).

    While the RMSE exceeds ``tolerance``, each entry of ``sweeps`` runs a local search in which every row tries that
    many subspaces through its nearest neighbours, since inliers of a low-dimensional subspace tend to cluster
    (Myatt et al., 2002). Neighbour search is limited to regions of up to ``region_rows`` nearby rows, reassigned on
    each sweep, so the cost is linear in the table size. A subspace whose inliers are all far apart may still be
    missed; a warning is logged if the final RMSE exceeds ``tolerance``.
    """
    rows = df.select(F.col(key).alias("key"), as_column(vector).alias("row"))
    if not (total := rows.count()):
        return PrincipalComponents.of(Moments.empty(size), rank)
    num_partitions = choose_num_partitions(
        df.sparkSession, total, SEARCH_ROWS, 1_000 * SEARCH_ROWS
    )
    rows = materialize(
        rows.repartition(num_partitions, "key").sortWithinPartitions("key")
    )
    num_passes = max(math.ceil(trials / max(total, SEARCH_ROWS)), 2)
    rmse, members = _run_concentration_steps(
        rows, _generate_random_hypotheses(rows, rank, num_passes, seed), rank, count
    )
    for sweep, draws in enumerate(sweeps):
        if rmse <= tolerance:
            break
        hypotheses = _neighbourhood_hypotheses(
            rows, total, rank, draws, region_rows, seed + sweep
        )
        rmse, members = min(
            (rmse, members),
            _run_concentration_steps(rows, hypotheses, rank, count),
            key=lambda found: found[0],
        )
    if rmse > tolerance:
        logger.warning(
            "the closest %d rows found lie %.3g from their subspace; a closer one may exist",
            count,
            rmse,
        )
    return PrincipalComponents.of(Moments.of(members), rank)
