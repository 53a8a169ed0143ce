"""Spectral bisection of a fully connected affinity graph by normalised cut (Shi and Malik, 2000).

The affinity between two points is exp(-squared distance). In low dimensions, it is closely approximated by an inner
product of kernel features over a few hundred landmarks (Nystrom method; Fowlkes et al., 2004). Pairwise sums then
factor into products of sums over rows, and each row gets its own eigenvector entry.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.learning.kernels import KernelMachine
from sparkathlon.learning.kmeans import fit_kmeans, sums_by_label
from sparkathlon.operators.batches import reduce_batches, map_vectors, to_matrix

NUM_LANDMARKS = 256
# Affinity added to every pair, as a fraction of the mean affinity, so the cut does not just isolate a few outliers.
BACKGROUND_AFFINITY = 0.1
# Number of eigenvector quantiles evaluated as cut thresholds.
NUM_CANDIDATE_CUTS = 1_000


def spectral_bisection(points: DataFrame, key: str, vector: Column) -> Column:
    """Return the cluster label (0 or 1) of each ``vector`` under the best cut along the graph's second eigenvector."""
    landmarks = fit_kmeans(points, key, vector, NUM_LANDMARKS, restarts=1, max_steps=1)
    if len(landmarks) < 2:
        return F.lit(0)
    kernel_features = KernelMachine(1.0, landmarks, np.zeros(len(landmarks) + 1)).terms

    def sum_over_batches(batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return reduce_batches(
            points.select(vector),
            lambda batch: batch_fn(kernel_features(to_matrix(batch[0]))),
            np.add,
        )

    eigenvalues, eigenvectors = np.linalg.eigh(kernel_features(landmarks)[:, :-1])
    is_significant = eigenvalues > 1e-10 * eigenvalues[-1]
    # Projects kernel features so that inner products give affinities. The last column is the background affinity.
    projection = np.pad(
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]), (0, 1)
    )
    feature_sums = sum_over_batches(lambda features: features.sum(axis=0))
    projection[-1, -1] = (
        np.sqrt(BACKGROUND_AFFINITY)
        * np.linalg.norm(feature_sums @ projection)
        / feature_sums[-1]
    )
    degree_weights = projection @ (feature_sums @ projection)

    def compute_normalised_gram(features: np.ndarray) -> np.ndarray:
        projected = features @ projection
        return projected.T / (features @ degree_weights) @ projected

    direction = (
        projection @ np.linalg.eigh(sum_over_batches(compute_normalised_gram))[1][:, -2]
    )

    def compute_embedding(features: np.ndarray) -> np.ndarray:
        # Cast to float32 so identical rows get identical values regardless of their position in a batch.
        return (features @ direction / (features @ degree_weights)).astype(np.float32)

    embedding = map_vectors(
        lambda matrix: compute_embedding(kernel_features(matrix)), vector, "float"
    )
    quantiles = np.linspace(0, 1, NUM_CANDIDATE_CUTS + 1).tolist()
    thresholds = np.unique(
        points.select(embedding.alias("entry")).approxQuantile(
            "entry", quantiles, 0.1 / NUM_CANDIDATE_CUTS
        )
    )[:-1]
    bin_sums = sum_over_batches(
        lambda features: sums_by_label(
            features,
            np.searchsorted(thresholds, compute_embedding(features)),
            len(thresholds) + 1,
        )
    )
    left_sums = bin_sums.cumsum(axis=0)[:-1] @ projection
    total_sum = feature_sums @ projection
    cut_weights = (left_sums * (total_sum - left_sums)).sum(axis=1)
    volumes = left_sums @ total_sum
    best_index = np.argmin(
        cut_weights / volumes + cut_weights / (total_sum @ total_sum - volumes)
    )
    return (embedding <= float(thresholds[best_index])).cast("int")
