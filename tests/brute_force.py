"""Brute-force reference implementations, written directly from each algorithm's definition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd


def brute_force_dbscan(
    ids: Sequence[int], points: np.ndarray, radius: float, min_samples: int
) -> Iterator[tuple]:
    """Yield (id, is_core, cluster_id) for each point. Points must be sorted by ascending id."""
    is_neighbour = np.linalg.norm(points[:, None] - points, axis=2) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_samples
    cluster_ids = {}
    for start in np.flatnonzero(is_core):
        stack = [] if start in cluster_ids else [start]
        while stack:
            unvisited = [
                i
                for i in np.flatnonzero(is_neighbour[stack.pop()] & is_core)
                if i not in cluster_ids
            ]
            cluster_ids.update(dict.fromkeys(unvisited, int(ids[start])))
            stack += unvisited
    for i, point_id in enumerate(ids):
        neighbour_clusters = (
            cluster_ids[core] for core in np.flatnonzero(is_neighbour[i] & is_core)
        )
        yield int(point_id), bool(is_core[i]), min(neighbour_clusters, default=None)


def optimal_q_values(transitions: pd.DataFrame, discount: float) -> pd.Series:
    """Compute the optimal Q-value of every logged (state, action) pair by value iteration."""
    transitions = transitions[
        np.isfinite(transitions.reward.astype(float)) & transitions.next_state.notna()
    ]
    codes, state_actions = pd.MultiIndex.from_frame(
        transitions[["current_state", "action_no"]]
    ).factorize()
    state_codes, states = state_actions.get_level_values(0).factorize()
    next_state_codes = states.get_indexer(transitions.next_state)
    rewards = transitions.reward.to_numpy(float)
    q_values = np.zeros(len(state_actions))
    for _ in range(3000):
        state_values = np.append(np.full(len(states), -np.inf), 0.0)
        np.maximum.at(state_values, state_codes, q_values)
        q_values = np.bincount(
            codes, rewards + discount * state_values[next_state_codes]
        ) / np.bincount(codes)
    return pd.Series(q_values, state_actions).sort_index()


def adjusted_rand_index(left_labels: Iterable, right_labels: Iterable) -> float:
    pairs = list(zip(left_labels, right_labels))
    joint, left, right = (
        sum(comb(n, 2) for n in Counter(keys).values())
        for keys in (pairs, *zip(*pairs))
    )
    expected_index = left * right / comb(len(pairs), 2)
    return (joint - expected_index) / ((left + right) / 2 - expected_index)


def nearest_centroid_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    classes = np.unique(labels)
    distances = np.stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in classes
        ]
    )
    return (classes[distances.argmin(axis=0)] == labels).mean()


def kmeans_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def best_kmeans_inertia(points: np.ndarray, k: int, attempts: int = 30) -> float:
    """Return the lowest :func:`kmeans_inertia` over ``attempts`` random restarts of k-means."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(attempts):
        centres = rng.choice(points, k, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(kmeans_inertia(points, labels))
    return min(inertias)


def principal_axes(points: np.ndarray, num_components: int) -> np.ndarray:
    """Return the leading principal components as columns, each signed so its largest loading is positive."""
    axes = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][
        :num_components
    ]
    return np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T


def mahalanobis_distances(sample: np.ndarray, points: np.ndarray) -> np.ndarray:
    inverse_covariance = np.linalg.inv(
        np.cov(sample.T) + 1e-6 * np.eye(sample.shape[1])
    )
    centred = points - sample.mean(axis=0)
    return np.sqrt((centred @ inverse_covariance * centred).sum(axis=1))


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def greedy_matching(scored_pairs: Iterable[tuple]) -> list[tuple]:
    """Greedily select one-to-one matches from (left, right, score) tuples, highest score first."""
    candidates = sorted(scored_pairs, key=lambda pair: (-pair[2], pair))
    matches = []
    while candidates:
        matches.append(best := candidates[0])
        candidates = [
            pair for pair in candidates if pair[0] != best[0] and pair[1] != best[1]
        ]
    return matches


def agglomerative_merges(points: np.ndarray, linkage: str) -> list[tuple]:
    """Return (left, right, height, members) for each closest-pair merge, using Lance-Williams distance updates."""
    _, ids, sizes = np.unique(points, axis=0, return_index=True, return_counts=True)
    ids, sizes = np.sort(ids), sizes[ids.argsort()]
    sq_dist = np.array(
        [((points[ids] - point) ** 2).sum(axis=1) for point in points[ids]]
    )
    if linkage == "ward":
        sq_dist *= 2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    np.fill_diagonal(sq_dist, np.inf)
    row_min, merges = sq_dist.min(axis=1), []
    for _ in ids[1:]:
        left = row_min.argmin()
        right = sq_dist[left].argmin()
        merges.append(
            (ids[left], ids[right], np.sqrt(row_min[left]), sizes[left] + sizes[right])
        )
        stale = np.isfinite(row_min) & (row_min == sq_dist[[left, right]].min(axis=0))
        ward_sizes = sizes * (linkage == "ward")
        numerator = (
            (sizes[left] + ward_sizes) * sq_dist[left]
            + (sizes[right] + ward_sizes) * sq_dist[right]
            - ward_sizes * row_min[left]
        )
        sizes[left] += sizes[right]
        sq_dist[left] = sq_dist[:, left] = numerator / (sizes[left] + ward_sizes)
        sq_dist[right] = sq_dist[:, right] = np.inf
        row_min[stale] = sq_dist[stale].min(axis=1)
    return [tuple(value.item() for value in merge) for merge in merges]


def svm_decision_values(
    points: np.ndarray, signs: np.ndarray, queries: np.ndarray, gamma: float
) -> np.ndarray:
    """Return the decision values of an exact RBF SVM with C = 1, solved by SMO on the maximal violating pair."""
    kernels = np.exp(
        -gamma
        * np.array(
            [((points - point) ** 2).sum(axis=1) for point in (*points, *queries)]
        )
    )
    weights = np.zeros(len(signs))
    errors = signs.astype(float)
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    while True:
        i = np.where(weights < upper, errors, -np.inf).argmax()
        j = np.where(weights > lower, errors, np.inf).argmin()
        if (gap := errors[i] - errors[j]) < 1e-4:
            return kernels[len(points) :] @ weights + errors[i]
        step = min(
            upper[i] - weights[i],
            weights[j] - lower[j],
            gap / max(2 - 2 * kernels[i, j], 1e-12),
        )
        weights[[i, j]] += step, -step
        errors -= step * (kernels[i] - kernels[j])
