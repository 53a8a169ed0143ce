"""Gradient-boosted oblivious trees for multi-output regression (squared or absolute error) and multiclass classification.

Rows are binned once and stay on the executors. Each scan aggregates the gradients of all training rows by leaf, feature
and bin. Only these histograms are collected to the driver, which uses them to choose splits.

Growing trees sequentially would need one scan per level of every tree. Instead, trees grow layer by layer in
overlapping waves (Ponomareva et al., 2017): each scan starts a wave of trees and adds a level to every unfinished tree.
Trees in the same scan see the same gradients and could jointly overshoot, so each tree only *proposes* a leaf update.
The next scan measures how the proposals interact, and each gets a step size that accounts for the preceding updates.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.vectors import is_finite_vector
from sparkathlon.learning.binning import Bins, unpack_bins
from sparkathlon.operators.batches import (
    add_parts,
    reduce_batches,
    map_vectors,
    row_chunks,
    to_matrix,
)
from sparkathlon.runtime import materialize, choose_num_partitions

logger = logging.getLogger(__name__)

LOSSES = ("squared", "absolute", "softmax")
# Absolute loss is quadratic below this fraction of the typical error (Huber smoothing), giving Newton steps a Hessian.
SMOOTHING_FRACTION = 0.3
# Each task returns full histograms regardless of its row count, so partitions should be large.
TASK_ROWS = (8_000, 1_000_000)
# The wave size is reduced if the features, classes or depth would push one scan's histograms beyond this many entries.
HISTOGRAM_CELLS = 2**21
# Trees share one aggregation pass as long as the joint histogram of their leaf combinations has at most this many bins.
JOINT_CELLS = 2**16
# For prediction, shallow trees are merged into lookup tables of at most this many leaves.
MAX_STACKED_LEAVES = 256
# Stop after this many scans without a lower validation error, or after as many as the tree depth if that is greater.
EARLY_STOPPING_PATIENCE = 3


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each scan starts up to ``wave`` trees, so a fit takes about trees / wave + depth scans."""

    loss: str
    trees: int = 300
    depth: int = 5
    rate: float = 0.12
    leaf_penalty: float = 3.0
    bins: int = 255
    wave: int = 10

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}; choose from {LOSSES}")
        if min(self.trees, self.depth, self.rate, self.leaf_penalty, self.wave) <= 0:
            raise ValueError(
                "trees, depth, rate, leaf_penalty and wave must be positive"
            )


class ObliviousTree(NamedTuple):
    """A tree with one feature and threshold per level, plus leaf values. Missing values fall below every threshold."""

    inputs: tuple[int, ...]
    thresholds: tuple[float, ...]
    values: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(rows), np.min_scalar_type(len(self.values) - 1))
        for feature, threshold in zip(self.inputs, self.thresholds):
            leaves = 2 * leaves + (rows[:, feature] > threshold)
        return leaves.astype(np.intp)

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(rows), axis=0)

    def above(self, other: ObliviousTree) -> ObliviousTree:
        """Stack this tree's levels above those of ``other``, giving one tree that outputs their sum."""
        values = (self.values[:, None] + other.values).reshape(-1, self.values.shape[1])
        return ObliviousTree(
            self.inputs + other.inputs, self.thresholds + other.thresholds, values
        )


def _group_trees(
    trees: Sequence[ObliviousTree], max_leaves: int
) -> list[list[ObliviousTree]]:
    """Group consecutive trees up to ``max_leaves`` leaf combinations per group. A larger tree forms its own group."""
    groups, num_leaves = [], math.inf
    for tree in trees:
        if (num_leaves := num_leaves * len(tree.values)) > max_leaves:
            groups.append([])
            num_leaves = len(tree.values)
        groups[-1].append(tree)
    return groups


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. ``valid_error`` is the validation MSE, MAE or misclassification rate, depending on the loss."""

    loss: str
    base: np.ndarray
    trees: tuple[ObliviousTree, ...] = ()
    valid_error: float | None = None

    def margins(self, rows: np.ndarray) -> np.ndarray:
        margins = np.tile(self.base, (len(rows), 1))
        for tree in self._stacks:
            margins += tree.outputs(rows)
        return margins

    @cached_property
    def _stacks(self) -> list[ObliviousTree]:
        return [
            reduce(ObliviousTree.above, group)
            for group in _group_trees(self.trees, MAX_STACKED_LEAVES)
        ]

    def predict(self, inputs: ColumnOrName) -> Column:
        """Return an array of class probabilities or regression predictions."""
        link = _softmax if self.loss == "softmax" else np.asarray
        return map_vectors(
            lambda rows: link(self.margins(np.asfortranarray(rows))),
            inputs,
            "array<double>",
        )


def fit_boosted_trees(
    examples: DataFrame, key: str, params: BoostingParams, outputs: int = 1
) -> BoostedTrees:
    """Train a model to predict ``label`` from the ``inputs`` of a materialized DataFrame, without row subsampling.

    The label is a number, an array of ``outputs`` targets that share all trees, or a class index below ``outputs``.
    Rows with an incomplete or non-finite label are skipped. Validation rows (``is_valid``) are used only for early
    stopping, which returns the model with the lowest validation error. Without validation rows, all trees are kept.
    """
    is_array = isinstance(examples.schema["label"].dataType, ArrayType)
    label = (F.col("label") if is_array else F.array("label")).cast("array<double>")
    is_labelled = is_finite_vector(label, 1 if params.loss == "softmax" else outputs)
    examples = examples.filter(is_labelled).withColumn("label", label)
    train_df = examples.filter("not is_valid")
    base_exprs = (
        F.zeroifnull(_initial_prediction(params.loss, output))
        for output in range(outputs)
    )
    num_rows, num_features, *base = train_df.agg(
        F.count("*"), F.max(F.size("inputs")), *base_exprs
    ).first()
    model = BoostedTrees(params.loss, np.array(base, float))
    if not num_rows:
        return model
    bins = Bins.fit(train_df, "inputs", num_features, params.bins)
    repartitioned = examples.repartition(
        choose_num_partitions(examples.sparkSession, num_rows, *TASK_ROWS), key
    )
    binned = materialize(
        repartitioned.select(bins.packed("inputs").alias("bins"), "label", "is_valid")
    )
    best_model = _select_best_model(
        _grow_trees(partial(_scan, binned, bins.sizes), model, bins.sizes, params),
        params,
    )

    def decode_thresholds(tree: ObliviousTree) -> ObliviousTree:
        return tree._replace(
            thresholds=tuple(
                bins.borders[feature][bin_index]
                for feature, bin_index in zip(*tree[:2])
            )
        )

    return replace(best_model, trees=tuple(map(decode_thresholds, best_model.trees)))


def _initial_prediction(loss: str, output: int) -> Column:
    if loss == "softmax":
        return F.log(F.count_if(F.col("label")[0] == output) + 0.5)
    return (
        F.avg(F.col("label")[output])
        if loss == "squared"
        else F.percentile_approx(F.col("label")[output], 0.5)
    )


def _softmax(margins: np.ndarray) -> np.ndarray:
    exps = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exps / exps.sum(axis=1, keepdims=True)


def _gradients_and_hessians(
    loss: str, margins: np.ndarray, labels: np.ndarray, smooth: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's negative gradient per output, and its Hessian either per output or shared by all outputs."""
    if loss == "softmax":
        probabilities = _softmax(margins)
        return (
            labels == np.arange(margins.shape[1])
        ) - probabilities, probabilities * (1 - probabilities)
    residuals = labels - margins
    weights = (
        smooth / np.maximum(np.abs(residuals), smooth)
        if loss == "absolute"
        else np.ones((len(residuals), 1))
    )
    return weights * residuals, weights


def _row_errors(loss: str, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    if loss == "softmax":
        return (margins.argmax(axis=1) != labels[:, 0]).astype(float)
    return (np.abs(labels - margins) ** (1 if loss == "absolute" else 2)).mean(axis=1)


class _ScanStats(NamedTuple):
    """Statistics aggregated in one scan. Validation rows contribute only to ``valid_errors`` and ``valid_rows``."""

    # Axes: gradient or Hessian column, leaf across all growing trees, bin across all features.
    histograms: np.ndarray
    # The negative directional derivative of the loss along each proposal, and the Hessian term for each pair.
    slopes: np.ndarray
    overlaps: np.ndarray
    root_errors: float
    train_rows: int
    valid_errors: float
    valid_rows: int


def _build_histograms(
    rows: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    trees: Sequence[ObliviousTree],
) -> np.ndarray:
    """Sum each column of ``weights`` by leaf (across all trees) and bin (across all features)."""
    total_bins = sizes.sum()
    global_bins = rows.T + (np.cumsum(sizes) - sizes)[:, None]
    histograms = np.empty(
        (weights.shape[1], sum(len(tree.values) for tree in trees), total_bins)
    )
    passes = []
    for group in _group_trees(trees, JOINT_CELLS // total_bins):
        leaf_counts = [len(tree.values) for tree in group]
        indices = global_bins + total_bins * np.ravel_multi_index(
            [tree.leaves(rows) for tree in group], leaf_counts
        )
        # For each leaf of each tree, a mask of the leaf combinations that contribute to it.
        masks = [
            grid.ravel() == leaf
            for grid, count in zip(np.indices(leaf_counts), leaf_counts)
            for leaf in range(count)
        ]
        passes.append((indices.ravel(), np.array(masks, float)))
    for column, histogram in zip(weights.T, histograms if trees else ()):
        column = np.tile(column.copy(), len(sizes))
        joint_histograms = (
            (masks, np.bincount(indices, column, masks.shape[1] * total_bins))
            for indices, masks in passes
        )
        np.concatenate(
            [
                masks @ joint.reshape(-1, total_bins)
                for masks, joint in joint_histograms
            ],
            out=histogram,
        )
    return histograms


def _scan(
    binned: DataFrame,
    sizes: np.ndarray,
    model: BoostedTrees,
    growing: Sequence[ObliviousTree],
    proposals: Sequence[ObliviousTree],
    smooth: float,
) -> _ScanStats:
    outputs = len(model.base)
    num_passes = max(len(_group_trees(growing, JOINT_CELLS // sizes.sum())), 1)

    def aggregate_chunk(chunk: pa.RecordBatch) -> tuple:
        rows, labels = unpack_bins(chunk["bins"]), to_matrix(chunk["label"])
        is_validation = chunk["is_valid"].to_numpy(zero_copy_only=False)
        margins = model.margins(rows)
        errors = _row_errors(model.loss, margins, labels)
        rows = np.asfortranarray(rows[~is_validation])
        neg_grads, hessians = _gradients_and_hessians(
            model.loss, margins[~is_validation], labels[~is_validation], smooth
        )

        histograms = _build_histograms(
            rows, np.hstack([neg_grads, hessians]), sizes, growing
        )
        updates = np.reshape(
            [tree.outputs(rows) for tree in proposals], (len(proposals), neg_grads.size)
        )
        proposal_hessian = (
            updates * np.broadcast_to(hessians, neg_grads.shape).ravel() @ updates.T
        )
        metrics = (
            np.sqrt(errors[~is_validation]).sum(),
            len(rows),
            errors[is_validation].sum(),
            is_validation.sum(),
        )
        return histograms, updates @ neg_grads.ravel(), proposal_hessian, *metrics

    def aggregate_batch(batch: pa.RecordBatch) -> tuple:
        chunks = row_chunks(
            len(batch), outputs * (len(proposals) + 1) + len(sizes) * num_passes
        )
        return reduce(add_parts, (aggregate_chunk(batch[chunk]) for chunk in chunks))

    return _ScanStats(*reduce_batches(binned, aggregate_batch, add_parts, fan_in=8))


def _grow_trees(
    scan: Callable[..., _ScanStats],
    start: BoostedTrees,
    sizes: np.ndarray,
    params: BoostingParams,
) -> Iterator[BoostedTrees]:
    """Yield the model after each scan's updates, with its validation error. Thresholds are bin indices."""
    outputs = len(start.base)
    wave_size = int(
        np.clip(
            HISTOGRAM_CELLS // (2 * outputs * (2**params.depth - 1) * sizes.sum()),
            1,
            params.wave,
        )
    )
    empty_tree = ObliviousTree((), (), np.zeros((1, outputs)))
    smooth = (
        _smoothing_width(scan(start, [], [], 1.0)) if params.loss == "absolute" else 1.0
    )
    trees: list[ObliviousTree] = []
    proposals: dict[int, ObliviousTree] = {}
    model = start
    while True:
        trees += [empty_tree] * min(wave_size, params.trees - len(trees))
        unfinished = [
            index for index, tree in enumerate(trees) if len(tree.inputs) < params.depth
        ]
        # Trees with identical splits, such as those in a new wave, share a histogram.
        growing = {trees[index][:2]: trees[index] for index in unfinished}
        sums = scan(model, list(growing.values()), list(proposals.values()), smooth)
        if model.trees:
            yield replace(
                model,
                valid_error=(
                    float(sums.valid_errors / sums.valid_rows)
                    if sums.valid_rows
                    else None
                ),
            )
        if not unfinished and not proposals:
            return

        for (index, proposal), step_size in zip(
            proposals.items(), _step_sizes(sums, list(proposals.values()), params)
        ):
            trees[index] = proposal._replace(
                values=trees[index].values + step_size * proposal.values
            )
        model = replace(start, trees=tuple(tree for tree in trees if tree.inputs))
        leaf_offsets = np.cumsum(
            [len(tree.values) for tree in growing.values()], dtype=int
        )
        histograms = dict(zip(growing, np.split(sums.histograms, leaf_offsets, axis=1)))
        splitter = _Splitter(sizes, outputs, params)
        proposals = {
            index: splitter.deepen(trees[index], histograms[trees[index][:2]])
            for index in unfinished
        }
        for index, proposal in proposals.items():
            trees[index] = proposal._replace(
                values=np.repeat(trees[index].values, 2, axis=0)
            )
        smooth = _smoothing_width(sums)


def _smoothing_width(sums: _ScanStats) -> float:
    """Return a fraction of the typical error. The squared mean of square roots is a mergeable proxy for the median."""
    return SMOOTHING_FRACTION * (sums.root_errors / sums.train_rows) ** 2 or 1.0


def _step_sizes(
    sums: _ScanStats, proposals: Sequence[ObliviousTree], params: BoostingParams
) -> np.ndarray:
    """Return each proposal's step size: the learning rate times its optimal step given the preceding updates."""
    step_sizes = np.zeros(len(proposals))
    for index, proposal in enumerate(proposals):
        curvature = (
            sums.overlaps[index, index]
            + params.leaf_penalty * (proposal.values**2).sum()
        )
        step_sizes[index] = (
            params.rate
            * (sums.slopes[index] - sums.overlaps[index] @ step_sizes)
            / (curvature or 1.0)
        )
    return step_sizes


class _Splitter:
    """Chooses one scan's splits sequentially, discounting what earlier splits already explain on the same feature."""

    def __init__(self, sizes: np.ndarray, outputs: int, params: BoostingParams) -> None:
        self._settings = params
        self._sizes = sizes
        self._ends = np.cumsum(sizes)
        self._explained = np.zeros((outputs, 1, sizes.sum()))

    def _sides(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left (inclusive), right and parent sums for a split at each bin of each feature."""
        totals = np.add.reduceat(sums, self._ends - self._sizes, axis=-1)
        left = sums.cumsum(axis=-1) - np.repeat(
            totals.cumsum(axis=-1) - totals, self._sizes, axis=-1
        )
        parent = np.repeat(totals, self._sizes, axis=-1)
        return left, parent - left, parent

    def deepen(self, tree: ObliviousTree, histogram: np.ndarray) -> ObliviousTree:
        """Return the tree with one more level, using the Newton step for each new leaf as its value."""
        penalty = self._settings.leaf_penalty
        neg_grads, hessians = np.split(histogram, [len(self._explained)])
        neg_grads = neg_grads - hessians * self._explained
        split_stats = list(zip(self._sides(neg_grads), self._sides(hessians)))
        left_score, right_score, parent_score = (
            (neg_grad**2 / (hessian + penalty)).sum(axis=(0, 1))
            for neg_grad, hessian in split_stats
        )
        # Compare gains in single precision so that summation order does not break ties between equally good splits.
        best_bin = int(
            (left_score + right_score - parent_score).astype(np.float32).argmax()
        )
        feature = int(np.searchsorted(self._ends, best_bin, side="right"))
        first_bin = int(self._ends[feature] - self._sizes[feature])

        steps = []
        for (neg_grad, hessian), bins in zip(
            split_stats,
            (slice(first_bin, best_bin + 1), slice(best_bin + 1, self._ends[feature])),
        ):
            neg_grad, hessian = neg_grad[..., best_bin], hessian[..., best_bin]
            steps.append((neg_grad / (hessian + penalty)).T)
            pooled_step = neg_grad.sum(axis=1) / (hessian.sum(axis=1) + penalty)
            self._explained[..., bins] += (
                self._settings.rate * pooled_step[:, None, None]
            )
        values = np.stack(steps, axis=1).reshape(-1, len(neg_grads))
        return ObliviousTree(
            (*tree.inputs, feature), (*tree.thresholds, best_bin - first_bin), values
        )


def _select_best_model(
    models: Iterator[BoostedTrees], params: BoostingParams
) -> BoostedTrees:
    best_model = None
    best_error = math.inf
    scans_since_best = 0
    for model in models:
        if (
            model.valid_error is None
            or best_model is None
            or model.valid_error < best_error
        ):
            best_model = model
            best_error = model.valid_error
            scans_since_best = 0
        elif (scans_since_best := scans_since_best + 1) >= max(
            EARLY_STOPPING_PATIENCE, params.depth
        ):
            break
    if not scans_since_best and best_error is not None:
        logger.warning(
            "the valid error was still falling after all %d trees", params.trees
        )
    return best_model
