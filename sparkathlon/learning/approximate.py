"""Approximate nearest neighbour search for every item, with recall measured against an exact search on a sample.

Each item probes its few nearest small cells to build a short neighbour list. The members of each list are then compared
pairwise, as in NN-Descent (Dong, Charikar and Li, 2011), because true neighbours missed by probing usually share a
common neighbour. Nearby cells are grouped into regions that share a task, so an item is shuffled once per region rather
than once per cell.

The input has two columns: a unique bigint id and a vector. Vectors must be finite, nonzero and of equal length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
from sparkathlon.functions.hashing import random_uniform
from sparkathlon.learning.cells import fit_pivots, group_cells
from sparkathlon.learning.kmeans import nearest_centres, squared_distances
from sparkathlon.learning.matching import MATCH_SCHEMA, ItemBlock, Metric
from sparkathlon.learning.neighbours import (
    best_per_query,
    meet_in_cells,
    without_surplus_copies,
)
from sparkathlon.operators.batches import (
    map_vectors,
    row_chunks,
    group_indices_by_key,
    to_matrix,
)
from sparkathlon.operators.joins import lookup_join
from sparkathlon.runtime import as_table, materialize, create_local_df, spread

CELLS_PER_ROOT = 4
SAMPLES_PER_CELL = 32
ROWS_PER_REGION = 131_072
# Queries are replicated to every region they probe, so once every core has a region, regions grow by up to this factor.
REGION_GROWTH = 4
NEIGHBOUR_LIST_SIZE = 10
RECALL_SAMPLE_SIZE = 1_000
# The first attempt probes enough cells for this fraction of the target recall. Refinement usually closes the gap.
DIRECT_RECALL_FRACTION = 0.97
# A neighbour counts as a hit if its cosine similarity is within this tolerance of the best.
TIE_TOLERANCE = 1e-6
# Cosines are quantized to this step before ranking, so rounding errors do not break ties between identical vectors.
COSINE_STEP = 2.0**-28
# Number of matrix elements per tile, small enough to fit in the CPU cache.
TILE_CELLS = 2**16

_PAIRS_SCHEMA = "query_id bigint, item_id bigint, cost double"
_l2_normalize = Metric.COSINE.points


@dataclass(frozen=True)
class ApproximateNeighbours:
    """Rows of ``query_id``, ``item_id`` and exact ``cosine``, with the sample recall and cells probed per item."""

    rows: DataFrame
    recall: float
    probes: int
    cells: int


def find_approximate_neighbours(
    items: DataFrame, recall: float = 0.95
) -> ApproximateNeighbours:
    """Find one neighbour per item, or none given fewer than two items. Probes double until ``recall`` is reached."""
    items = materialize(spread(items.toDF("item_id", "vector"), "item_id"))
    queries = items.toDF("query_id", "vector")
    candidates = materialize(without_surplus_copies(items, 2))
    if (num_rows := candidates.count()) < 2:
        return ApproximateNeighbours(
            _with_cosine(create_local_df(items.sparkSession, [], _PAIRS_SCHEMA)),
            1.0,
            0,
            0,
        )
    index = _PivotIndex.build(candidates, num_rows)
    sample = queries.filter(
        random_uniform("recall", "query_id") < RECALL_SAMPLE_SIZE / items.count()
    ).toArrow()
    ground_truth, required_probes = index.search_exactly(sample)
    # Probe at least two cells, so an item that is alone in its cell still finds a neighbour.
    probes, max_probes = (
        np.quantile(
            required_probes, [DIRECT_RECALL_FRACTION * recall, recall], method="higher"
        )
        .clip(2)
        .tolist()
    )
    while True:
        matches = materialize(
            _refine_via_shared_neighbours(index.neighbour_lists(queries, probes))
        )
        hits = (
            matches.join(F.broadcast(ground_truth), "query_id")
            .filter(F.col("cost") <= F.col("least") + TIE_TOLERANCE)
            .count()
        )
        if hits >= recall * len(sample) or probes >= max_probes:
            return ApproximateNeighbours(
                _with_cosine(matches), hits / len(sample), probes, len(index.pivots)
            )
        probes = min(2 * probes, max_probes)


def _tile_slices(num_rows: int, width: int) -> list[slice]:
    return row_chunks(num_rows, width, TILE_CELLS)


def _with_cosine(pairs: DataFrame) -> DataFrame:
    return pairs.select("query_id", "item_id", (-F.col("cost")).alias("cosine"))


@dataclass(frozen=True)
class _PivotIndex:
    """Items with their nearest ``pivot`` index, the region of each pivot, and each region's size and block count."""

    members: DataFrame
    pivots: np.ndarray
    regions: np.ndarray
    sizes: np.ndarray
    blocks: np.ndarray

    @staticmethod
    def build(items: DataFrame, num_rows: int) -> _PivotIndex:
        points = map_vectors(_l2_normalize, "vector", "array<double>")
        num_cells = CELLS_PER_ROOT * math.isqrt(num_rows)
        pivots = fit_pivots(
            items,
            "item_id",
            points,
            num_rows,
            num_cells,
            samples_per_cell=SAMPLES_PER_CELL,
        )
        nearest_pivot = map_vectors(
            lambda vectors: nearest_centres(_l2_normalize(vectors), pivots),
            "vector",
            "int",
        )
        members = materialize(items.withColumn("pivot", nearest_pivot))
        used_pivots, sizes = np.array(
            sorted(members.groupBy("pivot").count().collect())
        ).T
        pivot_index = constant(
            np.searchsorted(used_pivots, np.arange(len(pivots))).tolist(), "array<int>"
        )[F.col("pivot")]
        num_cores = items.sparkSession.sparkContext.defaultParallelism
        region_rows = np.clip(
            2 * num_rows // num_cores, ROWS_PER_REGION, REGION_GROWTH * ROWS_PER_REGION
        )
        regions = group_cells(pivots[used_pivots], sizes, region_rows)
        sizes = np.bincount(regions, sizes)
        blocks = np.ceil(sizes / region_rows).astype(int)
        return _PivotIndex(
            members.withColumn("pivot", pivot_index),
            pivots[used_pivots],
            regions,
            sizes,
            blocks,
        )

    def search_exactly(self, sample: pa.Table) -> tuple[DataFrame, np.ndarray]:
        """Return each sampled query's minimum cost (``least``) and the probes needed to find that neighbour."""
        ids = sample["query_id"].to_numpy()
        vectors = to_matrix(sample["vector"])

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                block = ItemBlock(
                    batch["item_id"].to_numpy(),
                    to_matrix(batch["vector"]),
                    2,
                    Metric.COSINE,
                )
                matches = block.best_matches(ids, vectors)
                match_pivots = batch["pivot"].take(
                    pc.index_in(matches["item_id"], batch["item_id"])
                )
                yield from matches.append_column("pivot", match_pivots).to_batches()

        candidates = self.members.mapInArrow(
            search_partition, f"{MATCH_SCHEMA}, pivot int"
        ).filter("query_id != item_id")
        best_matches = {
            row.query_id: row for row in best_per_query(candidates, 1).collect()
        }
        match_pivots = np.array([[best_matches[query_id].pivot] for query_id in ids])
        required_probes = []
        for chunk in row_chunks(len(ids), len(self.pivots)):
            sq_dists = squared_distances(_l2_normalize(vectors[chunk]), self.pivots)
            required_probes.append(
                (
                    sq_dists
                    <= np.take_along_axis(sq_dists, match_pivots[chunk], axis=1)
                ).sum(axis=1)
            )
        costs = ((query_id, row.cost) for query_id, row in best_matches.items())
        return create_local_df(
            self.members.sparkSession, costs, "query_id bigint, least double"
        ), np.concatenate(required_probes)

    def neighbour_lists(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return the top ``NEIGHBOUR_LIST_SIZE`` items and vectors in each query's nearest cells, self-matches included."""
        pivots = self.pivots
        regions = self.regions
        num_regions = len(self.blocks)
        kth = min(probes, len(pivots)) - 1

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[tile]
                for batch in batches
                for tile in _tile_slices(len(batch), len(pivots))
            ):
                sq_dists = squared_distances(
                    _l2_normalize(to_matrix(chunk["vector"])), pivots
                )
                sq_radius = np.partition(sq_dists, kth, axis=1)[:, kth] + COSINE_STEP
                rows, cells = np.nonzero(sq_dists <= sq_radius[:, None])
                rows, probed_regions = np.divmod(
                    np.unique(rows * num_regions + regions[cells]), num_regions
                )
                offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                probed_regions = pa.ListArray.from_arrays(
                    offsets, probed_regions.astype(np.int32)
                )
                yield chunk.append_column("reach", pa.array(sq_radius)).append_column(
                    "cells", probed_regions
                )

        vector_ddl = f"vector {queries.schema['vector'].dataType.simpleString()}"
        routed = materialize(
            queries.mapInArrow(
                route_queries,
                f"query_id bigint, {vector_ddl}, reach double, cells array<int>",
            )
        )
        region_queries = routed.withColumn("cell", F.explode("cells")).drop("cells")
        members = self.members.withColumn(
            "cell", constant(regions.tolist(), "array<int>")[F.col("pivot")]
        )
        candidates = meet_in_cells(
            region_queries,
            members,
            self.blocks,
            lambda query_block, item_block: _probe(query_block, item_block, pivots),
            _PAIRS_SCHEMA,
            sizes=self.sizes // 2,
        )
        # Every probed region returns a full candidate list, so join the vectors only after selecting the final top k.
        top_k = as_table(best_per_query(candidates, NEIGHBOUR_LIST_SIZE).drop("place"))
        return lookup_join(
            top_k, self.members.select("item_id", "vector"), "item_id", "inner"
        )


def _probe(queries: pa.Table, items: pa.Table, pivots: np.ndarray) -> pa.Table:
    """Return each query's top items among those whose pivot is within its squared search radius (``reach``)."""
    items = items.sort_by("item_id").combine_chunks()
    query_vectors = to_matrix(queries["vector"])
    item_vectors = to_matrix(items["vector"])
    query_points = _l2_normalize(query_vectors)
    sq_radius = queries["reach"].to_numpy()[:, None]
    cells, members = zip(*group_indices_by_key(items["pivot"].chunk(0)))
    pivots = pivots[list(cells)]
    is_probed = np.empty((len(cells), len(queries)), dtype=bool)
    for tile in _tile_slices(len(queries), len(cells)):
        is_probed[:, tile] = (
            squared_distances(query_points[tile], pivots) <= sq_radius[tile]
        ).T

    # Sort keys pack the cost into the high 32 bits and the item index into the low 32, so the smaller id wins ties.
    sentinel = np.iinfo(np.int64).max
    top_k = np.full((len(queries), NEIGHBOUR_LIST_SIZE), sentinel)
    for cell_queries, cell_items in zip(map(np.flatnonzero, is_probed), members):
        scaled_items = _l2_normalize(item_vectors[cell_items]).T / -COSINE_STEP
        for rows in (
            cell_queries[tile]
            for tile in _tile_slices(len(cell_queries), len(cell_items))
        ):
            costs = query_points[rows] @ scaled_items
            can_improve = costs.min(axis=1) < (top_k[rows, -1] >> 32) + 1
            rows = rows[can_improve]
            sort_keys = np.rint(costs[can_improve]).astype(np.int64) << 32 | cell_items
            top_k[rows] = np.partition(
                np.hstack([top_k[rows], sort_keys]), NEIGHBOUR_LIST_SIZE - 1, axis=1
            )[:, :NEIGHBOUR_LIST_SIZE]
    rows = np.nonzero(top_k != sentinel)[0]
    item_rows = top_k[top_k != sentinel] & (2**32 - 1)
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "item_id": items["item_id"].take(item_rows),
            "cost": _pair_costs(query_vectors, rows, item_vectors, item_rows),
        }
    )


def _pair_costs(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    costs = np.empty(len(left_rows))
    for chunk in row_chunks(len(costs), left.shape[1]):
        costs[chunk] = Metric.COSINE.costs(
            left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return costs


def _refine_via_shared_neighbours(neighbours: DataFrame) -> DataFrame:
    """Return each item's nearest other item among its own neighbour list and every list it appears in."""
    is_not_self = F.col("query_id") != F.col("item_id")
    neighbour_lists = neighbours.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "vector"))).alias("members"),
        F.min(F.when(is_not_self, F.struct("cost", "item_id"))).alias("best"),
    )
    neighbour_lists = neighbour_lists.selectExpr(
        "query_id",
        "best.item_id",
        "best.cost",
        "members.item_id AS ids",
        "members.vector",
    )
    return best_per_query(neighbour_lists.mapInArrow(_local_join, _PAIRS_SCHEMA), 1)


def _local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's best match, and pair each member of its neighbour list with the nearest other member."""
    for batch in filter(len, batches):
        yield batch.select(["query_id", "item_id", "cost"])
        for size, rows in group_indices_by_key(batch["ids"].value_lengths()):
            if size > 1:
                ids = batch["ids"].take(rows).flatten()
                vectors = to_matrix(batch["vector"].take(rows).flatten())
                points = _l2_normalize(vectors).reshape(len(rows), size, -1)
                nearest = np.rint(
                    (points @ points.mT - 3 * np.eye(size)) / COSINE_STEP
                ).argmax(axis=2)
                nearest_rows = (nearest + size * np.arange(len(rows))[:, None]).ravel()
                costs = Metric.COSINE.costs(vectors, vectors[nearest_rows])
                yield pa.record_batch(
                    {"query_id": ids, "item_id": ids.take(nearest_rows), "cost": costs}
                )
