"""Greedy one-to-one matching of scored pairs."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.operators.components import connected_components
from sparkathlon.operators.joins import lookup_join, with_group_totals
from sparkathlon.operators.ordering import first_per_group
from sparkathlon.runtime import as_table

MAX_PAIRS_PER_TASK = 200_000
MAX_PARTS = 16


def match_pairs_greedily(
    pairs: DataFrame,
    left: str,
    right: str,
    score: str,
    task_pairs: int = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Repeatedly select the highest-scoring pair whose items are both unmatched, breaking ties by smaller IDs.

    The returned pairs are distinct. With positive scores, their total is at least half the optimum. A pair that ranks
    first for both of its items is always selected, so each iteration matches all such pairs at once (Preis, 1999). On
    a path of increasing scores that yields only one pair, so the remainder is split into connected components, and
    each component with at most ``task_pairs`` pairs is matched locally. For the larger components, the iteration
    processes the top ``task_pairs`` pairs sequentially, which resolves at least that many.
    """
    sort_keys = [-F.col(score), left, right]

    def exclude_matched(candidates_df: DataFrame, matched_df: DataFrame) -> DataFrame:
        for side in (left, right):
            candidates_df = lookup_join(
                candidates_df, matched_df.select(side), side, "left_anti"
            )
        return as_table(candidates_df.select(left, right, score))

    def match_sequentially(candidates: pa.Table) -> pa.Table:
        matches = []
        matched_left = set()
        matched_right = set()
        for pair in sorted(
            candidates.to_pylist(),
            key=lambda pair: (-pair[score], pair[left], pair[right]),
        ):
            if pair[left] not in matched_left and pair[right] not in matched_right:
                matches.append(pair)
                matched_left.add(pair[left])
                matched_right.add(pair[right])
        return pa.Table.from_pylist(matches, candidates.schema)

    def match_component(component: pa.Table) -> pa.Table:
        return match_sequentially(pa.Table.from_struct_array(component["pair"]))

    pairs = as_table(pairs.select(left, right, score).dropna())
    matched_dfs = []
    while True:
        best_per_left, best_per_right = (
            first_per_group(pairs, sort_keys, [side]) for side in (left, right)
        )
        matched_dfs.append(
            as_table(best_per_left.join(best_per_right, [left, right], "left_semi"))
        )
        pairs = exclude_matched(pairs, matched_dfs[-1])
        components_df = _with_connected_components(pairs, left, right)
        small_components = components_df.filter(F.col("size") <= task_pairs).groupBy(
            "component"
        )
        matched_dfs.append(
            as_table(small_components.applyInArrow(match_component, pairs.schema))
        )
        pairs = components_df.filter(F.col("size") > task_pairs).select("pair.*")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, matched_dfs)
        top_pairs_df = pairs.orderBy(*sort_keys).limit(task_pairs)
        matched_dfs.append(
            as_table(
                top_pairs_df.groupBy().applyInArrow(match_sequentially, pairs.schema)
            )
        )
        pairs = exclude_matched(pairs, matched_dfs[-1])
        if len(matched_dfs) >= MAX_PARTS:
            matched_dfs = [as_table(reduce(DataFrame.unionByName, matched_dfs))]


def _with_connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return each ``pair`` with its ``component`` and the component's ``size``. Hash collisions only merge components."""
    node_ids = F.xxhash64(F.lit("left"), left).alias("left_node"), F.xxhash64(
        F.lit("right"), right
    ).alias("right_node")
    edges_df = pairs.select(F.struct("*").alias("pair"), *node_ids)
    components_df = lookup_join(
        edges_df,
        connected_components(edges_df).withColumnRenamed("node", "left_node"),
        "left_node",
    )
    return as_table(
        with_group_totals(
            components_df.select("pair", "component"),
            ["component"],
            F.count("*").alias("size"),
        )
    )
