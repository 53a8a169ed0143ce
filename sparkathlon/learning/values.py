"""Optimal state values of a Markov decision process (MDP) estimated from a transition log.

Plain value iteration would need one shuffle per sweep, and over a thousand sweeps at a discount of 0.99. Instead,
states are grouped by graph locality into blocks of bounded size, and the edges are partitioned once. In each round, one
task per block iterates until its own states converge, holding all other values fixed, and only values are shuffled.
Each round starts from the weighted combination of recent results that minimizes the residual (Anderson acceleration,
1965), which removes the slowly converging part of the error.

An edge is stored with its source state, whose block receives the next state's value. A *hub* is a state with more edges
than fit in a block. Its edges are stored with their target states, whose blocks send partial sums to the hub's block.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import random_index
from sparkathlon.functions.numeric import is_finite
from sparkathlon.operators.graph_order import compute_graph_order
from sparkathlon.operators.joins import (
    lookup_join,
    measure_table_bytes,
    with_group_totals,
)
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.runtime import (
    as_table,
    materialize,
    choose_num_partitions,
    create_local_df,
)

EDGES_PER_BLOCK = (500, 2_000_000)
MAX_ROUNDS = 10_000
MIXING_ROUNDS = 10
# Without cycles between blocks, a few rounds converge exactly, so Anderson mixing starts only after this many rounds.
PLAIN_ROUNDS = 3
# Relative changes below this threshold are treated as floating-point noise.
ROUNDING_TOLERANCE = 1e-13
# Edge weight of a transition with probability 1 in the partitioning graph. Up to 0.1% of it is added to break ties.
SURE_WEIGHT = 1_000_000

_ACTION_KEY = ["current_state", "action_no"]
_MESSAGE_SCHEMA = (
    "block bigint, sender bigint, content binary, change double, products array<double>"
)
_VALUES_SCHEMA = (
    "state_id bigint, state_value double, actions_tried int, best_action int"
)
# Sentinel sender ID for the row that carries a block's own recent results to the next round.
_SELF_SENDER = -1


@dataclass(frozen=True)
class StateValues:
    """Per-state ``state_id``, ``state_value``, ``actions_tried`` and ``best_action``, plus convergence statistics."""

    rows: DataFrame
    rounds: int
    last_change: float


def aggregate_transitions(transitions: DataFrame) -> DataFrame:
    """Return one edge per state, action and next state, with its ``observations``, ``probability`` and rewards.

    Rows without a finite reward or a next state are dropped. Duplicate rows count as separate observations.
    """
    valid_df = transitions.filter(is_finite("reward") & F.isnotnull("next_state"))
    edges = valid_df.groupBy(*_ACTION_KEY, "next_state").agg(
        F.count("*").alias("observations"),
        F.avg("reward").alias("mean_reward"),
        F.max("reward").alias("max_reward"),
    )
    totals_df = with_group_totals(
        materialize(edges), _ACTION_KEY, F.sum("observations").alias("_tries")
    )
    return totals_df.withColumn(
        "probability", F.col("observations") / F.col("_tries")
    ).drop("_tries")


def compute_optimal_values(
    transitions: DataFrame,
    discount: float,
    tolerance: float,
    block_edges: tuple[int, int] = EDGES_PER_BLOCK,
) -> StateValues:
    """Compute each state's optimal discounted value to within ``tolerance``. States without logged actions get 0."""
    if not 0 <= discount < 1:
        raise ValueError("the discount must be at least 0 and below 1")
    edges = materialize(aggregate_transitions(transitions).drop("observations"))
    edge_count = edges.count()
    num_partitions = choose_num_partitions(
        transitions.sparkSession, edge_count, *block_edges
    )
    assigned_edges = materialize(
        _assign_edge_blocks(edges, max(math.ceil(edge_count / num_partitions), 1))
    )
    # Caching preserves the partitioning, and the written table allows cached partitions to recover from executor loss.
    blocks = (
        as_table(_build_blocks(assigned_edges, discount))
        .repartition(num_partitions, "block")
        .cache()
    )
    try:
        blocks.count()
        # Each round contracts the error by at least the discount factor, so this threshold guarantees the tolerance.
        messages, rounds, change = _run_value_iteration(
            blocks, num_partitions, discount, tolerance * (1 - discount) / 2
        )
    finally:
        blocks.unpersist()
    terminal_df = (
        assigned_edges.filter(F.isnull("next_block"))
        .select(F.col("next_state").alias("state_id"))
        .distinct()
    )
    terminal_df = terminal_df.withColumns(
        {"state_value": F.lit(0.0), "actions_tried": F.lit(0)}
    )
    values_df = (
        messages.filter(F.col("sender") == _SELF_SENDER)
        .select("content")
        .mapInArrow(_decode_value_batches, _VALUES_SCHEMA)
    )
    return StateValues(
        values_df.unionByName(terminal_df, allowMissingColumns=True), rounds, change
    )


def _assign_edge_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Add the source state's ``block`` and ``is_hub`` to each edge, plus ``next_block`` (null for terminal states)."""
    degrees = materialize(edges.groupBy("current_state").count())
    # The lookup tables joined below have one row per state and at most twice as many columns as ``degrees``.
    size_bytes = 2 * measure_table_bytes(degrees)
    weight = F.ceil(F.col("probability") * SURE_WEIGHT) + random_index(
        SURE_WEIGHT // 1000, "tie", "max_reward"
    )
    nonterminal_edges = lookup_join(
        edges,
        degrees.selectExpr("current_state AS next_state"),
        "next_state",
        "left_semi",
        size_bytes,
    )
    order = compute_graph_order(
        nonterminal_edges.select("current_state", "next_state", weight).toDF(
            "left_node", "right_node", "weight"
        )
    )
    states = lookup_join(
        degrees,
        order.toDF("current_state", "position"),
        "current_state",
        size=size_bytes,
    )
    is_hub = F.col("count") > block_size
    load_cols = {"is_hub": is_hub, "load": F.when(is_hub, 1).otherwise(F.col("count"))}
    states = materialize(states.fillna({"position": -1}).withColumns(load_cols))
    cumulative_df = with_running_totals(
        states, ["position", "current_state"], so_far={"through": "load"}
    )
    blocks = materialize(
        cumulative_df.selectExpr(
            "current_state", f"(through - load) div {block_size} AS block", "is_hub"
        )
    )
    assigned_edges = lookup_join(
        edges.drop("max_reward"), blocks, "current_state", size=size_bytes
    )
    return lookup_join(
        assigned_edges,
        blocks.drop("is_hub").toDF("next_state", "next_block"),
        "next_state",
        size=size_bytes,
    )


def _build_blocks(assigned_edges: DataFrame, discount: float) -> DataFrame:
    """Return one row per block, containing the serialized data that stays constant across rounds."""
    expected_reward = F.sum(F.col("probability") * F.col("mean_reward"))
    actions = assigned_edges.groupBy("block", *_ACTION_KEY).agg(
        expected_reward.alias("amount")
    )
    actions = actions.withColumns({"kind": F.lit("action"), "holder": F.col("block")})
    nonterminal_edges = assigned_edges.filter(F.isnotnull("next_block")).select(
        *(
            "block",
            *_ACTION_KEY,
            "next_block",
            "next_state",
            (discount * F.col("probability")).alias("amount"),
        ),
        F.expr(
            "CASE WHEN block = next_block THEN 'inside' WHEN is_hub THEN 'pushed' ELSE 'pulled' END AS kind"
        ),
        F.expr("IF(is_hub, next_block, block) AS holder"),
    )
    requests = nonterminal_edges.filter("kind = 'pulled'").selectExpr(
        "block", "next_state", "'wanted' kind", "next_block holder"
    )

    def serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": [key[0].as_py()],
                "content": [pickle.dumps(tuple(_Block.of(rows)))],
            }
        )

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [actions, nonterminal_edges, requests.distinct()],
    )
    return combined_df.groupBy("holder").applyInArrow(
        serialize_block, "block bigint, content binary"
    )


class _Block(NamedTuple):
    """A block's sorted ``states`` and ``actions``, with each action's state (``owners``) and mean reward (``gains``).

    Edges are stored as three arrays: action index, next-state index and discounted probability. For ``pulled`` edges,
    the next-state index refers to the received values, which are ordered by block and state ID and so need no IDs.
    ``wanted`` maps each other block to the values it needs, and ``pushed`` to the partial sums its hubs' actions need.
    """

    states: np.ndarray
    owners: np.ndarray
    actions: np.ndarray
    gains: np.ndarray
    inside: tuple[np.ndarray, np.ndarray, np.ndarray]
    pulled: tuple[np.ndarray, np.ndarray, np.ndarray]
    wanted: dict[int, np.ndarray]
    pushed: dict[int, list[tuple[int, int, np.ndarray, np.ndarray]]]

    @staticmethod
    def of(rows: pa.Table) -> _Block:
        def get_sorted_columns(kind: str, *names: str) -> list[np.ndarray]:
            subset = (
                rows.filter(pc.field("kind") == kind)
                .select(names)
                .sort_by([(name, "ascending") for name in names])
            )
            return [column.to_numpy() for column in subset.columns]

        sources, actions, rewards = get_sorted_columns("action", *_ACTION_KEY, "amount")
        states, state_indices = np.unique(sources, return_inverse=True)

        def find_action_indices(
            sources: np.ndarray, action_nos: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(
                (state_indices << 32) + actions,
                (np.searchsorted(states, sources) << 32) + action_nos,
            )

        *action_key, targets, weights = get_sorted_columns(
            "inside", *_ACTION_KEY, "next_state", "amount"
        )
        local_edges = (
            find_action_indices(*action_key),
            np.searchsorted(states, targets),
            weights,
        )
        _, targets, *action_key, weights = get_sorted_columns(
            "pulled", "next_block", "next_state", *_ACTION_KEY, "amount"
        )
        pulled_edges = (
            find_action_indices(*action_key),
            np.cumsum(_is_group_start(targets)) - 1,
            weights,
        )
        block_ids, targets = get_sorted_columns("wanted", "block", "next_state")
        requests = {
            block_id: np.searchsorted(states, targets[group])
            for (block_id,), group in _group_slices(block_ids)
        }
        *keys, targets, weights = get_sorted_columns(
            "pushed", "block", *_ACTION_KEY, "next_state", "amount"
        )
        pushed_edges = {}
        for (block_id, hub, action_no), group in _group_slices(*keys):
            pushed_edges.setdefault(block_id, []).append(
                (
                    hub,
                    action_no,
                    np.searchsorted(states, targets[group]),
                    weights[group],
                )
            )
        return _Block(
            states,
            state_indices,
            actions,
            rewards,
            local_edges,
            pulled_edges,
            requests,
            pushed_edges,
        )

    def send(self, values: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Yield a (block ID, message) pair for each block that depends on this one."""
        for block_id in sorted({*self.wanted, *self.pushed}):
            sums = [
                (*action_key, weights @ values[targets])
                for *action_key, targets, weights in self.pushed.get(block_id, ())
            ]
            yield block_id, (values[self.wanted.get(block_id, slice(0))], sums)

    def receive(self, messages: list[tuple]) -> np.ndarray:
        """Return the contribution of other blocks to each action's value, given their messages sorted by sender."""
        inflow = self._sums(
            self.pulled, np.concatenate([[], *(values for values, _ in messages)])
        )
        for _, sums in messages:
            for hub, action_no, partial_sum in sums:
                start, end = np.searchsorted(
                    self.owners, np.searchsorted(self.states, hub) + np.arange(2)
                )
                inflow[
                    start + np.searchsorted(self.actions[start:end], action_no)
                ] += partial_sum
        return inflow

    def settle(
        self, values: np.ndarray, inflow: np.ndarray, enough: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply Bellman updates until no value changes by more than ``enough``; return the values and best actions."""
        offsets = np.flatnonzero(_is_group_start(self.owners))
        constant_terms = self.gains + inflow
        change = np.inf
        while change > enough:
            q_values = constant_terms + self._sums(self.inside, values)
            previous = values
            values = np.maximum.reduceat(q_values, offsets)
            change = _max_abs_change(previous, values)
        return values, self.actions[np.lexsort((-q_values, self.owners))[offsets]]

    def _sums(
        self, edges: tuple[np.ndarray, np.ndarray, np.ndarray], values: np.ndarray
    ) -> np.ndarray:
        actions, targets, weights = edges
        return np.bincount(actions, weights * values[targets], len(self.gains)).astype(
            np.float64, copy=False
        )


def _is_group_start(*keys: np.ndarray) -> np.ndarray:
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))[
        : len(keys[0])
    ]


def _group_slices(*keys: np.ndarray) -> Iterator[tuple[list[int], slice]]:
    starts = np.flatnonzero(_is_group_start(*keys)).tolist()
    return (
        ([int(key[start]) for key in keys], slice(start, end))
        for start, end in zip(starts, [*starts[1:], None])
    )


def _max_abs_change(before: np.ndarray, after: np.ndarray) -> float:
    return max(
        float(np.abs(after - before).max() - ROUNDING_TOLERANCE * np.abs(after).max()),
        0.0,
    )


def _run_value_iteration(
    blocks: DataFrame, count: int, discount: float, enough: float
) -> tuple[DataFrame, int, float]:
    """Iterate until no value changes by more than ``enough``; return the final messages, round count and change."""
    messages = create_local_df(blocks.sparkSession, [], _MESSAGE_SCHEMA)
    gram = np.zeros((0, 0))
    min_change = math.inf
    best_round = 0
    best_messages = None
    for round_no in range(1, MAX_ROUNDS + 1):
        weights = _anderson_weights(gram if round_no > PLAIN_ROUNDS else gram[:1, :1])
        gram = np.pad(gram[: MIXING_ROUNDS - 1, : MIXING_ROUNDS - 1], (1, 0))
        agg_exprs = [
            F.max("change"),
            *(F.sum(F.col("products")[lag]) for lag in range(len(gram))),
        ]
        messages = materialize(
            _round(
                blocks,
                messages.repartition(count, "block"),
                weights,
                enough * (1 - discount) / 2,
            )
        )
        # An Observation would save this scan, but leaves the session, and MLlib models that hold it, unserializable.
        change, *latest_products = messages.agg(*map(F.zeroifnull, agg_exprs)).first()
        if change <= enough:
            return messages, round_no, change
        gram[0] = gram[:, 0] = latest_products
        if change < min_change:
            min_change = change
            best_round = round_no
            best_messages = messages
        elif round_no >= best_round + MIXING_ROUNDS:
            # Mixing has stalled. Restart from the best values so far, which a plain round is guaranteed to improve.
            messages, gram = best_messages, np.zeros((0, 0))
    raise RuntimeError(
        f"state values still change by {change} after {MAX_ROUNDS} rounds"
    )


def _anderson_weights(products: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the mixed residual's norm, given recent residuals' Gram matrix."""
    if len(products) < 2:
        return np.ones(1)
    norms = np.sqrt(products.diagonal())
    cosines = products / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-10 * np.eye(len(norms)), 1 / norms) / norms
    return weights / weights.sum()


def _round(
    blocks: DataFrame, mail: DataFrame, mix: np.ndarray, enough: float
) -> DataFrame:
    """Run one round: deliver the messages in ``mail``, solve each block locally and return the new messages.

    Each block starts from its recent results weighted by ``mix``, newest first. The inflow from other blocks is linear
    in the values, so each block applies the same weights to the inflows it received and mixed values need not be sent.
    """

    def update_block(block_table: pa.Table, message_table: pa.Table) -> pa.Table:
        block_id = block_table["block"][0].as_py()
        block = _Block(*pickle.loads(block_table["content"][0].as_py()))
        initial_history = None, np.zeros((1, len(block.states))), [], []
        history, *messages = [
            *map(pickle.loads, message_table.sort_by("sender")["content"].to_pylist())
        ] or [initial_history]
        _, results, residuals, inflows = history
        inflows = np.vstack(
            [
                block.receive(messages) if messages else np.zeros(len(block.gains)),
                *inflows,
            ]
        )
        start_values = mix @ results[: len(mix)]
        values, best_actions = block.settle(
            start_values, mix @ inflows[: len(mix)], enough
        )
        results = np.vstack([values, *results])
        residuals = np.vstack([values - start_values, *residuals])
        summary = block.states, np.bincount(block.owners).astype(np.int32), best_actions
        history = (
            summary,
            results[:MIXING_ROUNDS],
            residuals[: MIXING_ROUNDS - 1],
            inflows[: MIXING_ROUNDS - 1],
        )
        metrics = {
            "change": _max_abs_change(start_values, values),
            "products": (residuals @ residuals[0]).tolist(),
        }
        outgoing = [
            {"block": dst, "sender": block_id, "content": pickle.dumps(message)}
            for dst, message in block.send(values)
        ]
        history_row = {
            "block": block_id,
            "sender": _SELF_SENDER,
            "content": pickle.dumps(history),
            **metrics,
        }
        return pa.Table.from_pylist([history_row, *outgoing])

    grouped_messages = mail.select("block", "sender", "content").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(grouped_messages)
        .applyInArrow(update_block, _MESSAGE_SCHEMA)
    )


def _decode_value_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (states, action_counts, best_actions), results, *_ in map(
            pickle.loads, batch["content"].to_pylist()
        ):
            columns = [states, results[0], action_counts, best_actions]
            yield pa.record_batch(
                columns,
                names=["state_id", "state_value", "actions_tried", "best_action"],
            )
