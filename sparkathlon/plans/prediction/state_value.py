"""Estimate the optimal value of each state in an environment from a noisy transition log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.values import compute_optimal_values
from sparkathlon.operators.joins import lookup_join
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.delimited import read_csv
from sparkathlon.sources.tables import SCHEMAS


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    discount: float = 0.99,
    tolerance: float = 1e-3,
) -> JobResult:
    """Read ``log`` and ``asked_states`` from CSV and write ``answers`` for those states and ``report.json``."""
    transitions = read_csv(
        spark, f"{input_dir}/log", SCHEMAS["state_transitions"], line_breaks=False
    )
    requested_states = read_csv(
        spark, f"{input_dir}/asked_states", "state_id bigint", line_breaks=False
    )
    solution = compute_optimal_values(transitions, discount, tolerance)
    state_values = materialize(solution.rows)
    requested_values = lookup_join(
        requested_states, state_values.select("state_id", "state_value"), "state_id"
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(
            requested_values, "state_id", {1: F.zeroifnull("state_value")}
        ),
    )
    return JobResult(
        state_values, {"rounds": solution.rounds, "last_change": solution.last_change}
    ).reported(output_dir)
