"""Aggregate an agent's transition log into a state transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.values import aggregate_transitions
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import load_table


def transition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the transition edges with their probabilities and rewards, and each state's offset in the sorted log."""
    edges = aggregate_transitions(load_table(spark, tables_dir, "state_transitions"))
    state_counts = materialize(
        edges.groupBy("current_state").agg(F.sum("observations").alias("state_rows"))
    )
    cumulative_counts = materialize(
        with_running_totals(
            state_counts, ["current_state"], so_far={"through": "state_rows"}
        )
    )
    return lookup_join(edges, cumulative_counts, "current_state").select(
        "current_state",
        "action_no",
        "next_state",
        "observations",
        "probability",
        "mean_reward",
        "max_reward",
        "state_rows",
        (F.col("through") - F.col("state_rows")).alias("state_offset"),
    )
