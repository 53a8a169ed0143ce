"""Per-vehicle sessionization, where late messages can extend or merge existing sessions.

Spark's session windows require a watermark and drop data that arrives behind it. Instead, keyed state holds the bounds
of all of a vehicle's sessions (at most twelve per day, regardless of volume), so no batch reads the result table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.plans.job import JobResult
from sparkathlon.streaming.feeds import (
    FILES_PER_BATCH,
    deduplicate_pings,
    run_foreach_batch,
    read_parquet_stream,
    run_on_replay,
)
from sparkathlon.streaming.keyed import from_micros, to_micros, with_keyed_state
from sparkathlon.streaming.upserts import UpsertTable

SESSION_GAP_MICROS = 2 * 3600 * 10**6
SESSIONS_SCHEMA = "vehicle_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, pings bigint"

_SESSION_BOUND_COLUMNS = ("session_start", "session_end")
_CHANGES_SCHEMA = "vehicle_id bigint, session_start bigint, session_end bigint, pings bigint, is_current boolean"


def merge_sessions(sessions: np.ndarray) -> np.ndarray:
    """Merge each vehicle's sessions that overlap or are at most ``SESSION_GAP_MICROS`` apart."""
    sessions = sessions[np.lexsort((sessions["session_start"], sessions["vehicle_id"]))]
    vehicle_ids = sessions["vehicle_id"]
    # With ends sorted independently of starts, the n-th end precedes the next start only if no session is still open.
    ends = sessions["session_end"][np.lexsort((sessions["session_end"], vehicle_ids))]
    is_gap = (vehicle_ids[1:] != vehicle_ids[:-1]) | (
        sessions["session_start"][1:] - ends[:-1] > SESSION_GAP_MICROS
    )
    start_indices = np.flatnonzero(np.append(True, is_gap))
    merged = sessions[start_indices]
    merged["session_end"], merged["pings"] = ends[
        np.append(is_gap, True)
    ], np.add.reduceat(sessions["pings"], start_indices)
    return merged


def _diff_sessions(before: Sequence[tuple], after: Sequence[tuple]) -> list[tuple]:
    current = set(after)
    return [
        (*session, session in current)
        for session in current.symmetric_difference(before)
    ]


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Stream the position files and apply session changes to the ``sessions`` table."""
    table = UpsertTable(
        spark,
        f"{output_dir}/sessions",
        SESSIONS_SCHEMA,
        ["vehicle_id", "session_start"],
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        sessions_df = changes_df.withColumns(
            {bound: from_micros(bound) for bound in _SESSION_BOUND_COLUMNS}
        )
        deletes_df = sessions_df.filter("NOT is_current").drop("is_current")
        table.upsert(
            batch_id, sessions_df.filter("is_current").drop("is_current"), deletes_df
        )

    pings_df = read_parquet_stream(
        spark, input_dir, "vehicle_positions", files_per_batch
    ).filter(F.isnotnull("recorded_at"))
    pings_df = deduplicate_pings(
        pings_df.select("ping_id", "vehicle_id", "recorded_at")
    )
    ping_sessions_df = pings_df.select(
        "vehicle_id",
        *map(to_micros("recorded_at").alias, _SESSION_BOUND_COLUMNS),
        F.expr("1L AS pings"),
    )
    run_foreach_batch(
        with_keyed_state(
            ping_sessions_df,
            "vehicle_id",
            merge_sessions,
            _diff_sessions,
            _CHANGES_SCHEMA,
        ),
        output_dir,
        upsert_batch,
    )
    return JobResult(table.current())


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vehicle's final sessions, split on inactivity gaps longer than two hours."""
    return run_on_replay(spark, tables_dir, "vehicle_positions", "received_at", run)
