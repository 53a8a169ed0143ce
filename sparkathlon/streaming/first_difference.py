"""First differences between each vehicle's consecutive position messages, regardless of arrival order.

Keyed state holds each vehicle's latest ping, so in-order pings need no lookup in the result table. Each stored row
holds a ping and its predecessor, partitioned by the period enclosing both. A late ping's two neighbours can therefore
be found in a single row, without scanning the partitions of later days.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.times import seconds_between
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import with_previous_row
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize
from sparkathlon.streaming.feeds import (
    FILES_PER_BATCH,
    deduplicate_pings,
    run_foreach_batch,
    read_parquet_stream,
    run_on_replay,
)
from sparkathlon.streaming.keyed import from_micros, to_micros, with_keyed_state
from sparkathlon.streaming.periods import enclosing_period
from sparkathlon.streaming.upserts import UpsertTable

PING_COLUMNS = ("ping_id", "vehicle_id", "recorded_at", "speed_kmh")
PING_SCHEMA = (
    "ping_id bigint, vehicle_id bigint, recorded_at timestamp_ntz, speed_kmh double"
)
CHANGES_SCHEMA = (
    f"{PING_SCHEMA}, previous struct<recorded_at: timestamp_ntz, ping_id: bigint, speed_kmh: double>, "
    "speed_change double, gap_seconds bigint"
)

_ORDER_COLUMNS = ("recorded_at", "ping_id")
_READING_COLUMNS = (*_ORDER_COLUMNS, "speed_kmh")


def _find_candidate_neighbours(
    intervals_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return stored pings that may be adjacent to a new ping: interval endpoints and each vehicle's latest ping."""
    starts_df = intervals_df.filter(F.isnotnull("previous")).select(
        "vehicle_id", "previous.*"
    )
    return (
        intervals_df.select(*PING_COLUMNS)
        .unionByName(starts_df)
        .unionByName(latest_df)
        .distinct()
    )


def _compute_differences(new_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Compute differences for new pings and for stored pings whose predecessor is now a new ping."""
    pings = new_df.withColumn("is_new", F.lit(True)).unionByName(
        neighbours_df.withColumn("is_new", F.lit(False))
    )
    lagged_df = with_previous_row(
        materialize(pings),
        "previous",
        [*_READING_COLUMNS, "is_new"],
        _ORDER_COLUMNS,
        ["vehicle_id"],
    )
    return lagged_df.filter(F.col("is_new") | F.col("previous.is_new")).select(
        *PING_COLUMNS,
        F.col("previous").dropFields("is_new").alias("previous"),
        (F.col("speed_kmh") - F.col("previous.speed_kmh")).alias("speed_change"),
        seconds_between("previous.recorded_at", "recorded_at").alias("gap_seconds"),
    )


def _get_latest_pings(pings: np.ndarray) -> np.ndarray:
    pings = pings[
        np.lexsort((pings["ping_id"], pings["recorded_at"], pings["vehicle_id"]))
    ]
    return pings[np.append(pings["vehicle_id"][1:] != pings["vehicle_id"][:-1], True)]


def _get_last_pings_before_batch(pings: DataFrame) -> DataFrame:
    """Return the latest ping from earlier batches for each vehicle in the current batch."""
    micros_df = pings.withColumn("recorded_at", to_micros("recorded_at"))
    schema = PING_SCHEMA.replace("timestamp_ntz", "bigint")
    latest_df = with_keyed_state(
        micros_df,
        "vehicle_id",
        _get_latest_pings,
        lambda before, after: list(before),
        schema,
    )
    return latest_df.withColumn("recorded_at", from_micros("recorded_at"))


def absorb_pings(changes: UpsertTable, rows: DataFrame, batch: int) -> None:
    """Upsert differences for pings flagged ``is_new``. The other rows are each vehicle's latest prior ping."""
    new_df, latest_df = (
        rows.filter(F.col("is_new") == is_new).select(*PING_COLUMNS)
        for is_new in (True, False)
    )
    matched_df = lookup_join(
        new_df,
        latest_df.select("vehicle_id", F.struct(*_ORDER_COLUMNS).alias("last")),
        "vehicle_id",
        "inner",
    )
    late_df = matched_df.filter(F.struct(*_ORDER_COLUMNS) < F.col("last"))
    intervals_df = changes.history_around(
        late_df, "vehicle_id", "recorded_at", before=batch
    )
    changes.upsert(
        batch,
        _compute_differences(
            new_df, _find_candidate_neighbours(intervals_df, latest_df)
        ),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Stream the position files and upsert the differences into the ``changes`` table."""
    period = enclosing_period("previous.recorded_at", "recorded_at")
    changes = UpsertTable(
        spark, f"{output_dir}/changes", CHANGES_SCHEMA, ["ping_id"], period=period
    )
    pings = read_parquet_stream(
        spark, input_dir, "vehicle_positions", files_per_batch
    ).select(*PING_COLUMNS)
    pings = pings.filter(F.isnotnull("recorded_at") & is_finite("speed_kmh"))
    flagged_df = deduplicate_pings(pings).withColumn("is_new", F.lit(True))
    flagged_df = flagged_df.unionByName(
        _get_last_pings_before_batch(pings).withColumn("is_new", F.lit(False))
    )
    run_foreach_batch(flagged_df, output_dir, partial(absorb_pings, changes))
    previous_id = F.col("previous.ping_id").alias("previous_ping_id")
    return JobResult(
        changes.current().select(
            "ping_id", "vehicle_id", previous_id, "speed_change", "gap_seconds"
        )
    )


def stream_first_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each ping's final predecessor, with the speed change and elapsed seconds between them."""
    return run_on_replay(spark, tables_dir, "vehicle_positions", "received_at", run)
