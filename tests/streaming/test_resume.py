"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and crashes."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from sparkathlon.plans.audits.plane_denoise import CARBON_MONOXIDE_MODEL
from sparkathlon.plans.job import read_reference_sql
from sparkathlon.runtime import create_local_df
from sparkathlon.streaming import (
    dedup,
    first_difference,
    hourly_counts,
    scoring,
    sessions,
)
from sparkathlon.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, write_table

START = datetime(2025, 3, 8)


def make_pings(events: list[tuple[int, float]]) -> list[dict]:
    """Build a ping with a sequential ID for each (vehicle ID, hours since START) pair."""
    return [
        {
            "ping_id": ping_id,
            "vehicle_id": vehicle_id,
            "recorded_at": START + timedelta(hours=hours),
            "speed_kmh": hours,
        }
        for ping_id, (vehicle_id, hours) in enumerate(events)
    ]


def make_ping_batches() -> list[list[dict]]:
    """Build two batches. The second has duplicates from the first, plus pings before, between and after its events."""
    rng = random.Random(0)
    events = [(rng.randint(2, 4), rng.randint(0, 400) / 2) for _ in range(120)]
    # Vehicle 1: the late pings merge two sessions, move a session's start earlier, and fill a day between two others.
    early = [(1, 1), (1, 5), (1, 60), *events[:60]]
    late = [(1, 3), (1, 59), (1, 30), *events[60:]]
    pings = make_pings(early + late)
    pings += [
        {"ping_id": -1, "vehicle_id": 1},
        {"ping_id": -2, "vehicle_id": 1, "recorded_at": START},
    ]
    return [pings[: len(early)], pings[len(early) - 10 :] + pings[-3:]]


def write_feed_batch(
    tmp_path, batch_index: int, table_name: str, rows: list[dict]
) -> str:
    write_table(tmp_path / "feed" / f"delivery{batch_index}", table_name, rows)
    return str(tmp_path / "feed" / "*")


def run_reference_sql(tmp_path, table_name: str, query) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(str(tmp_path / "feed" / "*" / "*.parquet")).create_view(
            table_name
        )
        return conn.sql(read_reference_sql(query)).fetchall()


@pytest.mark.parametrize(
    "job, query",
    [
        (hourly_counts, hourly_counts.stream_hourly_counts),
        (sessions, sessions.stream_sessions),
        (first_difference, first_difference.stream_first_difference),
    ],
    ids=["hourly counts", "sessions", "first difference"],
)
def test_late_pings_update_table_after_crash_recovery(
    spark, tmp_path, monkeypatch, job, query
):
    first_batch, second_batch = make_ping_batches()
    output_dir = str(tmp_path / "output")
    original_upsert = UpsertTable.upsert
    job.run(
        spark,
        write_feed_batch(tmp_path, 0, "vehicle_positions", first_batch),
        output_dir,
    )
    feed_path = write_feed_batch(tmp_path, 1, "vehicle_positions", second_batch)

    def crash_after_upsert(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(UpsertTable, "upsert", crash_after_upsert)
        job.run(spark, feed_path, output_dir)
    assert_same_rows(
        job.run(spark, feed_path, output_dir).rows,
        run_reference_sql(tmp_path, "vehicle_positions", query),
    )


@pytest.mark.parametrize(
    "job, query",
    [
        (sessions, sessions.stream_sessions),
        (first_difference, first_difference.stream_first_difference),
    ],
    ids=["sessions", "first difference"],
)
def test_very_late_pings_scan_only_partitions_near_event_date(
    spark, tmp_path, monkeypatch, job, query
):
    # Vehicle 1 reports daily and 2 continuously. The late ping is in a multi-year gap for 3, first for 4, last for 5.
    early = [(1, 24 * day + hour) for day in range(40) for hour in (9, 12)] + [
        (2, hour) for hour in range(0, 960, 2)
    ]
    early += [(3, -30_000), (3, 30_000), (4, 900), (4, 901), (5, -900), (5, -901)]
    # The day 39 ping arrives in order, so it is processed from keyed state.
    late = [(vehicle_id, 58.5) for vehicle_id in range(1, 6)] + [(1, 24 * 39 + 13)]
    pings = make_pings(early + late)
    output_dir = str(tmp_path / "output")
    job.run(
        spark,
        write_feed_batch(tmp_path, 0, "vehicle_positions", pings[: len(early)]),
        output_dir,
    )
    scanned_partitions = []
    original_history_around = UpsertTable.history_around

    def history_around_spy(*args, **kwargs):
        history_df = original_history_around(*args, **kwargs)
        scanned_partitions.extend(
            re.search(r"period=(all|\d+d)", file)[1] for file in history_df.inputFiles()
        )
        return history_df

    monkeypatch.setattr(UpsertTable, "history_around", history_around_spy)
    result_df = job.run(
        spark,
        write_feed_batch(tmp_path, 1, "vehicle_positions", pings[len(early) :]),
        output_dir,
    ).rows
    assert_same_rows(result_df, run_reference_sql(tmp_path, "vehicle_positions", query))
    if job is sessions:
        assert not scanned_partitions
    else:
        assert scanned_partitions.count("1d") == 1 and len(scanned_partitions) <= 4
        assert len(result_df.inputFiles()) > 40


def test_duplicates_are_dropped_across_restarts(spark, tmp_path):
    for i, pings in enumerate(make_ping_batches()):
        result_df = dedup.run(
            spark,
            write_feed_batch(tmp_path, i, "vehicle_positions", pings),
            str(tmp_path / "output"),
        ).rows
    assert_same_rows(
        result_df, run_reference_sql(tmp_path, "vehicle_positions", dedup.stream_dedup)
    )


def test_scores_are_appended_exactly_once_across_restarts(spark, tmp_path):
    CARBON_MONOXIDE_MODEL.save(spark, model_path := str(tmp_path / "model.json"))
    for i in range(2):
        feed_path = write_feed_batch(
            tmp_path, i, "sensor_readings", [{"reading_id": i, "flame_ir": 400.0 + i}]
        )
        result_df = scoring.run(
            spark, feed_path, str(tmp_path / "output"), model_path
        ).rows
    assert_same_rows(
        result_df, run_reference_sql(tmp_path, "sensor_readings", scoring.stream_score)
    )


def test_upsert_table_handles_compaction_and_partial_writes(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], merge_every=2
    )

    def make_df(*rows):
        return create_local_df(spark, rows, table.schema)

    table.upsert(0, make_df((1, "a"), (2, "b"), (3, "c")))
    table.upsert(1, make_df((1, None)), withdrawn=make_df((1, "a"), (2, "b")))
    (uncommitted_dir := tmp_path / "0000000002-0000000001" / "run-000000").mkdir(
        parents=True
    )
    (uncommitted_dir / "part-0.parquet").write_text(
        "made-up remains of a crashed write"
    )
    table.upsert(2, make_df((4, "d")))
    assert_same_rows(table.current(), [(1, None), (3, "c"), (4, "d")])
    assert not any("/0000000000-" in file for file in table.history().inputFiles())
    assert table.current(table.history(before=1)).count() == 3
    table.upsert(3, make_df(), withdrawn=make_df((3, "c")))
    assert_same_rows(table.current(), [(1, None), (4, "d")])
    assert all(
        "/0000000003-0000000004/" in file for file in table.history().inputFiles()
    )
