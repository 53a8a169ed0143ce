"""Tests that streaming deduplication stays exact after state eviction."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from sparkathlon.streaming import dedup
from sparkathlon.streaming.upserts import UpsertTable
from tests.support import write_table

SHORT_DEDUP_WINDOW_SECONDS = 0.001


def ingest_batch(
    spark, tmp_path, batch_index: int, ids: list[int | None]
) -> list[int | None]:
    """Ingest a file of pings dated one year before the previous batch and return all IDs appended so far."""
    timestamp = datetime(2025 - batch_index, 1, 1)
    pings = [
        {
            "ping_id": ping_id,
            "vehicle_id": 1,
            "recorded_at": timestamp,
            "received_at": timestamp,
        }
        for ping_id in ids
    ]
    write_table(
        tmp_path / "feed" / f"delivery{batch_index}", "vehicle_positions", pings
    )
    result_df = dedup.run(
        spark,
        str(tmp_path / "feed" / "*"),
        str(tmp_path / "output"),
        memory_seconds=SHORT_DEDUP_WINDOW_SECONDS,
    ).rows
    return [row.ping_id for row in result_df.orderBy("ping_id").collect()]


def test_state_stays_bounded_without_dropping_late_rows(spark, tmp_path, monkeypatch):
    # Trigger several index compactions during the test.
    monkeypatch.setattr(dedup, "UpsertTable", partial(UpsertTable, merge_every=3))
    state_sizes = []
    for i in range(6):
        # Fifty new even IDs, a duplicate from the first batch, and a late odd ID within the first batch's range.
        ids = ingest_batch(
            spark, tmp_path, i, [*range(100 * i, 100 * i + 100, 2), 0, 2 * i + 1]
        )
        state_sizes.append(
            spark.read.format("statestore")
            .load(str(tmp_path / "output" / "progress"))
            .count()
        )
    assert ids == sorted([*range(0, 600, 2), *range(1, 12, 2)])
    assert 0 < max(state_sizes) <= 52


def test_index_lookup_prunes_partitions_by_key_range(spark, tmp_path, monkeypatch):
    ids = [
        -(2**63),
        *(key_range << dedup.KEY_RANGE_BITS for key_range in range(1, 9)),
        2**63 - 1,
    ]
    ingest_batch(spark, tmp_path, 0, [None, None, *ids])
    scanned_partitions = set()
    original_history = UpsertTable.history

    def history_spy(*args, **kwargs):
        history_df = original_history(*args, **kwargs)
        scanned_partitions.update(
            file.split("/")[-2] for file in history_df.inputFiles()
        )
        return history_df

    monkeypatch.setattr(UpsertTable, "history", history_spy)
    ingest_batch(spark, tmp_path, 1, [ids[3] + 1])
    assert scanned_partitions == {"period=3"}
    assert ingest_batch(spark, tmp_path, 2, [None, *ids]) == [
        None,
        *sorted([*ids, ids[3] + 1]),
    ]


@pytest.mark.parametrize("is_indexed", [False, True])
def test_output_is_exactly_once_on_crash_before_or_after_index_upsert(
    spark, tmp_path, monkeypatch, is_indexed
):
    ingest_batch(spark, tmp_path, 0, [1, 2])
    original_upsert = UpsertTable.upsert

    def failing_upsert(*args):
        if is_indexed:
            original_upsert(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        ingest_batch(spark, tmp_path, 1, [2, 3])
    assert ingest_batch(spark, tmp_path, 2, [4]) == [1, 2, 3, 4]
    assert ingest_batch(spark, tmp_path, 3, [1, 3, 5]) == [1, 2, 3, 4, 5]
