"""Tests for nulls, ties and boundary values in the vector queries, using synthetic rows and hand-computed results."""

from __future__ import annotations

import math

import pytest

from sparkathlon.plans.vectors.embeddings import option_score_pick
from sparkathlon.runtime import create_local_df
from tests.support import assert_same_rows, with_row_ids, write_table

SEARCH_COLUMNS = "query_id query_language embedding correct_post_id"


def vector(*values: float, size: int = 32) -> list[float]:
    return [*map(float, values), *[0.0] * (size - len(values))]


@pytest.fixture
def posts(tmp_path) -> None:
    """Write four post embeddings: 0 and 2 are parallel, 1 is orthogonal to them, and 3 is invalid (all zeros)."""
    embeddings = enumerate([vector(1), vector(0, 1), vector(2), vector()])
    write_table(
        tmp_path,
        "posts",
        (
            {"post_id": post_id, "embedding": embedding}
            for post_id, embedding in embeddings
        ),
    )


def test_pooling_masks_null_titles_but_not_empty_titles(answer):
    rows = [
        (1, "a", vector(1, 2)),
        (1, "", vector(3)),
        (1, None, vector(8, 1)),
        (1, "z", vector()),
    ]
    rows = with_row_ids([*rows, (2, None, vector(5)), (None, "n", vector(1))])
    expected = [
        (1, 3, vector(4, 1), vector(2, 1), vector(3), vector(4, 1) + vector(8, 1)),
        (2, 1, vector(5), vector(), None, vector(5) + vector()),
    ]
    assert_same_rows(
        answer(
            "author_vector_pooling", "posts", "post_id author_id title embedding", rows
        ),
        expected,
    )


def test_option_scores_handle_large_logits_and_break_ties_by_position(spark, tmp_path):
    logits = [
        vector(size=16),
        vector(1000, size=15) + [1.0, math.nan],
        vector(0, 0, 0, 0, 0, 1000, 1000),
        [1.0] * 15,
    ]
    df = create_local_df(
        spark, enumerate(logits), "vec_id bigint, embedding array<float>"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [
        ([1.0] * 4, 0, [1 / 8] * 8, 0),
        ([1.5, 1.0, 1.0, 1.0], 0, vector(1, size=8), -32767),
        ([1.0, 1.5, 1.5, 1.0], 1, vector(0, 0, 0, 0, 0, 0.5, 0.5, size=8), 1536),
    ]
    assert_same_rows(option_score_pick(spark, str(tmp_path)), with_row_ids(expected))


def test_anomaly_memory_bank_is_nonempty_and_max_level_is_254(answer):
    splits = {
        "train": [vector(1), vector()],
        "valid": [vector(1)],
        "test": [vector(4, 4), vector(7, 8), None],
    }
    rows = with_row_ids(
        (split, embedding) for split in splits for embedding in splits[split]
    )
    actual = answer("vector_anomaly_job", "posts", "post_id split embedding", rows)
    assert_same_rows(actual, [(2, 0.0, 0), (3, 5.0, 127), (4, 10.0, 254)])


def test_vector_serialization_avoids_scientific_notation_and_negative_zero(answer):
    rows = enumerate([vector(-1e-7, 0.5, 1e7, -0.25), [1.0] * 31, vector(math.nan)])
    serialized = "0.000000;0.500000;10000000.000000;-0.250000" + ";0.000000" * 28
    expected = (
        0,
        serialized,
        vector(0, 1e7, size=16),
        vector(0.5, -0.25, size=16),
        0.0,
        0.5,
        1e7,
        -0.25,
    )
    assert_same_rows(
        answer("vector_text_round_trip", "search_queries", "query_id embedding", rows),
        [expected],
    )


def test_zero_shot_breaks_ties_by_label_and_excludes_zero_centroids(answer):
    train = [
        ("b", (1,)),
        ("B", (0, 2)),
        ("c", (1, 1)),
        ("c", (-1, -1)),
        ("unsorted", (1, 1)),
    ]
    rows = [("train", topic, vector(*values)) for topic, values in train]
    rows = with_row_ids(
        [*rows, ("valid", "c", vector(1, 1)), ("test", None, vector(4, 3))]
    )
    expected = [
        (5, 1, "B", math.sqrt(0.5)),
        (5, 2, "b", math.sqrt(0.5)),
        (6, 1, "b", 0.8),
        (6, 2, "B", 0.6),
    ]
    assert_same_rows(
        answer("zero_shot_label_job", "posts", "post_id split topic embedding", rows),
        expected,
    )


def test_denoising_moves_along_gradient_in_original_units(answer):
    # The gradient is (0.05, 0.0225, 0.1125, 0.01875); a step of 100 times the gradient raises the score by 1.60140625.
    readings = [(33.0, 24.60140625), (53.0, 24.0), (math.nan, 24.0), (33.0, None)]
    rows = with_row_ids(("train", 415.0, 90.0, 190.0, *reading) for reading in readings)
    columns = "reading_id split gas_raw smoke_ppm flame_ir temp_c co_ppm"
    expected = [
        (0, 23.0, [38.0, 417.25, 101.25, 191.875]),
        (1, 24.0, [53.0, 415.0, 90.0, 190.0]),
    ]
    assert_same_rows(
        answer("plane_denoise_job", "sensor_readings", columns, rows), expected
    )
