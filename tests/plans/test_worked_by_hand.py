"""Query tests on small synthetic inputs, with results computed by hand rather than by a reference implementation."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from sparkathlon.plans.audits.cohort_answer_sheet import cohort_answer_sheet_job
from sparkathlon.plans.audits.leaked_label import leaked_label_job
from sparkathlon.plans.evaluation.estimates import score_metrics
from sparkathlon.plans.text.analysis import tfidf_weights
from sparkathlon.plans.text.token_block import build_token_blocks
from sparkathlon.runtime import create_local_df
from sparkathlon.streaming.sessions import stream_sessions
from tests.support import assert_same_rows, write_table


def test_token_blocks_follow_id_order_and_drop_remainder_unless_only_block(spark):
    documents = [
        (2, "s", "a c"),
        (1, "s", "b a\nb"),
        (3, "s", None),
        (4, None, "c"),
        (5, "t", ""),
    ]
    blocks_df = build_token_blocks(
        create_local_df(spark, documents, "doc_id long, source string, text string"), 2
    )
    assert_same_rows(blocks_df, [("s", 0, [2, 1]), ("s", 1, [2, 1]), ("", 0, [3])])


def contacts(directory, columns: str, rows: list[tuple]) -> str:
    records = (
        {"contact_id": contact_id, **dict(zip(columns.split(), row))}
        for contact_id, row in enumerate(rows, 1)
    )
    return write_table(directory, "bank_contacts", records)


def test_cohort_answer_sheet_boundary_values(spark, tmp_path):
    train = [
        (75, True, 10, 0.0),
        (75, None, 30, 4.0),
        (74, False, None, 8.0),
        (None, True, 20, math.nan),
    ]
    rows = [
        *(("train", *row) for row in train),
        ("test", 75, None, 5, 4.0),
        ("test",),
        ("valid", 80),
    ]
    answers_df = cohort_answer_sheet_job(
        spark, contacts(tmp_path, "split age housing duration_s balance", rows)
    )
    # The training balances 0, 4 and 8 have quartiles 2, 4 and 6.
    expected = {
        "GLOBAL": (1, [4, 2, 20]),
        "5": (4, [2, 50, 15, 2, 0, 2]),
        "6": (4, [0, 0, None, 0, None, None]),
    }
    actual = {
        (row.datapoint_id, row.subtask_id): row.answer for row in answers_df.collect()
    }
    assert actual == {
        (key, subtask): value
        for key, (start, values) in expected.items()
        for subtask, value in enumerate(values, start)
    }


def test_leaked_labels_use_null_safe_match_and_keep_null_first_label(spark, tmp_path):
    validation = [
        ("a", None, math.nan, None),
        ("a", None, math.nan, 1),
        ("a-", "b", 1.0, 1),
    ]
    test = [("a", None, math.nan), ("A", None, math.nan), ("a", "-b", 1.0)]
    rows = [
        *(("valid", *row) for row in validation),
        *(("test", *row) for row in test),
        ("train", "a", "-b", 1.0, 0),
    ]
    leaks_df = leaked_label_job(
        spark, contacts(tmp_path, "split job education balance deposit", rows)
    )
    assert_same_rows(
        leaks_df, [(4, 2, 1, None), (5, 0, None, None), (6, 0, None, None)]
    )


def test_score_metrics_handle_ties_zero_probability_and_single_class(spark, tmp_path):
    train = [(1, 0.8), (1, 0.5), (0, 0.5), (0, 0.2), (0, 0.9), (1, 1.5), (None, 0.5)]
    rows = [*(("train", *row) for row in train), ("valid", 1, 0.0)]
    log_loss = -math.log(0.8 * 0.5 * 0.5 * 0.8 * 0.1) / 5
    expected = [
        ("train", 5, 3.5 / 6, log_loss, 0.51, 0.4, 1 / 6),
        ("valid", 1, None, -math.log(1e-7), 0.01, 0.0, 0.0),
    ]
    assert_same_rows(
        score_metrics(spark, contacts(tmp_path, "split deposit lead_score", rows)),
        expected,
    )


def test_tfidf_counts_empty_documents_and_builds_bigrams_after_dropping_short_tokens(
    spark, tmp_path
):
    documents = (
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(["Aa, x aa", "aa", None])
    )
    unigram_weight = 2 * (math.log(4 / 3) + 1)
    bigram_weight = math.log(4 / 2) + 1
    norm = math.hypot(unigram_weight, bigram_weight)
    expected = [
        (0, "aa", 2, unigram_weight / norm),
        (0, "aa aa", 1, bigram_weight / norm),
        (1, "aa", 1, 1.0),
    ]
    assert_same_rows(
        tfidf_weights(spark, write_table(tmp_path, "documents", documents)), expected
    )


def test_late_ping_merges_sessions_at_exact_two_hour_gap(spark, tmp_path):
    times = [
        datetime(2025, 1, 1, 21) + timedelta(seconds=seconds)
        for seconds in (0, 14_400, 21_601, 7_200)
    ]
    pings = [
        {
            "ping_id": ping_id,
            "vehicle_id": 7,
            "recorded_at": event_time,
            "received_at": datetime(2025, 1, 3 + ping_id),
        }
        for ping_id, event_time in enumerate([*times, None])
    ]
    sessions_df = stream_sessions(
        spark, write_table(tmp_path, "vehicle_positions", [*pings, pings[0]])
    )
    assert_same_rows(
        sessions_df, [(7, times[0], times[1], 3), (7, times[2], times[2], 1)]
    )
