"""Test jobs that read custom file layouts, using small synthetic input files."""

from __future__ import annotations

import pandas as pd
import pytest

from sparkathlon.plans.audits import completeness_audit, top_finish_rate
from sparkathlon.plans.clustering import radial_population
from sparkathlon.plans.prediction import state_value, time_density
from sparkathlon.plans.vectors import candidate_ranking, latent_file, reference_grouping
from sparkathlon.sources.tables import csv_schema
from tests.support import (
    assert_same_rows,
    write_text_file,
    write_table,
    read_output_csv,
    read_output_lines,
)


def to_csv_text(table_name: str, rows: list[dict], separator: str = ",") -> str:
    return pd.DataFrame(
        rows, columns=csv_schema(table_name).names, dtype=object
    ).to_csv(index=False, sep=separator)


def read_answer_lines(output_dir) -> list[str]:
    return [" ".join(row.values()) for row in read_output_csv(output_dir / "answers")]


@pytest.fixture
def posts_dir(spark, tmp_path) -> str:
    """Write post embeddings where 1 and 2 are equal, 3 is orthogonal to them, 4 is closer to 3, and 5 is all zeros."""
    prefixes = {1: [1, 0], 2: [1, 0], 3: [0, 1], 4: [1, 2], 5: [0, 0], 10: [3, 1]}
    return write_table(
        tmp_path,
        "posts",
        ({"post_id": key, "embedding": prefixes[key] + [0] * 30} for key in prefixes),
    )


def test_completeness_audit_fills_only_template_rows(spark, tmp_path):
    listings = [
        {"listing_id": 1, "split": "train", "fuel_type": "Diesel"},
        {"listing_id": 2, "split": "test"},
    ]
    write_text_file(
        tmp_path, "register/part.csv", to_csv_text("car_listings", listings)
    )
    write_text_file(
        tmp_path,
        "template/part.csv",
        "subtaskID,datapointID,answer\n7,GLOBAL,\n5,2,0\n4,Diesel,\n2,GLOBAL,\n",
    )
    completeness_audit.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert read_answer_lines(tmp_path / "out") == [
        "2 GLOBAL 17",
        "4 Diesel 1",
        "5 2 10.53",
        "7 GLOBAL 50.0",
    ]


def test_top_finish_rate_includes_all_tied_entrants(spark, tmp_path):
    results = [(1, entrant, min(entrant, 37.0)) for entrant in range(40)] + [
        (2, 39, 1.0)
    ]
    pd.DataFrame(results, columns=["contest", "entrant", "score"]).to_parquet(
        tmp_path / "history"
    )
    write_text_file(
        tmp_path, "entries/part.csv", "contest,entrant\n3,36\n3,37\n3,39\n3,99\n"
    )
    result_df = top_finish_rate.run(spark, str(tmp_path), str(tmp_path / "out")).rows
    assert_same_rows(
        result_df,
        [("3_36", 1, 0.0), ("3_37", 1, 1.0), ("3_39", 2, 0.5), ("3_99", 0, -1.0)],
    )


def test_state_value_is_zero_for_unknown_states(spark, tmp_path):
    write_text_file(
        tmp_path,
        "log/part.csv",
        "current_state,action_no,reward,next_state\n1,0,1,2\n1,1,2,3\n2,0,8,3\n",
    )
    write_text_file(tmp_path, "asked_states/part.csv", "state_id\n1\n3\n77\n")
    report = state_value.run(
        spark, str(tmp_path), str(tmp_path / "out"), discount=0.5
    ).report
    assert (
        read_answer_lines(tmp_path / "out") == ["1 1 5.0", "1 3 0.0", "1 77 0.0"]
        and report["last_change"] == 0
    )


def test_time_density_counts_neighbours_per_split_group(spark, tmp_path):
    splits = ["train", "valid", "valid", "valid", "test", "test"]
    times = ["00:00:00", "00:00:01", "10:00:00", "late", "00:00:00", "00:00:00"]
    readings = [
        {
            "reading_id": reading_id,
            "split": split,
            "logged_at": f"2025-01-01 {time_of_day}",
            "failure": 1,
        }
        for reading_id, (split, time_of_day) in enumerate(zip(splits, times))
    ]
    log_path = write_text_file(
        tmp_path / "log",
        "part.tsv",
        to_csv_text("sensor_readings", readings, "\t") + "(6 rows)\n",
    )
    result_df = time_density.run(spark, log_path, str(tmp_path / "out")).rows
    assert dict(result_df.select("reading_id", "neighbours").collect()) == {
        1: 2,
        2: 1,
        3: None,
        4: 2,
        5: 2,
    }


def test_radial_population_can_span_multiple_files(spark, tmp_path):
    write_text_file(tmp_path / "points", "file_no=0/part.txt", "2\n10 1 0\n9 0 0\n")
    points_path = write_text_file(
        tmp_path / "points", "file_no=1/part.txt", "1\r\n9  3 4\r\n\r\n"
    )
    assert_same_rows(
        radial_population.run(spark, points_path, str(tmp_path)).rows,
        [(9, 2, 12.5, 1), (10, 1, 1.0, 0)],
    )
    assert read_output_lines(tmp_path / "classes") == ["1", "0"]


def test_latent_classes_are_ordered_by_file_and_line_number(spark, tmp_path):
    write_text_file(tmp_path / "latents", "file_no=10/part.txt", "0 1 1 0\n\n\n-4\n\n")
    latents_path = write_text_file(
        tmp_path / "latents",
        "file_no=2/part.txt",
        "3 2 1 2\n\n9\n-5\n5\n\n-3\n6\n\n2 7\n1 4\n",
    )
    latent_file.run(spark, latents_path, str(tmp_path))
    assert read_output_lines(tmp_path / "classes") == ["4", "7", "4"]


def test_candidate_ranking_covers_only_requested_queries(spark, tmp_path, posts_dir):
    candidates = "".join(
        f"candidate,{pair}\n"
        for pair in ("4,2", "4,1", "4,3", "4,3", "4,5", "4,99", "1,2")
    )
    records_path = write_text_file(
        tmp_path / "records",
        "part.csv",
        f"type,left_post_id,right_post_id\nquery,4,\n{candidates}",
    )
    candidate_ranking.run(spark, records_path, str(tmp_path / "out"), posts_dir)
    assert read_output_lines(tmp_path / "out" / "answers") == [
        '"subtaskID","datapointID","answer"',
        '"1","4","3;1;2"',
    ]


def test_reference_grouping_breaks_ties_by_smallest_id(spark, tmp_path, posts_dir):
    ids_path = write_text_file(tmp_path / "ids", "part.csv", "post_id\n2\n1\n1\n")
    result_df = reference_grouping.run(
        spark, ids_path, str(tmp_path / "out"), posts_dir
    ).rows
    assert_same_rows(result_df, [(1, 3, "3|4|10"), (2, 0, "")])
