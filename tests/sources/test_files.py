"""Tests for file readers and writers. The malformed files are synthetic."""

from __future__ import annotations

import io
import wave

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparkathlon.plans.files import round_trip
from sparkathlon.plans.files.inventory import build_folder_inventory
from sparkathlon.runtime import create_local_df
from sparkathlon.sources import answers, delimited, text_records
from sparkathlon.sources.item_folders import write_metadata_tree
from sparkathlon.sources.json_files import read_json_lines
from sparkathlon.sources.media import decode_media
from tests.support import (
    assert_same_rows,
    write_text_file,
    settings,
    write_table,
    read_output_csv,
    read_output_lines,
)


def test_read_splits_supports_single_files_with_crlf(spark, tmp_path):
    write_text_file(tmp_path, "train.csv", 'id,text\r\n1,""\r\n2,\r\n')
    df = delimited.read_splits(
        spark,
        write_text_file(tmp_path, "test.csv", "id\n3\n"),
        "id int, split string, text string",
    )
    assert_same_rows(df, [(1, "train", ""), (2, "train", None), (3, "test", None)])


@pytest.mark.parametrize(
    "content", ["other,text\n1,a\n", "id,text\none,a\n"], ids=["header", "cell"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        delimited.read_csv(
            spark, write_text_file(tmp_path, "part.csv", content), "id int, text string"
        ).collect()


def test_drops_footer_and_casts_only_selected_columns(spark, tmp_path):
    input_dir = write_text_file(
        tmp_path, "log.tsv", "id\tunused\tx\n1\tjunk\t0.5\n(1 rows)\n"
    )
    df = delimited.read_csv_with_footer(
        spark, input_dir, "id int, unused int, x double", ["id", "x"], "("
    )
    assert_same_rows(df, [(1, 0.5)])


def test_quoted_csv_quotes_all_non_null_values(spark, tmp_path):
    delimited.write_quoted_csv(
        spark.sql("""SELECT 1 AS a, string(NULL) AS b, '"' AS c"""),
        str(tmp_path / "out"),
    )
    assert read_output_lines(tmp_path / "out") == ['"a","b","c"', '"1",,""""']


def test_blank_json_lines_are_skipped(spark, tmp_path):
    df = read_json_lines(
        spark,
        write_text_file(tmp_path, "a.jsonl", '{"a": 1}\n\n  \n{"a": 2}\n'),
        "a int",
    )
    assert (df.count(), sorted(df.collect())) == (2, [(1,), (2,)])


def test_write_csv_does_not_overwrite_existing_files(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        delimited.write_csv(
            spark.range(1), write_text_file(tmp_path, "precious.txt", "keep")
        )
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_round_trip_rerun_overwrites_previous_output(spark, tmp_path):
    for post_id in (1, 2):
        tables = write_table(
            tmp_path / f"input{post_id}",
            "posts",
            [{"post_id": post_id, "split": "test"}],
        )
        df = round_trip.run(spark, tables, str(tmp_path / "forms")).rows
    assert_same_rows(
        df.select("file_format", "post_id"),
        ((name, 2) for name in round_trip.FILE_FORMATS),
    )


def test_sectioned_files_align_labels_by_position(spark, tmp_path):
    rows = [
        (0, False, 0, [1.0], None),
        (0, False, 1, [2.5], 7),
        (0, True, 0, [3.0], None),
        (1, True, 0, [4.0], None),
    ]
    schema = (
        "file_no bigint, is_query boolean, row_no int, vector array<double>, class int"
    )
    text_records.write_sectioned_files(
        create_local_df(spark, rows, schema), str(tmp_path / "out"), 1
    )
    assert read_output_lines(tmp_path / "out" / "file_no=0") == [
        "2 1 1 1",
        "",
        "1.0",
        "2.5",
        "",
        "3.0",
        "",
        "1 7",
    ]
    assert_same_rows(
        text_records.read_sectioned_files(spark, str(tmp_path / "out")), rows
    )


@pytest.mark.parametrize(
    "read, content",
    [
        (text_records.read_sectioned_files, "2 1 1 0\n\n1\n\n2\n3\n"),
        (text_records.read_sectioned_files, "1 0 2 0\n\n1\n"),
        (text_records.read_point_files, "2\n1 0.5 0.5\n"),
    ],
)
def test_text_readers_raise_on_header_mismatch(spark, tmp_path, read, content):
    with pytest.raises(Exception, match="file 3: .* from the header"):
        read(spark, write_text_file(tmp_path, "file_no=3/part.txt", content)).collect()


def test_folders_are_listed_in_numeric_order(spark, tmp_path):
    items_df = create_local_df(
        spark, [("b_10", 1), ("a/é_9", 2), ("plain", 3)], "name string, readings bigint"
    )
    metadata = F.struct("readings", F.array("readings").alias("participant_ids"))
    write_metadata_tree(items_df, str(tmp_path / "tree"), "name", metadata)
    expected = [
        ("a/é_9", 9, 1, 2, [2]),
        ("b_10", 10, 2, 1, [1]),
        ("plain", None, 3, 3, [3]),
    ]
    assert_same_rows(build_folder_inventory(spark, str(tmp_path / "tree")), expected)


def test_answers_are_sorted_by_subtask_and_numeric_id(spark, tmp_path):
    row_answers = answers.build_row_answers(
        spark.range(9, 11), "id", {3: F.lit("x"), 2: "id"}
    )
    answers.write_answers(
        str(tmp_path / "out"),
        row_answers,
        answers.build_summary_answers(spark, [(1, "GLOBAL", None)]),
    )
    actual = [" ".join(row.values()) for row in read_output_csv(tmp_path / "out")]
    assert actual == ["1 GLOBAL ", "2 9 9", "2 10 10", "3 9 x", "3 10 x"]


@pytest.mark.parametrize(
    "offered", [[(1, "b", 0)], [(1, "a", 0), (1, "a", 1)]], ids=["none", "two"]
)
def test_fill_template_requires_exactly_one_answer_per_row(spark, offered):
    with pytest.raises(ValueError, match="exactly one answer"):
        answers.fill_template(
            answers.build_summary_answers(spark, [(1, "a", None)]),
            answers.build_summary_answers(spark, offered),
        )


def test_audio_is_decoded_channels_first():
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setparams((2, 2, 8000, 0, "NONE", ""))
        wav_file.writeframes(b"\x00\x40\x00\x80" * 3)
    assert decode_media(buffer.getvalue()).tolist() == [[0.5] * 3, [-1.0] * 3]
    with pytest.raises(ValueError):
        decode_media(buffer.getvalue()[:10])


@pytest.mark.parametrize("last_cell", ['"a, ""b"""', '"a\nb"'])
def test_large_csv_is_partitioned_even_with_multiline_fields(
    spark, tmp_path, last_cell
):
    lines = "".join(f"{i},{'x' * 500}\n" for i in range(20_000))
    input_dir = write_text_file(
        tmp_path, "train.csv", f'id,text\n{lines}-1,{last_cell}\n-2,""\n-3,\n'
    )
    df = delimited.read_splits(spark, input_dir, "id int, text string, split string")
    assert df.rdd.getNumPartitions() > 2 and df.count() == 20_003
    assert_same_rows(
        df.filter("id < 0").select("text"),
        [(last_cell[1:-1].replace('""', '"'),), ("",), (None,)],
    )


def test_inventory_reads_plain_directory_tree(spark, tmp_path):
    write_text_file(tmp_path, "text_10/metadata.json", '{\n"readings": 1}')
    write_text_file(tmp_path, "text_10/notes.txt", "no metadata")
    root_dir = write_text_file(tmp_path, "é + 5%_9/metadata.json", '{"readings": 2}')
    assert_same_rows(
        build_folder_inventory(spark, root_dir),
        [("é + 5%_9", 9, 1, 2, None), ("text_10", 10, 2, 1, None)],
    )


def test_reads_and_validates_single_sectioned_file(spark, tmp_path):
    vector_lines = "".join(f"{i} 0.5\n" for i in range(3_000))
    path = (
        write_text_file(tmp_path, "input.txt", f"3000 0 2 1\n\n{vector_lines}\n\n7 1\n")
        + "/input.txt"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = text_records.scan_sectioned_file(spark, path)
    train = [(i + 3, "train", i, [i, 0.5]) for i in range(3_000)]
    assert_same_rows(
        df, [(1, "header", 0, [3_000, 0, 2, 1]), *train, (3_005, "labels", 0, [7, 1])]
    )
    assert text_records.read_sectioned_files(spark, path).filter(
        "class = 1"
    ).first().vector == [7, 0.5]
    with pytest.raises(ValueError, match="differ from the header"):
        text_records.scan_sectioned_file(
            spark,
            write_text_file(tmp_path, "short.txt", "2 0 1 0\n\n1\n\n\n") + "/short.txt",
        )
