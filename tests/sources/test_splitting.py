"""Tests for parallel reads of single files, checked against Python's readers and writers. All data is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkathlon.plans.files import aligned_files
from sparkathlon.sources import array_files, delimited, json_files, splitting
from sparkathlon.sources.splitting import (
    CsvGrammar,
    Grammar,
    JsonArrayGrammar,
    ParserState,
)
from tests.support import assert_same_rows, write_text_file, settings

TEXT_FRAGMENTS = [
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    ",",
    "\\",
    '\\"',
    " ",
    "\t",
    "\x00",
    "é😀\uffff",
]
TEXT_FRAGMENTS += ['7,"x"\n', '},{"title": "y"}]', "["]
TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


@pytest.fixture
def small_splits(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(splitting, "SPLIT_BYTES", 0)
    overrides = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    with settings(spark, overrides):
        yield


def make_edge_case_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=4)) for _ in range(100)]
    return list(
        enumerate(
            [None, "", *texts[:50], 'longer than two splits}"\n' * 100, *texts[50:]]
        )
    )


def to_csv_text(rows: list[tuple], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_STRINGS, lineterminator=line_terminator
    ).writerows(rows)
    return buffer.getvalue()


def stretches(content: str, grammar: Grammar) -> tuple[list[str], ParserState]:
    """Parse one boundary-delimited chunk at a time and return the records and the final parser state."""
    marked, state = bytearray(), ParserState()
    for chunk in content.encode().split(grammar.boundary):
        data = np.array(bytearray(chunk + grammar.boundary))
        split_points, state = grammar.advance(data, state)
        data[split_points] = 0xFF
        marked += data.tobytes()
    return [
        record.decode()
        for record in marked.split(b"\xff")[:-1]
        if record.strip(grammar.blanks)
    ], state


@given(st.lists(TEXTS, max_size=5), st.sampled_from([None, 1]))
def test_parser_state_is_preserved_across_chunk_boundaries(texts, indent):
    rows = list(enumerate(texts))
    assert stretches(to_csv_text(rows), CsvGrammar(b",")) == (
        [to_csv_text([row])[:-1] for row in rows],
        ParserState(),
    )
    entries = [{"title": text, "nested": [{}, [text, 1]]} for text in texts]
    records, final_state = stretches(
        json.dumps(entries, indent=indent), JsonArrayGrammar()
    )
    assert list(map(json.loads, records)) == entries and JsonArrayGrammar().accepts(
        b"[", final_state
    )


def test_csv_json_and_npy_files_are_joined_by_position(spark, tmp_path, small_splits):
    rows = make_edge_case_rows() + [(7, "twice")] * 2
    vectors = np.arange(3.0 * len(rows), dtype="<f4").reshape(-1, 3)
    vectors[5] = np.nan
    write_text_file(tmp_path, "texts.csv", to_csv_text([("post_id", "body"), *rows]))
    write_text_file(
        tmp_path,
        "titles.json",
        json.dumps([{"title": text} for _, text in rows], ensure_ascii=False),
    )
    np.save(tmp_path / "vectors.npy", vectors)
    expected = [
        (i, *row, row[1], None if i == 5 else vectors[i].tolist())
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        aligned_files.run(spark, str(tmp_path), str(tmp_path / "out")).rows, expected
    )
    with pytest.raises(ValueError, match=r"different numbers of records: \[2, 3\]"):
        array_files.zip_by_position(
            *(spark.range(count).toDF("row_no") for count in (2, 3))
        )


def test_reads_split_directories_with_crlf_and_blank_lines(
    spark, tmp_path, small_splits
):
    write_text_file(
        tmp_path,
        "split=train/a.csv",
        "\ufeff" + to_csv_text([("id", "text"), *make_edge_case_rows()], "\r\n\r\n"),
    )
    input_dir = write_text_file(tmp_path, "split=test/b.csv", "id,text\n-1,no line end")
    schema = delimited.infer_schema(spark, input_dir)
    assert schema.simpleString() == "struct<id:bigint,text:string,split:string>"
    rows = (
        delimited.read_splits(spark, input_dir, schema)
        .select("*", F.spark_partition_id())
        .collect()
    )
    expected = [
        (-1, "no line end", "test"),
        *((*row, "train") for row in make_edge_case_rows()),
    ]
    assert_same_rows((row[:3] for row in rows), expected)
    assert len({row[3] for row in rows}) > 3


def test_short_row_raises_unless_dropped_as_footer(spark, tmp_path, small_splits):
    input_dir = write_text_file(
        tmp_path, "log.tsv", 'id\tnote\tx\n1\t"a\nb"\t0.5\n\t\t\n(2 rows)\n'
    )
    schema = "id int, note string, x double"
    assert_same_rows(
        delimited.read_csv_with_footer(spark, input_dir, schema, ["id", "x"], "("),
        [(1, 0.5), (None, None)],
    )
    with pytest.raises(Exception, match="record 3 of .* has too few or too many cells"):
        delimited.read_csv(spark, input_dir, schema, "\t").collect()


@pytest.mark.parametrize(
    ("header", "problem"),
    [("other", "is not the schema's header"), ("id", "id is no int: one")],
)
def test_read_numbered_csv_raises_on_schema_mismatch(spark, tmp_path, header, problem):
    input_dir = write_text_file(
        tmp_path,
        "part.csv",
        f'{header},text\n{"one" if header == "id" else 1},"a\nb"\n',
    )
    with pytest.raises(Exception, match=problem):
        delimited.read_numbered_csv(spark, input_dir, "id int, text string").collect()


def test_quotes_in_unquoted_fields_fall_back_to_whole_file_reader(
    spark, tmp_path, small_splits
):
    input_dir = write_text_file(
        tmp_path, "part.csv", 'id,text\n1,a 5" disk\n2,"a\nb"\n3,a 3" disk\n'
    )
    df = delimited.read_csv(spark, input_dir, "id int, text string")
    assert_same_rows(df, [(1, 'a 5" disk'), (2, "a\nb"), (3, 'a 3" disk')])


def test_json_array_is_parsed_in_parallel_and_rejected_if_truncated(
    spark, tmp_path, small_splits
):
    content = json.dumps(
        [
            {"id": row_id, "inner": {"text": text}}
            for row_id, text in make_edge_case_rows()
        ]
    )
    input_dir = write_text_file(tmp_path / "whole", "a.json", content)
    result = json_files.read_json_arrays(
        spark, input_dir, "id int, inner struct<text string>"
    )
    result = result.select("id", "inner.text", F.spark_partition_id()).collect()
    assert_same_rows((row[:2] for row in result), make_edge_case_rows())
    assert len({row[2] for row in result}) > 3
    with pytest.raises(ValueError, match="not one whole JSON array"):
        json_files.read_numbered_json_array(
            spark, write_text_file(tmp_path / "cut", "a.json", content[:-1]), "id int"
        )


@pytest.mark.parametrize(
    "values", [np.arange(600, dtype=">u2").reshape(2, 3, 100), np.zeros((0, 4))]
)
def test_read_array_file_uses_header_shape_and_dtype(spark, tmp_path, values):
    np.save(path := tmp_path / "a.npy", values)
    assert_same_rows(
        array_files.read_array_file(spark, str(path)),
        enumerate(row.ravel().tolist() for row in values),
    )
    path.write_bytes(path.read_bytes() + b"\0")
    with pytest.raises(ValueError, match="differs from the header"):
        array_files.read_array_file(spark, str(path))


@given(st.integers(0, 40), st.integers(1, 30), st.integers(1, 9), st.integers(0, 12))
def test_input_split_is_chunked_only_at_row_boundaries(
    header_size, row_size, first_block, num_blocks
):
    content = bytes(range(256))
    blocks = [
        (offset, content[offset : offset + 7])
        for offset in range(7 * first_block, 7 * (first_block + num_blocks), 7)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(array_files, "BLOCK_BYTES", 10)
        chunks = list(
            array_files._split_at_row_boundaries(header_size, row_size, blocks)
        )
    assert (
        b"".join(data for _, data in chunks)
        == content[max(7 * first_block, header_size) : 7 * (first_block + num_blocks)]
    )
    for offset, data in chunks:
        assert data[0] == header_size + offset and (
            offset % row_size + len(data) <= row_size
            or offset % row_size == len(data) % row_size == 0
        )
