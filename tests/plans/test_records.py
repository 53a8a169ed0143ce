"""Test the record queries against Python parsers for JSON, YAML, XML, CSV and TOML."""

from __future__ import annotations

import csv
import io
import json
import math
import tomllib
from collections import Counter
from xml.etree import ElementTree

import pandas as pd
import pytest

from sparkathlon.functions.record_writing import FORMATS
from sparkathlon.plans.evaluation.estimates import character_error_rate
from sparkathlon.plans.records import structured_scoring, synthetic_record
from sparkathlon.plans.records.samples import record_parsing, record_rendering
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, read_table, write_table, read_output_lines

yaml = pytest.importorskip("yaml")

READERS = {
    "json": lambda text: json.loads(text, parse_float=str),
    "yaml": lambda text: yaml.load(text, yaml.BaseLoader),
    "xml": lambda text: {
        child.tag: child.text or "" for child in ElementTree.fromstring(text)
    },
    "csv": lambda text: dict(
        zip(*list(csv.reader(io.StringIO(text, newline="")))[:2], strict=False)
    ),
    "toml": lambda text: tomllib.loads(text, parse_float=str),
}


def parse_fields(format_name: str, text: str | None) -> dict[str, str] | None:
    try:
        return {
            name: str(value)
            for name, value in READERS[format_name](text.strip()).items()
        } or None
    except (AttributeError, KeyError, SyntaxError, ValueError, yaml.YAMLError):
        return None


@pytest.fixture(scope="module")
def samples(tables) -> pd.DataFrame:
    return read_table(tables, "format_samples")


def test_parsing(spark, tables, samples):
    expected = []
    for sample in samples.itertuples():
        fields = sorted(
            (parse_fields(sample.format_name, sample.model_text) or {}).items()
        )
        expected.append(
            (
                sample.sample_id,
                bool(fields),
                *(zip(*fields) if fields else (None, None)),
            )
        )
    assert_same_rows(record_parsing(spark, tables), expected)


def test_rendering_round_trips(spark, tables, samples):
    rows = record_rendering(spark, tables).collect()
    renderable = samples[
        ~samples.field_json.isin(["{}", "[1]", '{"age": null}', "broken"])
    ]
    expected = {
        (key, fmt)
        for key, source_fmt in renderable.format_name.items()
        for fmt in FORMATS
        if fmt != source_fmt
    }
    assert {row[:2] for row in rows} == expected
    for key, format_name, text in rows:
        assert list(parse_fields(format_name, text).items()) == list(
            parse_fields("json", samples.field_json[key]).items()
        )


def test_rendering_matches_exact_text(spark, tmp_path):
    sample = {
        "sample_id": 1,
        "format_name": "ini",
        "field_json": '{"b":"é \\"<,\\\\","a":1.50,"c":"x@y"}',
    }
    rendered_df = record_rendering(
        spark, write_table(tmp_path, "format_samples", [sample])
    ).drop("sample_id")
    assert dict(rendered_df.collect()) == {
        "json": '{"b": "é \\"<,\\\\", "a": 1.50, "c": "x@y"}',
        "yaml": 'b: "é \\"<,\\\\"\na: 1.50\nc: x@y',
        "toml": 'b = "é \\"<,\\\\"\na = 1.50\nc = "x@y"',
        "xml": '<record><b>é "&lt;,\\</b><a>1.50</a><c>x@y</c></record>',
        "csv": 'b,a,c\r\n"é ""<,\\",1.50,x@y\r',
    }


def test_scoring(spark, tables, samples):
    def values_match(expected_value: object, actual_value: str) -> bool:
        number = float(pd.to_numeric(actual_value.strip(), errors="coerce"))
        if isinstance(expected_value, (int, float)) and math.isfinite(number):
            return (
                math.trunc(number) == expected_value
                if isinstance(expected_value, int)
                else abs(number - expected_value) < 0.01
            )
        return actual_value.strip().lower() == str(expected_value).strip().lower()

    def score_sample(sample) -> float:
        parsed = parse_fields(sample.format_name, sample.model_text)
        expected_fields = (
            json.loads(sample.field_json) if sample.field_json.startswith("{") else {}
        )
        matches = [
            values_match(value, parsed[name])
            for name, value in expected_fields.items()
            if name in (parsed or ())
        ]
        return 0.5 + sum(matches) / max(len(expected_fields), 1) / 2 if parsed else 0.0

    scores = samples.apply(score_sample, axis=1)
    groups = [
        (True, "All", scores),
        *((False, *group) for group in scores.groupby(samples.format_name)),
    ]
    expected = (
        (*key, len(group), int((group > 0).sum()), group.mean())
        for *key, group in groups
    )
    assert_same_rows(structured_scoring.structured_scoring_job(spark, tables), expected)


def test_scoring_raises_on_row_count_mismatch(spark, tmp_path):
    (tmp_path / "replies").write_text('{"sample_id": 1}\n')
    (tmp_path / "truths").write_text('{"sample_id": 1}\n{"sample_id": 2}\n')
    with pytest.raises(ValueError, match="1 replies for 2 truths"):
        structured_scoring.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_character_error_rate(spark, tables, samples):
    expected = []
    for format_name, group in samples[samples.target_text.fillna("") != ""].groupby(
        "format_name"
    ):
        pairs = list(zip(group.target_text, group.model_text.fillna("")))
        metrics = [
            (
                a != b and edit_distance(a, b) / len(a),
                len(a) == len(b),
                a[-1:] == b[-1:],
            )
            for a, b in pairs
        ]
        lengths = [len(target) for target, _ in pairs]
        means = (sum(values) / len(pairs) for values in zip(*metrics))
        expected.append((format_name, len(pairs), *means, min(lengths), max(lengths)))
    assert_same_rows(character_error_rate(spark, tables), expected)


def test_synthetic_records(spark, tables, samples):
    rows = synthetic_record.synthetic_record_job(spark, tables).collect()
    assert {row[:2] for row in rows} == {
        (fmt, i) for fmt in FORMATS for i in range(math.ceil(len(samples) / 5))
    }
    source_items = {
        item
        for text in samples.field_json
        if text.startswith("{")
        for item in json.loads(text).items()
    }
    records = [json.loads(row.field_json) for row in rows]
    for row, record in zip(rows, records):
        fields = parse_fields("json", row.field_json)
        prompt = row.prompt_text.lower()
        assert (
            set(record.items()) <= source_items
            and parse_fields(row.format_name, row.target_text) == fields
        )
        for part in (
            row.format_name,
            *(text for item in fields.items() for text in item),
        ):
            prompt = prompt[prompt.index(part.lower()) + len(part) :]
    size_counts = Counter(map(len, records))
    field_counts = Counter(name for record in records for name in record)
    assert all(0.12 <= size_counts[size] / len(rows) <= 0.28 for size in range(2, 7))
    assert all(
        0.4 <= field_counts[name] / len(rows) <= 0.6
        for name in synthetic_record.FALLBACK_VALUES
    )


def test_synthetic_records_respect_seed_and_counts(spark, tmp_path):
    (source := tmp_path / "old.jsonl").write_text('{"fields": {"age": 7}}\n\n')

    def generate_records(name: str, **options) -> list[dict]:
        synthetic_record.run(spark, str(source), str(tmp_path / name), **options)
        return [
            json.loads(line) for line in read_output_lines(tmp_path / name / "records")
        ]

    first, same_seed, other_seed = (
        generate_records(name, seed=len(name), counts={"xml": 30, "csv": 2})
        for name in ("a", "b", "cc")
    )
    assert first == same_seed != other_seed and Counter(
        record["format"] for record in first
    ) == {"xml": 30, "csv": 2}
    assert {record["fields"].get("age") for record in first} == {7, None}
    with pytest.raises(ValueError, match="unknown formats"):
        generate_records("refused", counts={"ini": 1})
