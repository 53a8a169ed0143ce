"""Tests for record parsing, serialization and comparison. All replies, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

from sparkathlon.functions.json_text import parse_object_fields
from sparkathlon.functions.record_reading import field_match_rate, with_parsed_records
from sparkathlon.functions.record_writing import FORMATS, serialize_record
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.runtime import create_local_df

LONG_TEXT = "x y" * 30_000
REPLIES = [
    (
        "json",
        ' {"b": 1.50, "a": "x\\n\\u00e9 1|", "b": -2e3}\n',
        {"a": "x\né 1|", "b": "-2e3"},
    ),
    (
        "json",
        '{"a": null, "b": true, "c": {"d": [1]}}',
        {"a": None, "b": "true", "c": '{"d":[1]}'},
    ),
    ("json", "{}", {}),
    ("json", json.dumps({"a": LONG_TEXT}), {"a": LONG_TEXT}),
    *(
        ("json", text, None)
        for text in (
            '{"a": 1} x',
            '{"a": 1}]',
            '{"a": 1},{}',
            '{"a": 1',
            "{'a': 1}",
            "[1]",
            "42",
        )
    ),
    ("JSON", '{"a": 1}', None),
    (
        "yaml",
        "a: \" x\\\"\\\\ \"\r\n\nb: it's 1:2 # note\nc: 'd''e'",
        {"a": ' x"\\ ', "b": "it's 1:2", "c": "d'e"},
    ),
    (
        "yaml",
        'first name: A\nempty: ""\nnothing:',
        {"empty": "", "first name": "A", "nothing": None},
    ),
    ("yaml", f"a: {LONG_TEXT}", {"a": LONG_TEXT}),
    *(
        ("yaml", text, None)
        for text in (
            "a: 1\nDone",
            "a:1",
            'a: "x',
            "a: b: c",
            "a:\n  b: 1",
            "a: [1]",
            'a: "\\q"',
        )
    ),
    (
        "toml",
        "a = 1_000\nb='c:\\d'\na = 2.50 # note\n\"c d\" = true",
        {"a": "2.50", "b": "c:\\d", "c d": "true"},
    ),
    *(
        ("toml", text, None)
        for text in (
            "a = word",
            "a = 1.",
            "a =",
            "[table]\na = 1",
            'a = "x" y',
            "# only a note",
        )
    ),
    (
        "xml",
        '<?xml version="1.0"?><r><b> 1 &lt; &#50; </b><a/></r>',
        {"a": "", "b": " 1 < 2 "},
    ),
    *(
        ("xml", text, None)
        for text in (
            "<r></r>",
            "<r><a>1</a></r>x",
            "<r><a>&</a></r>",
            "<r><a>1</a></r><r/>",
        )
    ),
    (
        "toml",
        r'a = "\U0001F600\\x41"' + "\nb = 0.5\nc = 0xff",
        {"a": "😀\\x41", "b": "0.5", "c": "0xff"},
    ),
    (
        "toml",
        't = 07:32:00\na = """x"""\nb = """"1\\"\\t2""""" # note',
        {"a": "x", "b": '"1"\t2""', "t": "07:32:00"},
    ),
    ("toml", "a = '''it's \\n''x''''\nb = ''''''", {"a": "it's \\n''x'", "b": ""}),
    *(
        ("toml", text, None)
        for text in ('a = """x""', 'a = """x""" y"""', "t = 7:32:00")
    ),
    *(
        ("toml", text, None)
        for text in (
            "a = 007",
            "a = 0b12",
            r'a = "\x41"',
            r'a = "\/"',
            r'a = "\U00110000"',
        )
    ),
    ("yaml", "$a: -1\n" + r'b: "caf\xE9\_\e😀"', {"$a": "-1", "b": "café\xa0\x1b😀"}),
    *(("yaml", text, None) for text in ("a: - x", "- a: 1", r'a: "\xZZ"')),
    (
        "xml",
        "<!DOCTYPE r><r xmlns='u'><a><![CDATA[<!DOCTYPE r>]]></a><n:b/></r>",
        {"a": "<!DOCTYPE r>", "n:b": ""},
    ),
    ("xml", '<!DOCTYPE r [<!ENTITY e "x">]><r><a>&e;</a></r>', None),
    ("csv", 'b,a,b\r\n1,"x,\n""y""",3,surplus\r\n4,5,6', {"a": 'x,\n"y"', "b": "3"}),
    ("csv", "a,b,c\n\n, 2", {"a": "", "b": " 2", "c": None}),
    ("csv", f'a\n"{LONG_TEXT}"', {"a": LONG_TEXT}),
    *(("csv", text, None) for text in ("a,b", 'a,"b\nc"')),
    *((fmt, text, None) for fmt in FORMATS for text in (None, "", " \n")),
]


def test_parses_valid_replies_and_returns_null_for_invalid_ones(spark):
    indexed_replies = ((i, *reply[:2]) for i, reply in enumerate(REPLIES))
    replies_df = create_local_df(
        spark, indexed_replies, "number int, name string, text string"
    )
    parsed = (
        with_parsed_records(replies_df, "fields", "text", "name")
        .select("number", "fields")
        .collect()
    )
    for (fmt, text, expected), (_, fields) in zip(REPLIES, sorted(parsed), strict=True):
        assert fields == (None if expected is None else list(expected.items())), (
            fmt,
            (text or "")[:80],
        )


def test_fuzzed_replies_never_raise_and_match_stdlib_parsers(spark):
    rng = random.Random(0)
    valid_replies = [
        (fmt, text) for fmt, text, expected in REPLIES if expected and len(text) < 100
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            inserted = rng.choice(["", *"\"'\\{}[]<>&,:=#.-e0 \n\x00é"])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        return text.strip()

    def get_expected_field_names(fmt: str, text: str) -> list[str] | None:
        try:
            record = (
                json.loads(text)
                if fmt == "json"
                else next(csv.DictReader(io.StringIO(text, newline="")))
            )
        except (ValueError, StopIteration):
            return None
        return sorted(record.keys() - {None}) if isinstance(record, dict) else None

    replies = [
        (fmt, corrupt(text)) for fmt, text in valid_replies for _ in range(400)
    ] + [("json", '{"a":' * 2000)]
    df = create_local_df(spark, replies, "name string, text string").repartition(2)
    for fmt, text, fields in with_parsed_records(
        df, "fields", "text", "name"
    ).collect():
        if fmt in ("json", "csv"):
            assert (
                fields and [field.name for field in fields]
            ) == get_expected_field_names(fmt, text), text


def test_records_round_trip_in_every_format(spark):
    values = [
        "plain",
        " two words ",
        'a "b", \\c',
        "<&>",
        "k: v # w",
        "é🔥",
        "]",
        "@a",
        "two\nlines",
        7,
        -1.5,
    ]
    records = [
        (fmt, json.dumps({"b": value, "a": 1})) for fmt in FORMATS for value in values
    ]
    df = create_local_df(spark, records, "name string, json string")
    df = with_columns_evaluated_once(df, {"fields": parse_object_fields("json")})
    serialized_df = with_columns_evaluated_once(
        df, {"text": serialize_record("fields", "name", escape_controls=True)}
    )
    parsed_df = with_parsed_records(serialized_df, "parsed", "text", "name")
    for fmt, record, fields in parsed_df.select("name", "json", "parsed").collect():
        assert dict(fields) == {
            key: str(value) for key, value in json.loads(record).items()
        }, fmt


def test_field_match_rate_compares_numerically_or_as_text(spark):
    cases = [
        ('{"a": 30}', "a: 30.9", 1.0),
        ('{"a": -30}', "a: -30.9", 1.0),
        ('{"a": 30}', "a: 29.999", 0.0),
        ('{"a": 30.0}', "a: 29.999", 1.0),
        ('{"a": "30"}', "a: 30.9", 0.0),
        ('{"a": 1}', "a: 1d", 0.0),
        ('{"a": "Inf", "b": "É"}', 'a: inf\nb: " é "', 1.0),
        ('{"a": 1, "b": 2}', "A: 1\nb: 2\nc: 3", 0.5),
        ("{}", "a: 1", 0.0),
        ("broken", "a: 1", 0.0),
    ]
    df = create_local_df(
        spark,
        ((*case[:2], "yaml") for case in cases),
        "wanted string, reply string, name string",
    )
    parsed_df = with_columns_evaluated_once(
        with_parsed_records(df, "parsed", "reply", "name"),
        {"fields": parse_object_fields("wanted")},
    )
    assert [
        row[0]
        for row in parsed_df.select(field_match_rate("fields", "parsed")).collect()
    ] == [case[2] for case in cases]
