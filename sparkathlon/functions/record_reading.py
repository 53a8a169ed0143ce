"""Parse flat records from JSON, YAML, XML, CSV or TOML and compare them with expected records.

A parsed record is an array of structs with string ``name`` and ``value`` fields. Malformed input returns null
instead of raising an error. Quoted strings may use the escape sequences of their format.
"""

from __future__ import annotations

from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant, let
from sparkathlon.functions.json_text import (
    JSON_INTEGER,
    QUOTED_BODY,
    parse_object_fields,
    unescape_json_string,
)
from sparkathlon.functions.numeric import finite_or_null, safe_divide
from sparkathlon.functions.text import (
    all_matches,
    first_match,
    null_to_empty,
    trim_whitespace,
)

NUMBER_TOLERANCE = 0.01

_FIELDS_SCHEMA = "array<struct<name:string,value:string>>"

_YAML_QUOTED = rf""""{QUOTED_BODY}"|'(?:[^']++|'')*+\'"""
# A plain scalar ends at a comment, or at a colon followed by whitespace or the end of the line.
_YAML_PLAIN_BODY = r"(?:[^ \t:]++|:(?![ \t]|\z)|[ \t]++(?![#]|\z|:(?:[ \t]|\z)))++"
# When followed by whitespace, "-" and "?" start a sequence entry or a complex key rather than a plain scalar.
_YAML_PLAIN = rf"(?![-?](?:[ \t]|\z)){_YAML_PLAIN_BODY}"
# Key, colon, optional value, optional comment. Values that start a sequence, mapping, block or anchor do not match.
_YAML_LINE = (
    rf"""\A({_YAML_QUOTED}|(?![ \t"'\[\]{{}}|>&*!#%@`,]){_YAML_PLAIN})[ \t]*+:"""
    rf"""(?:[ \t]++({_YAML_QUOTED}|(?!["'\[{{|>&*!#]){_YAML_PLAIN}))?+(?:[ \t]++(?:#.*+)?+)?+\z"""
)

# Valid escape sequences in each format, and the code points of the single-character escapes that JSON lacks.
_YAML_ESCAPE = r'x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|[0abtnvfre "/\\N_LP\t]'
_TOML_ESCAPE = r'u(?![dD][89a-fA-F])\p{XDigit}{4}|U\p{XDigit}{8}|[btnfr"\\]'
_ESCAPED_CODES = {
    "0": 0,
    "a": 7,
    "\t": 9,
    "v": 11,
    "e": 27,
    " ": 32,
    "N": 0x85,
    "_": 0xA0,
    "L": 0x2028,
    "P": 0x2029,
}

_TOML_QUOTED = rf""""{QUOTED_BODY}"|'[^']*+\'"""
_TOML_DIGITS = r"[0-9](?:_?[0-9])*+"
# Unquoted values: booleans, special floats, dates, times, hex/octal/binary integers, and decimal numbers.
_TOML_BARE = (
    r"true|false|[+-]?(?:inf|nan)|[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9:.+Z-]++)?+|"
    r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?+|"
    r"0x[0-9A-Fa-f](?:_?[0-9A-Fa-f])*+|0o[0-7](?:_?[0-7])*+|0b[01](?:_?[01])*+|"
    rf"[+-]?(?!0[0-9_]){_TOML_DIGITS}(?:\.{_TOML_DIGITS})?+(?:[eE][+-]?{_TOML_DIGITS})?+"
)
_TOML_KEY = f"{_TOML_QUOTED}|[A-Za-z0-9_-]++"
# A triple-quoted string may contain up to two consecutive quotes, including right before the closing delimiter.
_TOML_TRIPLE = (
    r'"{3}(?:[^"\\]++|\\.|"{1,2}+(?!"))*+"{3,5}+|'
    + r"'{3}(?:[^']++|'{1,2}+(?!'))*+'{3,5}+"
)
_TOML_VALUE = f"{_TOML_TRIPLE}|{_TOML_QUOTED}|{_TOML_BARE}"
_TOML_LINE = rf"\A[ \t]*+({_TOML_KEY})[ \t]*+=[ \t]*+({_TOML_VALUE})[ \t]*+(?:#.*+)?+\z"

_CSV_QUOTED_BODY = '(?:[^"]++|"")*+'
# Quoting applies only at the start of a cell. The cell keeps text after the closing quote; if unclosed, it runs to EOF.
_CSV_CELL = rf'(?:"{_CSV_QUOTED_BODY}"?+)?+[^,\r\n]*+'
_CSV_ROW = rf"{_CSV_CELL}(?:,{_CSV_CELL})*+"


def _make_field(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _to_json_escapes(quoted: Column, escape_pattern: str) -> Column:
    """Convert a double-quoted string's escapes to JSON syntax. Those not matching ``escape_pattern`` stay invalid."""

    def to_unicode_escape(code: Column) -> Column:
        surrogate_pair = F.format_string(
            r"\u%04x\u%04x", 0xD7C0 + F.shiftright(code, 10), 0xDC00 + code % 0x400
        )
        return F.when(code < 0x10000, F.format_string(r"\u%04x", code)).when(
            code < 0x110000, surrogate_pair
        )

    def convert_segment(segment: Column) -> Column:
        escape_char = segment.substr(2, 1)
        hex_code = F.when(
            escape_char.isin("x", "U"),
            F.conv(segment.substr(3, 8), 16, 10).cast("long"),
        )
        code = F.coalesce(
            hex_code,
            F.try_element_at(
                constant(_ESCAPED_CODES, "map<string,bigint>"), escape_char
            ),
        )
        converted = F.when(segment.startswith("\\"), let(code, to_unicode_escape))
        return F.when(segment == "\\", r"\?").otherwise(F.coalesce(converted, segment))

    return F.array_join(
        F.transform(
            all_matches(quoted, rf"\\(?:{escape_pattern})?+|[^\\]++"), convert_segment
        ),
        "",
    )


def _unquote(token: Column, escape_pattern: str) -> Column:
    inner = token.substr(F.lit(2), F.length(token) - 2)
    from_single = F.replace(inner, F.lit("''"), F.lit("'"))
    from_double = unescape_json_string(_to_json_escapes(token, escape_pattern))
    return (
        F.when(token.startswith('"'), from_double)
        .when(token.startswith("'"), from_single)
        .otherwise(token)
    )


def _normalize_triple_quotes(token: Column) -> Column:
    """Convert a triple-quoted TOML string to a regular quoted string, escaping embedded quotes."""
    inner = token.substr(F.lit(4), F.length(token) - 6)
    quote = token.substr(1, 1)
    escaped = F.when(quote == "'", F.replace(inner, quote, F.lit("'" * 2)))
    escaped = escaped.otherwise(F.regexp_replace(inner, r'\\(.)|(")', r"\\$1$2"))
    return F.when(
        token.substr(1, 3).isin('"' * 3, "'" * 3), F.concat(quote, escaped, quote)
    ).otherwise(token)


def _parse_key_value_lines(
    text: Column, line_pattern: str, escape_pattern: str
) -> Column:
    """Parse key-value lines into fields. Every line except blank lines and comments must match ``line_pattern``."""

    def tokenize(line: Column) -> Column:
        tokens = F.array(
            *(F.regexp_extract(line, line_pattern, group) for group in (1, 2))
        )
        return (
            F.transform(tokens, _normalize_triple_quotes)
            if line_pattern == _TOML_LINE
            else tokens
        )

    def parse_field(tokens: Column) -> Column:
        """Return null if the line did not match or has an invalid escape. A key without a value gets a null value."""

        def build_if_valid(unquoted: Column) -> Column:
            is_valid = (
                (tokens[0] != "") & unquoted[0].isNotNull() & unquoted[1].isNotNull()
            )
            return F.when(
                is_valid, _make_field(unquoted[0], F.when(tokens[1] != "", unquoted[1]))
            )

        return let(
            F.transform(tokens, lambda token: _unquote(token, escape_pattern)),
            build_if_valid,
        )

    def validate_fields(fields: Column) -> Column:
        return F.when(
            (F.size(fields) > 0) & F.forall(fields, lambda field: field.isNotNull()),
            fields,
        )

    lines = F.filter(
        F.split(text, "\r?\n"), lambda line: ~line.rlike(r"\A[ \t]*+(#|\z)")
    )
    return let(F.transform(F.transform(lines, tokenize), parse_field), validate_fields)


def _parse_csv_fields(text: Column) -> Column:
    """Pair the header names with the first data row. Extra cells are ignored and missing cells are null."""

    def split_row(row: Column) -> Column:
        return F.transform(
            all_matches(F.concat(F.lit(","), row), f",({_CSV_CELL})", 1), unquote_cell
        )

    def unquote_cell(cell: Column) -> Column:
        quoted, rest = (
            F.regexp_extract(cell, f'(?s)"({_CSV_QUOTED_BODY})"?+(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
        ).otherwise(cell)

    header, row = (
        first_match(text, rf"\A({_CSV_ROW})[\r\n]++({_CSV_ROW})", group)
        for group in (1, 2)
    )
    return F.filter(
        F.zip_with(split_row(header), split_row(row), _make_field),
        lambda field: field["name"].isNotNull(),
    )


def _reject_entity_declaration(*declaration: object) -> None:
    raise ValueError("declared entities could expand without bound")


def _parse_xml_children(text: str | None) -> list[tuple[str, str]] | None:
    """Return (tag, text) for each child of the root element, with tag names exactly as written."""
    if not text:
        return None
    tree = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (tree.start, tree.end, tree.data)
    parser.EntityDeclHandler = parser.SkippedEntityHandler = _reject_entity_declaration
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, ValueError):
        return None
    return [(child.tag, child.text or "") for child in tree.close()] or None


def _parse_xml_fields(text: Column) -> Column:
    """Parse the root's children in a UDF, since Spark's XML functions need known names and fail on malformed input."""

    def parse(texts: pa.Array) -> pa.Array:
        field_type = pa.struct([("name", pa.string()), ("value", pa.string())])
        return pa.array(
            map(_parse_xml_children, texts.to_pylist()), pa.list_(field_type)
        )

    return F.arrow_udf(parse, _FIELDS_SCHEMA)(text)


def _deduplicate_fields(fields: Column) -> Column:
    """Sort the fields by name and deduplicate them, keeping the last value for each name."""

    def keep_last(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["name"].eqNullSafe(F.get(entries, i + 1)["name"]),
        )["field"]

    def add_sort_key(field: Column, index: Column) -> Column:
        return F.struct(
            field["name"].alias("name"), index.alias("place"), field.alias("field")
        )

    return let(F.sort_array(F.transform(fields, add_sort_key)), keep_last)


def _parse_native_fields(text: Column, format_name: Column) -> Column:
    def parse_record(record: Column) -> Column:
        json_fields = F.transform(
            parse_object_fields(record),
            lambda field: _make_field(field["name"], field["value"]),
        )
        return (
            F.when(format_name == "json", json_fields)
            .when(
                format_name == "yaml",
                _parse_key_value_lines(record, _YAML_LINE, _YAML_ESCAPE),
            )
            .when(
                format_name == "toml",
                _parse_key_value_lines(record, _TOML_LINE, _TOML_ESCAPE),
            )
            .when(format_name == "csv", _parse_csv_fields(record))
        )

    return let(text, parse_record)


def with_parsed_records(
    df: DataFrame, name: str, text: ColumnOrName, format_name: ColumnOrName
) -> DataFrame:
    """Add a column of the fields parsed from the trimmed text, sorted by field name.

    The column is null if the text is not a flat record in the given format. The input is scanned twice so that only
    the XML rows pass through a Python worker.
    """
    trimmed = trim_whitespace(text)
    format_name = as_column(format_name)
    is_xml = format_name.eqNullSafe("xml")

    def with_fields(subset_df: DataFrame, fields: Column) -> DataFrame:
        # Use a generator (explode) so the fields are evaluated once, however often they are referenced downstream.
        return subset_df.withColumn(
            name, F.explode(F.array(_deduplicate_fields(fields)))
        )

    xml_df = with_fields(df.filter(is_xml), _parse_xml_fields(trimmed))
    return with_fields(
        df.filter(~is_xml), _parse_native_fields(trimmed, format_name)
    ).unionByName(xml_df)


def _parse_number(text: Column) -> Column:
    is_decimal = text.rlike(
        r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+\z"
    )
    return F.when(is_decimal, finite_or_null(text.try_cast("double")))


def field_match_rate(
    expected_fields: ColumnOrName, parsed_fields: ColumnOrName
) -> Column:
    """Return the fraction of expected JSON fields matched by a parsed field of the same name; 0 if none is expected.

    An expected integer must equal the truncated parsed number, and other numbers must be within ``NUMBER_TOLERANCE``.
    All other values are compared as trimmed, lowercased strings.
    """

    def is_match(expected: Column, actual: Column) -> Column:
        def compare_values(values: Column) -> Column:
            expected_num = _parse_number(values[0])
            actual_num = _parse_number(values[1])
            is_integer = (expected["kind"] == "number") & values[0].rlike(
                rf"\A{JSON_INTEGER}\z"
            )
            is_close = F.abs(actual_num - expected_num) < NUMBER_TOLERANCE
            numbers_match = F.when(
                is_integer, actual_num - actual_num % 1 == expected_num
            ).otherwise(is_close)
            return F.coalesce(numbers_match, F.lower(values[0]) == F.lower(values[1]))

        values = F.array(
            *(
                trim_whitespace(null_to_empty(field["value"]))
                for field in (expected, actual)
            )
        )
        return (expected["name"] == actual["name"]) & let(values, compare_values)

    matched = F.filter(
        expected_fields,
        lambda field: F.exists(parsed_fields, lambda actual: is_match(field, actual)),
    )
    return safe_divide(F.array_size(matched), F.array_size(expected_fields), 0.0)
