"""Strict JSON parsing for string columns.

``from_json`` ignores trailing content after the first value, accepts single quotes and reformats numbers. These
functions accept only well-formed JSON and return null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, let

JSON_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
JSON_NUMBER = rf"{JSON_INTEGER}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Matches the contents of a double-quoted string with backslash escapes.
QUOTED_BODY = r'(?:[^"\\]++|\\.)*+'

_WHITESPACE = r"[ \t\r\n]*+"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _array_pattern(item: str) -> str:
    return rf"\[{_WHITESPACE}(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)?+\]"


def _parse_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(
        as_column(text).rlike(rf"\A{_WHITESPACE}{pattern}{_WHITESPACE}\z"),
        F.from_json(text, data_type),
    )


def number_list(text: ColumnOrName) -> Column:
    """Parse a JSON array of numbers as doubles."""
    return _parse_if_matches(text, _array_pattern(JSON_NUMBER), "array<double>")


def integer_list(text: ColumnOrName) -> Column:
    """Parse a JSON array of integers as bigints."""
    return _parse_if_matches(text, _array_pattern(JSON_INTEGER), "array<bigint>")


def number_table(text: ColumnOrName, width: int) -> Column:
    """Parse a JSON array of arrays with ``width`` numbers each."""
    row = rf"\[{_WHITESPACE}{JSON_NUMBER}{_WHITESPACE}(?:,{_WHITESPACE}{JSON_NUMBER}{_WHITESPACE}){{{width - 1}}}\]"
    return _parse_if_matches(text, _array_pattern(row), "array<array<double>>")


def is_single_json_value(text: ColumnOrName) -> Column:
    """Check that the text is one JSON value with no trailing content: only then does it parse as one array element."""
    length, padded_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return (length == 1) & (padded_length == 2)


def parse_object_array(text: ColumnOrName) -> Column:
    """Parse a JSON array of objects as an array of variants."""

    def validate_objects(items: Column) -> Column:
        return F.when(
            F.forall(
                items, lambda item: F.schema_of_variant(item).startswith("OBJECT")
            ),
            items,
        )

    is_array = as_column(text).rlike(rf"\A{_WHITESPACE}\[") & is_single_json_value(text)
    return F.when(
        is_array,
        let(
            F.from_json(text, "array<variant>", _STRICT_JSON_OPTIONS), validate_objects
        ),
    )


def get_int_field(variant: ColumnOrName, name: str) -> Column:
    """Extract an object field as an int, or null unless it is an integer literal within the int range."""
    field = F.try_variant_get(variant, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", field.try_cast("int"))


def parse_object_fields(text: ColumnOrName) -> Column:
    """Parse a JSON object into ordered structs of ``name``, string ``value`` and ``kind`` (string, number or other).

    Numbers keep their original formatting. To preserve it, the object is parsed a second time with each number n
    tagged as the string "n|" and each string s as "|s".
    """
    tagged_text = F.regexp_replace(
        text, f'"({QUOTED_BODY})"|({JSON_NUMBER})', '"$2|$1"'
    )

    def build_field(entry: Column, tagged: Column) -> Column:
        kind = (
            F.when(tagged.startswith("|"), "string")
            .when(tagged.endswith("|"), "number")
            .otherwise("other")
        )
        value = F.when(kind == "number", F.rtrim(tagged, F.lit("|"))).otherwise(
            entry["value"]
        )
        return F.struct(
            entry["key"].alias("name"), value.alias("value"), kind.alias("kind")
        )

    plain_map, tagged_map = (
        F.from_json(s, "map<string,string>", _STRICT_JSON_OPTIONS)
        for s in (text, tagged_text)
    )
    is_object = as_column(text).rlike(rf"\A{_WHITESPACE}\{{") & is_single_json_value(
        text
    )
    return F.when(
        is_object,
        F.zip_with(F.map_entries(plain_map), F.map_values(tagged_map), build_field),
    )


def json_string(text: ColumnOrName) -> Column:
    """Encode the text as a JSON string, leaving non-ASCII characters unescaped."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unescape_json_string(quoted: Column) -> Column:
    """Decode a double-quoted JSON string. Return null if it contains an invalid escape sequence."""
    json_array = F.concat(F.lit("["), quoted, F.lit("]"))
    return F.get(
        F.from_json(json_array, "array<string>", {"allowUnquotedControlChars": "true"}),
        0,
    )
