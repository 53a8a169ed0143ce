"""Serialize flat records as JSON, YAML, XML, CSV or TOML.

A record is an array of fields, each a struct of ``name``, string ``value`` and ``kind``. Numbers are never quoted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.json_text import json_string
from sparkathlon.functions.numeric import recode

FORMATS = ("json", "yaml", "xml", "csv", "toml")


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _wrap(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _join_fields(
    fields: Column, separator: str, formatter: Callable[[Column], Column]
) -> Column:
    return F.array_join(F.transform(fields, formatter), separator)


def _escape_and_quote(text: Column) -> Column:
    return _wrap('"', _replace_all(text, ("\\", "\\\\"), ('"', '\\"')), '"')


def _format_key_values(
    fields: Column, kv_sep: str, separator: str, format_key: Callable, quote: Callable
) -> Column:
    def format_field(field: Column) -> Column:
        value = F.when(field["kind"] == "string", quote(field["value"])).otherwise(
            field["value"]
        )
        return F.concat(format_key(field["name"]), F.lit(kv_sep), value)

    return _join_fields(fields, separator, format_field)


def _to_json(fields: Column) -> Column:
    return _wrap(
        "{", _format_key_values(fields, ": ", ", ", json_string, json_string), "}"
    )


def _to_yaml(fields: Column, quote: Callable[[Column], Column]) -> Column:
    def quote_if_needed(text: Column) -> Column:
        return F.when(text.rlike(r"\A[A-Za-z0-9_@.+-]++\z"), text).otherwise(
            quote(text)
        )

    return _format_key_values(fields, ": ", "\n", as_column, quote_if_needed)


def _to_toml(fields: Column, quote: Callable[[Column], Column]) -> Column:
    return _format_key_values(fields, " = ", "\n", as_column, quote)


def _to_xml(fields: Column) -> Column:
    def format_element(field: Column) -> Column:
        content = _replace_all(
            field["value"], ("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")
        )
        return F.concat(
            _wrap("<", field["name"], ">"), content, _wrap("</", field["name"], ">")
        )

    return _wrap("<record>", _join_fields(fields, "", format_element), "</record>")


def _to_csv(fields: Column) -> Column:
    def quote(text: Column) -> Column:
        return F.when(
            text.rlike('[,"\r\n]'), _wrap('"', _replace_all(text, ('"', '""')), '"')
        ).otherwise(text)

    return F.concat(
        _join_fields(fields["name"], ",", quote),
        _wrap("\r\n", _join_fields(fields["value"], ",", quote), "\r"),
    )


def serialize_record(
    fields: ColumnOrName, format_name: ColumnOrName, escape_controls: bool = False
) -> Column:
    """Serialize the record in the given format. Return null for an unknown format.

    YAML and TOML strings escape only quotes and backslashes by default. Set ``escape_controls`` to also escape control
    characters such as newlines.
    """
    fields = as_column(fields)
    quote = json_string if escape_controls else _escape_and_quote
    serialized_by_format = {
        "json": _to_json(fields),
        "yaml": _to_yaml(fields, quote),
        "xml": _to_xml(fields),
        "csv": _to_csv(fields),
        "toml": _to_toml(fields, quote),
    }
    return recode(format_name, serialized_by_format)
