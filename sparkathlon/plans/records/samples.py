"""Queries on structured-output samples: record serialization, and reply truncation and parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.json_text import parse_object_fields
from sparkathlon.functions.record_reading import with_parsed_records
from sparkathlon.functions.record_writing import FORMATS, serialize_record
from sparkathlon.functions.text import (
    truncate_after_stop,
    truncate_before_stops,
    trim_whitespace,
)
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.runtime import spread
from sparkathlon.sources.tables import load_table

# The stop sequence for each format, and the chat turn markers that end a reply in any format.
STOP_SEQUENCES = {
    "json": "}",
    "yaml": "\n<|",
    "xml": "</record>",
    "csv": "\n<|",
    "toml": "\n<|",
}
TURN_MARKERS = ("<|user|>", "<|assistant|>")
ROLE_WORDS = ("user", "assistant")


def truncate_reply(reply: ColumnOrName, format_name: ColumnOrName) -> Column:
    """Remove any trailing text that the model generated after the end of its answer."""
    truncated_by_format = (
        F.when(
            as_column(format_name) == name,
            truncate_after_stop(reply, [stop, *TURN_MARKERS]),
        )
        for name, stop in STOP_SEQUENCES.items()
    )
    return trim_whitespace(
        truncate_before_stops(F.coalesce(*truncated_by_format, reply), ROLE_WORDS)
    )


def reply_stop_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate each raw reply at its format's stop sequences and at role words, and count the characters removed."""
    truncated = load_table(spark, tables_dir, "format_samples").withColumn(
        "reply", truncate_reply("model_text", "format_name")
    )
    return truncated.select(
        "sample_id",
        "reply",
        (F.length("model_text") - F.length("reply")).alias("removed_chars"),
    )


def record_rendering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize each flat record of strings and numbers to every supported format except the requested one."""
    samples = spread(load_table(spark, tables_dir, "format_samples"), "sample_id")
    records = with_columns_evaluated_once(
        samples, {"fields": parse_object_fields("field_json")}
    )
    flat_records = records.filter(
        (F.size("fields") > 0) & ~F.array_contains("fields.kind", "other")
    )
    exploded = flat_records.withColumn(
        "target_format",
        F.explode(F.array_remove(F.lit(list(FORMATS)), F.col("format_name"))),
    )
    return exploded.select(
        "sample_id",
        "target_format",
        serialize_record("fields", "target_format").alias("rendered"),
    )


def record_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each reply in its format and return its validity and, if valid, its field names and values sorted by name."""
    samples = spread(load_table(spark, tables_dir, "format_samples"), "sample_id")
    return with_parsed_records(samples, "fields", "model_text", "format_name").select(
        "sample_id",
        F.isnotnull("fields").alias("is_valid"),
        F.col("fields.name").alias("field_names"),
        F.col("fields.value").alias("field_values"),
    )
