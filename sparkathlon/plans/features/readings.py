"""Features from the text fields of sensor readings: timestamps, logs, resonance strings and control programs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions import times
from sparkathlon.functions.numeric import cyclical_encode, safe_divide
from sparkathlon.functions.text import (
    all_matches,
    chunks,
    contains_any,
    drop_words_with_prefix,
    null_to_empty,
    split_at_keywords,
    strip_brackets,
)
from sparkathlon.operators.joins import lookup_join, with_group_totals
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import load_table

TIME_ORIGIN = "2010-01-01 00:00:00"
HOST_PREFIX = "srv_"
# Noise tokens that appear in the resonance string of a jammed probe.
NOISE_WORDS = ("echo", "fail", "kzz", "void", "bzz", "err", "null", "zrr")
CHUNK_SIZES = (1, 2, 3, 4)

_OPERATION_PATTERN = r"\A\s*+OP\S*+(?:\s++-?[0-9]{1,9}+)*+\s*+\z"


def clean_title() -> Column:
    """Return the lowercased alert title with hostnames removed."""
    return F.lower(drop_words_with_prefix("alert_title", HOST_PREFIX))


def clean_log() -> Column:
    """Return the lowercased system log as a single line with bracketed tags removed."""
    return F.lower(strip_brackets(F.replace("system_log", F.lit("\n"), F.lit(" "))))


def log_text_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip hostnames and tags from alert titles and logs so that a model does not overfit to them."""
    readings = load_table(spark, tables_dir, "sensor_readings")
    return readings.select(
        "reading_id", clean_title().alias("clean_title"), clean_log().alias("clean_log")
    )


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive calendar fields, seasons and a cyclical time-of-day encoding; all are null for unparseable timestamps."""
    readings = load_table(spark, tables_dir, "sensor_readings").withColumn(
        "logged_time", times.parse_timestamp("logged_at")
    )
    day_sin, day_cos = cyclical_encode(
        times.minute_of_day("logged_time"), times.MINUTES_PER_DAY
    )
    return readings.select(
        "reading_id",
        "logged_time",
        times.time_parts("logged_time").alias("time_parts"),
        times.seconds_since("logged_time", TIME_ORIGIN).alias("seconds_since"),
        times.season_of_month("logged_time").alias("month_season"),
        times.season_of_day("logged_time").alias("day_season"),
        F.round(day_sin, 9).alias("day_sin"),
        F.round(day_cos, 9).alias("day_cos"),
    )


def keyword_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize undelimited resonance strings by splitting at noise words, and into chunks of one to four characters."""
    resonance = null_to_empty("resonance_str")
    return load_table(spark, tables_dir, "sensor_readings").select(
        "reading_id",
        F.array_join(split_at_keywords(resonance, NOISE_WORDS), " ").alias("segmented"),
        (~contains_any(resonance, NOISE_WORDS)).alias("no_keyword"),
        F.array(
            *(F.array_join(chunks(resonance, size), " ") for size in CHUNK_SIZES)
        ).alias("chunks"),
    )


def extract_program_features(
    programs: DataFrame, key_col: str, program_col: str
) -> DataFrame:
    """Explode each ';'-separated program into one row per valid operation. Malformed segments leave gaps in ``position``."""
    segments = programs.select(
        key_col, F.posexplode(F.split(program_col, ";")).alias("position", "piece")
    )
    tokenized = segments.filter(F.col("piece").rlike(_OPERATION_PATTERN)).withColumn(
        "parts", all_matches("piece", r"\S++")
    )
    operands = (
        F.slice("parts", 2, F.size("parts")).cast("array<int>").cast("array<double>")
    )
    operations = tokenized.select(
        key_col,
        "position",
        F.col("parts")[0].alias("opcode"),
        operands.alias("operands"),
    )
    operations = operations.withColumn("arity", F.size("operands"))

    signatures = operations.select(
        "opcode", "arity", F.concat_ws("_", "opcode", "arity").alias("operation_name")
    ).distinct()
    signatures = materialize(
        with_row_number(
            materialize(signatures), "operation_code", ["operation_name"], start=0
        )
    )
    signatures = with_group_totals(
        signatures,
        ["opcode"],
        F.sort_array(F.collect_set("arity")).alias("known_arities"),
    )
    return lookup_join(
        operations, materialize(signatures), ["opcode", "arity"], "inner"
    ).select(
        key_col,
        "position",
        "operation_name",
        F.col("operation_code").cast("int"),
        F.concat(
            "operands",
            F.transform(
                "operands", lambda operand: safe_divide(F.lit(1), operand, 0.0)
            ),
        ).alias("features"),
        "known_arities",
    )


def program_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse control programs into label-encoded operations with their operands, reciprocals and observed arities."""
    return extract_program_features(
        load_table(spark, tables_dir, "sensor_readings"),
        "reading_id",
        "control_program",
    )
