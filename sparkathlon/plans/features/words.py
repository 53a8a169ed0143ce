"""Word features for an eye-tracking study, and quantile thresholding to account for skipped words."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag, is_finite
from sparkathlon.functions.text import (
    ASCII_PUNCTUATION,
    count_characters,
    first_match,
    escape_regex,
    null_to_empty,
)
from sparkathlon.functions.vectors import pad_or_truncate
from sparkathlon.operators.encoding import collect_alphabet, character_ids
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.quantiles import compute_group_quantiles
from sparkathlon.operators.scaling import sample_z_score
from sparkathlon.operators.statistics import compute_column_stats
from sparkathlon.plans.job import filter_splits
from sparkathlon.runtime import new_scratch_path, create_local_df
from sparkathlon.sources.delimited import write_csv
from sparkathlon.sources.tables import load_table

# Composite key of a reading session: one participant reading one text.
READING_KEY = ("split", "text_name", "participant_id")
# Vowels of the corpus language.
VOWELS = "aeiouăâî"
ENCODED_LENGTH = 47
THRESHOLD_TOLERANCE = 1e-9

_PAGE_AND_POSITION_PATTERN = r"(?:\A|_)([0-9]{1,9})_([0-9]{1,9})\z"


def word_shape() -> dict[str, Column]:
    """Build position and shape features. Null words are treated as empty; malformed IDs give a null page and position."""
    word = null_to_empty("word")
    punctuation = f"[{escape_regex(ASCII_PUNCTUATION)}]"
    vowel = f"[{VOWELS}{VOWELS.upper()}]"
    page, position = (
        first_match("word_id", _PAGE_AND_POSITION_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    return {
        "page": page,
        "place": position,
        "chars": F.length(word),
        "digits": count_characters(word, string.digits),
        "marks": count_characters(word, ASCII_PUNCTUATION),
        "ends_in_mark": word.rlike(rf"{punctuation}\z"),
        "capital_start": word.rlike(r"\A\p{Lu}"),
        "vowel_start": word.rlike(rf"\A{vowel}"),
        "vowel_end": word.rlike(rf"{vowel}{punctuation}?\z"),
        "is_link": word.startswith("https") | word.startswith("www"),
    }


def word_shape_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each word's position and shape features, with its length standardized using train statistics."""
    readings = load_table(spark, tables_dir, "word_readings")
    shape_columns = word_shape()
    (length_stats,) = compute_column_stats(
        filter_splits(readings, "train"), [shape_columns["chars"]]
    )
    features = readings.withColumns(shape_columns).select(
        "datapoint_id", *shape_columns
    )
    return features.withColumn("chars_scaled", sample_z_score("chars", length_stats))


def encode_characters(readings: DataFrame, vocabulary_dir: str) -> DataFrame:
    """Encode each word as a fixed-length, zero-padded array of character IDs; write the vocabulary to ``vocabulary_dir``."""
    alphabet = collect_alphabet(readings, "word", always="-")
    vocabulary = create_local_df(
        readings.sparkSession, enumerate(alphabet, 1), "char_id int, character string"
    )
    write_csv(vocabulary, vocabulary_dir)
    word = null_to_empty("word")
    return readings.select(
        "datapoint_id",
        pad_or_truncate(character_ids(word, alphabet), ENCODED_LENGTH).alias(
            "char_ids"
        ),
        (F.length(word) > ENCODED_LENGTH).alias("was_cut"),
    )


def character_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each word as input for a character-level neural network."""
    return encode_characters(
        load_table(spark, tables_dir, "word_readings"),
        new_scratch_path(spark, "alphabet"),
    )


def compute_skip_rate(train: DataFrame) -> float:
    """Return the fraction of words with zero reading time, macro-averaged over sessions, or 0 if there are no labels."""
    labelled = train.filter(is_finite("reading_ms"))
    skip_rates = labelled.groupBy(*READING_KEY).agg(
        F.avg(flag(F.col("reading_ms") == 0)).alias("share")
    )
    return skip_rates.agg(F.avg("share")).first()[0] or 0.0


def with_skip_threshold(
    readings: DataFrame, value_col: str, skip_rate: float
) -> DataFrame:
    """Add ``threshold``, each session's ``skip_rate`` quantile of ``value_col``, and the rate itself as ``zero_share``."""
    thresholds = compute_group_quantiles(
        readings, READING_KEY, value_col, {"threshold": skip_rate}
    )
    return lookup_join(readings, thresholds, READING_KEY).withColumn(
        "zero_share", F.lit(skip_rate)
    )


def reading_quantile_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero out reading times below a per-session quantile, using the train skip rate as the quantile level."""
    readings = load_table(spark, tables_dir, "word_readings").filter(
        is_finite("reading_ms")
    )
    with_threshold = with_skip_threshold(
        readings, "reading_ms", compute_skip_rate(filter_splits(readings, "train"))
    )
    adjusted_ms = F.when(
        F.col("reading_ms") < F.col("threshold") - THRESHOLD_TOLERANCE, 0.0
    ).otherwise(F.col("reading_ms"))
    return with_threshold.select(
        "datapoint_id", "zero_share", "threshold", adjusted_ms.alias("cut_ms")
    )
