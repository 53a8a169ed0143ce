"""Per-word reading time prediction for unseen texts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.text import count_characters, null_to_empty
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.supervised import fit_regressor, forest_regressor
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.metrics import correlation_blend
from sparkathlon.plans.features.words import (
    READING_KEY,
    VOWELS,
    compute_skip_rate,
    with_skip_threshold,
    word_shape,
)
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers

NEIGHBOUR_OFFSETS = {"previous_chars": -1, "next_chars": 1}
# A sentinel outside the range of real counts lets the trees split missing values into their own branch.
MISSING_SENTINEL = -1.0

_WORD_POSITION_KEY = ["text_name", "page", "place"]


def with_neighbour_lengths(words_df: DataFrame) -> DataFrame:
    """Add the lengths of the previous and next words, joining on position to avoid a window over a long text."""
    lengths_df = (
        words_df.dropna(subset=_WORD_POSITION_KEY)
        .groupBy(*_WORD_POSITION_KEY)
        .agg(F.max("chars").alias("chars"))
    )
    exploded_df = lengths_df.withColumn(
        "offset", F.explode(F.lit(list(NEIGHBOUR_OFFSETS.values())))
    )
    offset_col = F.col("offset")
    agg_exprs = (
        F.max(F.when(offset_col == offset, F.col("chars"))).alias(name)
        for name, offset in NEIGHBOUR_OFFSETS.items()
    )
    neighbours_df = (
        exploded_df.withColumn("place", F.col("place") - offset_col)
        .groupBy(*_WORD_POSITION_KEY)
        .agg(*agg_exprs)
    )
    return lookup_join(words_df, materialize(neighbours_df), _WORD_POSITION_KEY)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the word CSV splits and write ``model``, ``answers`` and ``report.json``. No text spans multiple splits."""
    word = null_to_empty("word")
    feature_exprs = word_shape() | {
        "vowels": count_characters(word, VOWELS),
        "accents": F.octet_length(word) - F.length(word),
    }
    passthrough_cols = ("datapoint_id", "text_name", "participant_id", "reading_ms")
    words_df = read_contest_splits(
        spark,
        input_dir,
        "word_readings",
        *passthrough_cols,
        *(feature_exprs[name].alias(name) for name in feature_exprs),
    )
    feature_cols = [
        F.coalesce(F.col(name).cast("double"), F.lit(MISSING_SENTINEL))
        for name in (*feature_exprs, *NEIGHBOUR_OFFSETS)
    ]
    examples_df = materialize(
        with_neighbour_lengths(words_df).select(
            "split",
            *passthrough_cols,
            to_feature_vector(F.array(*feature_cols), len(feature_cols)),
        )
    )

    train_df = filter_splits(examples_df, "train")
    model_dir = f"{output_dir}/model"
    fit_regressor(
        train_df, "datapoint_id", "reading_ms", forest_regressor(), "raw_ms"
    ).save(model_dir)
    raw_predictions_df = (
        PipelineModel.load(model_dir)
        .transform(held_out(examples_df))
        .select("split", *passthrough_cols, "raw_ms")
    )
    with_threshold_df = with_skip_threshold(
        materialize(raw_predictions_df), "raw_ms", compute_skip_rate(train_df)
    )
    prediction = F.when(F.col("raw_ms") < F.col("threshold"), 0.0).otherwise(
        F.col("raw_ms")
    )
    scored_df = materialize(with_threshold_df.withColumn("predicted_ms", prediction))

    write_answers(
        f"{output_dir}/answers",
        build_row_answers(
            filter_splits(scored_df, "test"), "datapoint_id", {1: "predicted_ms"}
        ),
    )
    metrics_df = (
        filter_splits(scored_df, "valid")
        .filter(is_finite("reading_ms"))
        .agg(
            F.count_distinct("text_name").alias("texts"),
            correlation_blend("reading_ms", "predicted_ms").alias("score"),
        )
    )
    result_df = scored_df.select(
        "datapoint_id", *READING_KEY, "zero_share", "raw_ms", "predicted_ms"
    )
    return JobResult(result_df, {"valid": metrics_df.first().asDict()}).reported(
        output_dir
    )


def reading_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and thresholded reading time predictions for each validation or test word.

    Thresholding sets the lowest predictions to zero (skipped) to match the skip rate in the training set.
    """
    return run_on_csv_splits(spark, tables_dir, "word_readings", run)
