"""Signal vs. jamming classification without position features: a text model trained on robust-fit inlier labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag, is_finite, quadratic_terms
from sparkathlon.functions.text import (
    all_matches,
    any_of_pattern,
    chunks,
    contains_any,
    null_to_empty,
)
from sparkathlon.learning.features import FeatureEncoder, list_tokens
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.operators.metrics import binary_confusion_counts, matthews_corrcoef
from sparkathlon.plans.features.readings import CHUNK_SIZES, NOISE_WORDS
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.plans.prediction.robust_surface import (
    SURFACE_COLUMNS,
    fit_energy_surface,
)
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import build_row_answers, write_answers

SIGNAL_TOLERANCE = 525.0


def sound_features() -> list[Column]:
    """Return the resonance text features: ``length``, ``is_noisy`` and ``pieces`` (noise word and chunk tokens)."""
    resonance_text = null_to_empty("resonance_str")
    noise_tokens = list_tokens(
        "noise", all_matches(resonance_text, any_of_pattern(NOISE_WORDS))
    )
    tokens = F.concat(
        noise_tokens,
        *(list_tokens("chunk", chunks(resonance_text, size)) for size in CHUNK_SIZES),
    )
    is_noisy = contains_any(resonance_text, NOISE_WORDS)
    return [
        F.length(resonance_text).alias("length"),
        is_noisy.alias("is_noisy"),
        tokens.alias("pieces"),
    ]


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor reading CSV splits and write ``answers`` and ``report.json``."""
    readings_df = read_contest_splits(
        spark,
        input_dir,
        "sensor_readings",
        "reading_id",
        *SURFACE_COLUMNS,
        *sound_features(),
    )
    train_df = filter_splits(readings_df, "train")
    (weights, predicted_energy), encoder = run_concurrently(
        spark,
        lambda: fit_energy_surface(
            train_df, quadratic_terms("sensor_x", "sensor_y"), SIGNAL_TOLERANCE
        ),
        lambda: FeatureEncoder.fit(
            train_df, ["flux_energy", "length", "is_noisy"], F.col("pieces")
        ),
    )
    can_label = (F.col("split") != "test") & is_finite(*SURFACE_COLUMNS)
    inlier_label = F.when(
        can_label,
        flag(F.abs(F.col("flux_energy") - predicted_energy) <= SIGNAL_TOLERANCE),
    )
    labelled_df = encoder.encode(readings_df.withColumn("on_surface", inlier_label))
    model = fit_classifier(
        filter_splits(labelled_df, "train"),
        "reading_id",
        "on_surface",
        logistic(penalty=1e-2),
    )
    scored_df = model.with_prediction(labelled_df, "predicted").fillna({"predicted": 0})
    scored_df = materialize(
        scored_df.select("reading_id", "split", "on_surface", "predicted")
    )

    write_answers(
        f"{output_dir}/answers",
        build_row_answers(
            filter_splits(scored_df, "test"), "reading_id", {1: "predicted"}
        ),
    )
    mcc_df = filter_splits(scored_df, "valid").agg(
        matthews_corrcoef(*binary_confusion_counts("on_surface", "predicted"))
    )
    return JobResult(
        scored_df, {"weights": weights, "valid_matthews": mcc_df.first()[0]}
    ).reported(output_dir)


def signal_inlier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reading's energy surface inlier label and the label predicted from its energy and resonance text."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
