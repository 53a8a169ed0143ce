"""Classify each video clip's action and camera from summary statistics of its joint trajectories."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import elementwise_mean
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.supervised import Classifier, fit_classifier, forest, logistic
from sparkathlon.operators.metrics import accuracy
from sparkathlon.operators.profiling import sequence_profile
from sparkathlon.operators.scaling import vector_z_scores
from sparkathlon.plans.job import JobResult, held_out, filter_splits, run_on_csv_splits
from sparkathlon.runtime import map_concurrently, materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.delimited import read_splits
from sparkathlon.sources.tables import JOINT_COLUMNS, SCHEMAS

STATISTICS = (
    "mean",
    "deviation",
    "minimum",
    "maximum",
    "value_count",
    "first_value",
    "last_value",
)
TARGETS = {"action": "action_class", "camera": "camera"}
ENSEMBLE = {
    "linear": lambda: logistic(penalty=1e-2),
    "forest": lambda: forest(trees=20, depth=6),
}


def summarise_clips(frames: DataFrame) -> DataFrame:
    """Aggregate deduplicated frames to one row per clip: frame count, first frame's split and labels, and ``statistics``."""
    frames = materialize(frames.distinct())
    first_frame = F.min_by(F.struct("split", *TARGETS.values()), "frame_number").alias(
        "first"
    )
    clips = (
        frames.groupBy("clip_id")
        .agg(first_frame, F.count("*").alias("frames"))
        .select("clip_id", "first.*", "frames")
    )
    joint_stats = F.collect_list(
        F.struct("column_name", F.array(*STATISTICS).alias("values"))
    )
    profiles_by_clip = sequence_profile(
        frames, "clip_id", "frame_number", JOINT_COLUMNS
    ).groupBy("clip_id")
    return clips.join(
        profiles_by_clip.agg(
            F.flatten(F.sort_array(joint_stats)["values"]).alias("statistics")
        ),
        "clip_id",
    )


def with_ensemble_prediction(
    clips: DataFrame, target: str, models: list[Classifier]
) -> DataFrame:
    """Add the models' mean class probabilities for ``target`` and the most probable class (soft voting)."""
    vote_columns = [f"{target}_vote_{index}" for index in range(len(models))]
    for vote_col, model in zip(vote_columns, models):
        clips = model.with_probabilities(clips, vote_col)
    averaged = clips.withColumn(
        f"{target}_probabilities", elementwise_mean(*vote_columns)
    )
    return averaged.withColumn(
        f"predicted_{target}", models[0].most_likely(f"{target}_probabilities")
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the clip frame CSV splits; write ``answers`` and ``report.json``."""
    clips = materialize(
        summarise_clips(read_splits(spark, input_dir, SCHEMAS["clip_frames"]))
    )
    num_features = len(JOINT_COLUMNS) * len(STATISTICS)
    clips = clips.select(
        "*",
        to_feature_vector(
            vector_z_scores(filter_splits(clips, "train"), "statistics", num_features),
            num_features,
        ),
    )

    def fit_model(model_key: tuple[str, str]) -> Classifier:
        target, learner = model_key
        return fit_classifier(
            filter_splits(clips, "train"),
            "clip_id",
            TARGETS[target],
            ENSEMBLE[learner](),
        )

    model_keys = list(product(TARGETS, ENSEMBLE))
    models = dict(zip(model_keys, map_concurrently(spark, fit_model, model_keys)))
    scored = held_out(clips)
    for target in TARGETS:
        scored = with_ensemble_prediction(
            scored, target, [models[target, learner] for learner in ENSEMBLE]
        )
    output_columns = (
        "clip_id",
        "split",
        "frames",
        "action_probabilities",
        "predicted_action",
        "predicted_camera",
    )
    scored = materialize(scored.select(*output_columns, *TARGETS.values()))

    answer_columns = {1: "frames", 2: "predicted_action", 3: "predicted_camera"}
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(filter_splits(scored, "test"), "clip_id", answer_columns),
    )
    accuracies = (
        accuracy(label, f"predicted_{target}").alias(target)
        for target, label in TARGETS.items()
    )
    report = {
        "valid_accuracy": filter_splits(scored, "valid")
        .agg(*accuracies)
        .first()
        .asDict()
    }
    return JobResult(scored.select(*output_columns), report).reported(output_dir)


def clip_action_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each validation and test clip's frame count, with its action and camera predicted by a two-model ensemble."""
    return run_on_csv_splits(spark, tables_dir, "clip_frames", run)
