"""Next-frame joint motion forecasting with one multi-output boosted tree model for all six coordinates."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.vectors import dot, vector_to_text
from sparkathlon.learning.boosting import BoostingParams, fit_boosted_trees
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import JOINT_COLUMNS

FRAME_KEY = ("clip_id", "frame_number")
HISTORY_FRAMES = 3
FRAMES_PER_CHUNK = 4_096


def _subtract_poses(left: Column, right: Column) -> Column:
    return F.array(*(left[i] - right[i] for i in range(len(JOINT_COLUMNS))))


def build_motion_examples(
    frames_df: DataFrame, stretch_frames: int = FRAMES_PER_CHUNK
) -> DataFrame:
    """Build one example for each complete frame that directly follows three other complete frames.

    ``inputs`` holds the lagged poses and their deltas, and ``label`` holds the frame's delta from the previous pose.
    Duplicate frames are dropped. To bound the window partition size for clips of any length, each clip is split into
    chunks of ``stretch_frames`` frames, and each chunk also receives the preceding frames needed for its lags.
    """
    frame_number = F.col("frame_number").cast("long")
    own_chunk, lookahead_chunk = (
        F.floor(position / stretch_frames)
        for position in (frame_number, frame_number + HISTORY_FRAMES)
    )
    poses_df = frames_df.filter(is_finite(*JOINT_COLUMNS)).select(
        *FRAME_KEY, "split", F.array(*JOINT_COLUMNS).alias("pose")
    )
    chunked_df = poses_df.withColumn(
        "stretch", F.explode(F.sequence(own_chunk, lookahead_chunk))
    ).repartition("clip_id", "stretch")
    window = Window.partitionBy("clip_id", "stretch").orderBy("frame_number")
    lag_exprs = {
        f"back{offset}": F.lag("pose", offset).over(window)
        for offset in range(HISTORY_FRAMES, 0, -1)
    }
    lagged_df = chunked_df.distinct().withColumns(
        lag_exprs
        | {"reach": frame_number - F.lag(frame_number, HISTORY_FRAMES).over(window)}
    )
    history = list(map(F.col, lag_exprs))
    features = F.concat(
        *history,
        *(_subtract_poses(after, before) for before, after in pairwise(history)),
    )
    examples_df = lagged_df.filter(
        (F.col("stretch") == own_chunk) & (F.col("reach") == HISTORY_FRAMES)
    )
    return examples_df.select(
        *FRAME_KEY,
        "split",
        features.alias("inputs"),
        _subtract_poses(F.col("pose"), history[-1]).alias("label"),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trees: int = 200,
    depth: int = 2,
) -> JobResult:
    """Read the frame CSV splits and write the test frames' predicted deltas to ``answers``, plus ``report.json``."""
    frame_id = F.concat_ws("_", *FRAME_KEY)
    examples_df = materialize(
        build_motion_examples(
            read_contest_splits(
                spark, input_dir, "clip_frames", *FRAME_KEY, *JOINT_COLUMNS
            )
        )
    )
    train_df = filter_splits(examples_df, "train").withColumns(
        {"key": frame_id, "is_valid": F.lit(False)}
    )
    model = fit_boosted_trees(
        train_df,
        "key",
        BoostingParams("squared", trees, depth, rate=0.3),
        len(JOINT_COLUMNS),
    )
    forecasts_df = materialize(
        held_out(examples_df)
        .withColumn("predicted", model.predict("inputs"))
        .drop("inputs")
    )

    result_df = forecasts_df.select(
        *FRAME_KEY,
        "split",
        "predicted",
        vector_to_text("predicted", ";").alias("answer"),
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(filter_splits(result_df, "test"), frame_id, {1: "answer"}),
    )
    residuals = {
        "valid_rmse": _subtract_poses(F.col("label"), F.col("predicted")),
        "valid_rmse_of_standing_still": F.col("label"),
    }
    rmse_exprs = (
        F.sqrt(F.avg(dot(residual, residual)) / len(JOINT_COLUMNS)).alias(name)
        for name, residual in residuals.items()
    )
    report = {
        "trees": len(model.trees),
        **filter_splits(forecasts_df, "valid").agg(*rmse_exprs).first().asDict(),
    }
    return JobResult(result_df, report).reported(output_dir)


def motion_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six predicted coordinate deltas for each validation or test frame with three preceding frames."""
    return run_on_csv_splits(spark, tables_dir, "clip_frames", run)
