"""End-to-end tabular competition pipeline: two summary answers, deposit prediction and two-group test segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_below_line
from sparkathlon.functions.times import parse_time_of_day
from sparkathlon.learning.features import FeatureEncoder, category_tokens
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.operators.metrics import classification_summary
from sparkathlon.operators.moments import PrincipalComponents, vector_moments
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.operators.statistics import get_nth_ranked_value
from sparkathlon.plans.job import (
    JobResult,
    binary_label,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import (
    GLOBAL,
    build_row_answers,
    build_summary_answers,
    write_answers,
)
from sparkathlon.sources.tables import (
    CONTACT_CATEGORICAL_COLUMNS,
    CONTACT_NUMERIC_COLUMNS,
)

# Linear decision boundary between the two groups, in the space of the first two principal components.
BOUNDARY_SLOPE = 10.0
BOUNDARY_INTERCEPT = -1.0


def decision_boundary_side(test_df: DataFrame, scaler: Standardiser) -> Column:
    """Return which side of the decision boundary a contact falls on, using a 2D PCA fitted on the test set."""
    z_scores = (
        scaler.scaled(name) if scaler.stats[name].deviation else F.lit(0.0)
        for name in CONTACT_NUMERIC_COLUMNS
    )
    features = F.array(*z_scores)
    projection = PrincipalComponents.of(
        vector_moments(test_df, features, len(CONTACT_NUMERIC_COLUMNS)), 2
    ).project(features)
    return is_below_line(
        projection[0], projection[1], BOUNDARY_SLOPE, BOUNDARY_INTERCEPT
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the bank contact CSV splits and write ``answers`` and ``report.json``."""
    feature_cols = (
        *CONTACT_NUMERIC_COLUMNS,
        *CONTACT_CATEGORICAL_COLUMNS,
        parse_time_of_day("call_time").alias("call_minute"),
    )
    contacts_df = read_contest_splits(
        spark, input_dir, "bank_contacts", "contact_id", *feature_cols, "deposit"
    )
    train_df = filter_splits(contacts_df, "train")
    encoder, top_job, second_month = run_concurrently(
        spark,
        lambda: FeatureEncoder.fit(
            train_df,
            [*CONTACT_NUMERIC_COLUMNS, "call_minute"],
            category_tokens(CONTACT_CATEGORICAL_COLUMNS),
        ),
        lambda: get_nth_ranked_value(train_df, "job", F.avg("deposit")),
        lambda: get_nth_ranked_value(
            train_df.filter(F.col("contact_kind") == "telephone"),
            "contact_month",
            F.count("*"),
            place=2,
        ),
    )
    model = fit_classifier(
        encoder.encode(train_df),
        "contact_id",
        binary_label("deposit"),
        logistic(),
        balanced=True,
    )
    side = F.when(
        F.col("split") == "test",
        decision_boundary_side(filter_splits(contacts_df, "test"), encoder.numbers),
    )
    scored_df = model.with_prediction(
        encoder.encode(held_out(contacts_df)), "predicted"
    ).select(
        "contact_id",
        "split",
        F.lit(top_job).cast("string").alias("top_job"),
        F.lit(second_month).cast("string").alias("second_month"),
        F.zeroifnull("predicted").alias("predicted"),
        side.alias("side"),
        binary_label("deposit").alias("deposit"),
    )
    scored_df = materialize(scored_df)

    write_answers(
        f"{output_dir}/answers",
        build_summary_answers(spark, [(1, GLOBAL, top_job), (2, GLOBAL, second_month)]),
        build_row_answers(
            filter_splits(scored_df, "test"), "contact_id", {3: "predicted", 4: "side"}
        ),
    )
    report = {
        "valid": classification_summary(
            filter_splits(scored_df, "valid"), "deposit", "predicted"
        )
    }
    return JobResult(scored_df.drop("deposit"), report).reported(output_dir)


def deposit_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return both summary answers and the deposit prediction for each validation or test contact.

    Test rows also include their side of the decision boundary.
    """
    return run_on_csv_splits(spark, tables_dir, "bank_contacts", run)
