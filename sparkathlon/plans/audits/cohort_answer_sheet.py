"""Compare each test contact with the training cohort and write the results as an answer sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import band, format_decimal
from sparkathlon.operators.joins import lookup_join, with_cumulative_totals
from sparkathlon.operators.quantiles import quantiles
from sparkathlon.operators.reshape import nans_to_nulls
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import GLOBAL, build_row_answers, write_answers

SENIOR_AGE = 75
# Output decimal places by subtask ID. All other subtasks are written as integers.
DECIMALS = {3: 6, 5: 2, 6: 6}


def compute_cohort_answers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute three cohort-level answers and six comparisons per test contact, all unrounded."""
    housing_pct = 100 * F.count_if("housing") / F.count("*")
    by_age = train.groupBy("age").agg(
        F.count("*").alias("peers"), housing_pct.alias("housed")
    )
    debt = -F.col("balance")
    ranked_test, quartiles, by_age, cohort = run_concurrently(
        train.sparkSession,
        lambda: with_cumulative_totals(
            test.withColumn("debt", debt), "debt", train, debt, {"as_rich": F.lit(1)}
        ),
        lambda: quantiles(train, "balance", [0.25, 0.5, 0.75]),
        lambda: materialize(by_age),
        lambda: materialize(
            train.agg(
                F.count("*"),
                F.count_if(F.col("age") >= SENIOR_AGE),
                F.avg("duration_s"),
            )
        ),
    )
    cohort = cohort.toDF("contacts", "seniors", "mean_duration")
    per_contact = {
        4: F.zeroifnull("peers"),
        5: F.zeroifnull("housed"),
        6: F.abs(F.col("duration_s") - cohort.select("mean_duration").scalar()),
        7: F.zeroifnull("as_rich"),
        8: F.col("balance") > F.lit(quartiles[1]),
        9: (
            band("balance", quartiles, (1, 2, 3, 4), limit_in_lower=True)
            if None not in quartiles
            else F.lit(None)
        ),
    }
    summary = build_row_answers(
        cohort, F.lit(GLOBAL), dict(enumerate(cohort.columns, 1)), "double"
    )
    return summary.unionByName(
        build_row_answers(
            lookup_join(ranked_test, by_age, "age"), "contact_id", per_contact, "double"
        )
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the contact CSV splits and write ``answers``."""
    required_cols = ("contact_id", "age", "balance", "duration_s", "housing")
    contacts = nans_to_nulls(
        read_contest_splits(spark, input_dir, "bank_contacts", *required_cols)
    )
    answers = materialize(
        compute_cohort_answers(
            filter_splits(contacts, "train"), filter_splits(contacts, "test")
        )
    )
    decimal_cases = (
        F.when(F.col("subtaskID") == subtask, format_decimal("answer", n))
        for subtask, n in DECIMALS.items()
    )
    formatted = F.coalesce(
        *decimal_cases, F.col("answer").cast("bigint").cast("string")
    )
    write_answers(f"{output_dir}/answers", answers.withColumn("answer", formatted))
    return JobResult(answers.toDF("subtask_id", "datapoint_id", "answer"))


def cohort_answer_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return long-format answers: cohort size, senior count, mean call duration and per-contact comparisons."""
    return run_on_csv_splits(spark, tables_dir, "bank_contacts", run)
