"""Detect label leakage by finding test contacts that also appear in the labelled validation split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag
from sparkathlon.operators.joins import lookup_join
from sparkathlon.plans.job import JobResult, filter_splits, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import read_splits, write_csv
from sparkathlon.sources.tables import (
    CONTACT_CATEGORICAL_COLUMNS,
    CONTACT_NUMERIC_COLUMNS,
    SCHEMAS,
)

MATCH_COLUMNS = (
    *CONTACT_NUMERIC_COLUMNS,
    *CONTACT_CATEGORICAL_COLUMNS,
    "call_time",
    "lead_score",
)


def find_leaked_labels(
    test: DataFrame,
    labelled: DataFrame,
    key: str,
    match_cols: Sequence[str],
    label: str,
) -> DataFrame:
    """Return each test row's number of labelled matches on ``match_cols``, with the lowest matching key and its label.

    The join key is a single struct, so the comparison is null-safe. Labelled rows are deduplicated before the join.
    """
    join_key = F.struct(*match_cols).alias("content")
    deduplicated = labelled.groupBy(*match_cols).agg(
        F.count("*").alias("matches"),
        F.min(key).alias(f"matched_{key}"),
        F.min_by(label, key).alias(label),
    )
    deduplicated = materialize(
        deduplicated.select(join_key, "matches", f"matched_{key}", label)
    )
    joined = lookup_join(test.select(key, join_key), deduplicated, "content")
    return joined.select(
        key, F.zeroifnull("matches").alias("matches"), f"matched_{key}", label
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the validation and test contact CSV splits and write ``predictions`` and ``report.json``."""
    contacts = read_splits(spark, input_dir, SCHEMAS["bank_contacts"])
    test = filter_splits(contacts, "test")
    valid = filter_splits(contacts, "valid")
    leaks = materialize(
        find_leaked_labels(test, valid, "contact_id", MATCH_COLUMNS, "deposit")
    )
    write_csv(leaks.select("contact_id", "deposit"), f"{output_dir}/predictions")
    report = {"leaked_share": leaks.agg(F.avg(flag(F.col("matches") > 0))).first()[0]}
    return JobResult(leaks, report).reported(output_dir)


def leaked_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each test contact's number of validation matches, with the first match's ID and deposit label."""
    return run_on_csv_splits(spark, tables_dir, "bank_contacts", run)
