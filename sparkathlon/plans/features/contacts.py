"""Feature scaling, categorical encoding and rule-based features for marketing campaign contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import (
    log_scale,
    nan_to_null,
    safe_divide,
    replace_value,
    row_sum,
    rule_score,
)
from sparkathlon.functions.times import hour_bucket, parse_time_of_day
from sparkathlon.operators.encoding import encode_classes
from sparkathlon.operators.scaling import sample_z_score, z_score, min_max_scale
from sparkathlon.operators.statistics import compute_column_stats
from sparkathlon.plans.job import filter_splits
from sparkathlon.sources.tables import load_table

PROMISING_SCORE_THRESHOLD = 3
MIN_CONTACTS_PER_JOB = 31


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale balance three ways using train statistics, take the log and square root of duration, and shift age to start at 0."""
    contacts = load_table(spark, tables_dir, "bank_contacts")
    balance = nan_to_null("balance")
    duration = F.col("duration_s")
    balance_stats, age_stats = compute_column_stats(
        contacts, [F.when(F.col("split") == "train", balance), "age"]
    )
    return contacts.select(
        "contact_id",
        z_score(balance, balance_stats).alias("balance_z"),
        sample_z_score(balance, balance_stats).alias("balance_z_sample"),
        min_max_scale(balance, balance_stats).alias("balance_unit"),
        log_scale(duration).alias("duration_log"),
        F.when(duration >= 0, F.sqrt(duration)).alias("duration_root"),
        (F.col("age") - F.lit(age_stats.minimum)).cast("int").alias("age_shifted"),
    )


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return three label encodings and a class weight for each job category with enough training rows."""
    train = filter_splits(load_table(spark, tables_dir, "bank_contacts"), "train")
    return encode_classes(
        train, "job", "contact_id", MIN_CONTACTS_PER_JOB
    ).withColumnRenamed("rows", "contacts")


def contact_rule_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute call totals and ratios, a rule-based lead score, and start and end hour buckets for each contact."""
    total_calls = row_sum(F.col("campaign_calls").cast("long"), "earlier_calls")
    score = rule_score(
        (F.col("duration_s") > 300, 2),
        (F.col("earlier_calls") > 0, 2),
        (nan_to_null("balance") > 1500, 1),
        (F.col("age") >= 60, 1),
        (F.col("housing"), -1),
    )
    start_minute = parse_time_of_day("call_time")
    return load_table(spark, tables_dir, "bank_contacts").select(
        "contact_id",
        total_calls.alias("total_calls"),
        safe_divide("duration_s", total_calls).alias("seconds_per_call"),
        replace_value("contact_kind", "unknown", "cellular").alias("channel"),
        score.alias("rule_score"),
        (score >= PROMISING_SCORE_THRESHOLD).alias("promising"),
        start_minute.alias("start_minute"),
        hour_bucket(start_minute).alias("start_bucket"),
        hour_bucket(start_minute + F.floor(F.col("duration_s") / 60)).alias(
            "end_bucket"
        ),
    )
