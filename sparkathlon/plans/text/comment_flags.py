"""Multi-label post moderation with one binary text classifier for each of the six flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
from sparkathlon.functions.numeric import flag, total
from sparkathlon.functions.text import word_tokens
from sparkathlon.functions.vectors import vector_to_text
from sparkathlon.learning.features import MultiHotEncoder
from sparkathlon.learning.supervised import Classifier, fit_classifier, logistic
from sparkathlon.operators.metrics import roc_auc
from sparkathlon.operators.reshape import name_at_index
from sparkathlon.plans.job import (
    JobResult,
    binary_label,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import map_concurrently, materialize
from sparkathlon.sources.answers import (
    build_row_answers,
    build_summary_answers,
    write_answers,
)
from sparkathlon.sources.tables import MODERATION_FLAGS


def count_flags(train: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """Return post counts by flag and by number of flags set."""
    is_flagged = {name: F.col(name) == 1 for name in MODERATION_FLAGS}
    groups = train.groupBy(total(map(flag, is_flagged.values())).alias("flags"))
    counts = groups.agg(
        F.count("*").alias("posts"),
        *(F.count_if(is_flagged[name]).alias(name) for name in is_flagged),
    )
    by_flag_count = {row.flags: row for row in counts.collect()}
    return (
        {name: sum(row[name] for row in by_flag_count.values()) for name in is_flagged},
        {
            str(n): by_flag_count[n].posts if n in by_flag_count else 0
            for n in range(len(is_flagged) + 1)
        },
    )


def with_flag_probabilities(posts: DataFrame) -> DataFrame:
    """Return held-out posts with the predicted probability (``chances``) and label (``truths``) of each flag.

    The per-flag models share one vocabulary.
    """
    encoder = MultiHotEncoder.fit(filter_splits(posts, "train"), F.col("words"))
    examples = materialize(encoder.encode(posts).drop("words"))

    def fit_flag_classifier(name: str) -> Classifier:
        estimator = logistic(penalty=1e-2, steps=20)
        return fit_classifier(
            filter_splits(examples, "train"), "post_id", binary_label(name), estimator
        )

    scored = held_out(examples)
    for name, model in zip(
        MODERATION_FLAGS,
        map_concurrently(posts.sparkSession, fit_flag_classifier, MODERATION_FLAGS),
    ):
        scored = model.with_chance_of(scored, f"{name}_chance")
    probabilities = F.array(*(f"{name}_chance" for name in MODERATION_FLAGS))
    return scored.select(
        "post_id",
        "split",
        probabilities.alias("chances"),
        F.array(*MODERATION_FLAGS).alias("truths"),
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the posts' CSV splits; write ``answers`` and ``report.json``."""
    words = F.array_distinct(word_tokens("body")).alias("words")
    posts = read_contest_splits(
        spark, input_dir, "posts", "post_id", words, *MODERATION_FLAGS
    )
    positives, by_flag_count = count_flags(filter_splits(posts, "train"))
    scored = materialize(with_flag_probabilities(posts))

    write_answers(
        f"{output_dir}/answers",
        build_summary_answers(spark, ((1, *answer) for answer in positives.items())),
        build_summary_answers(
            spark, ((2, *answer) for answer in by_flag_count.items())
        ),
        build_row_answers(
            filter_splits(scored, "test"),
            "post_id",
            {3: vector_to_text("chances", " ")},
        ),
    )
    rows = scored.select(
        "*", F.posexplode("chances").alias("place", "probability")
    ).select(
        "post_id",
        name_at_index(MODERATION_FLAGS, "place").alias("flag"),
        "split",
        constant(list(positives.values()), "array<bigint>")[F.col("place")].alias(
            "train_positives"
        ),
        "probability",
        F.get("truths", "place").alias("truth"),
    )
    auc_by_flag = dict(
        sorted(
            roc_auc(
                filter_splits(rows, "valid"), "truth", "probability", ["flag"]
            ).collect()
        )
    )
    report = {
        "train_positives": positives,
        "train_posts_by_flag_count": by_flag_count,
        "valid_auc": auc_by_flag,
    }
    return JobResult(rows.drop("truth"), report).reported(output_dir)


def comment_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per held-out post and flag, with the flag's training positive count and predicted probability."""
    return run_on_csv_splits(spark, tables_dir, "posts", run)
