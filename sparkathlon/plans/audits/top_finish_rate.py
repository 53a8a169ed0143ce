"""Score upcoming contest entries by each entrant's historical rate of top finishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import read_csv, write_csv

HISTORY_SCHEMA = "contest bigint, entrant bigint, score double"
ENTRY_SCHEMA = "contest bigint, entrant bigint"
TOP_PERCENT = 3
NO_HISTORY_SENTINEL = -1.0


def compute_top_finish_rates(history: DataFrame) -> DataFrame:
    """Compute each entrant's contest count (``past_contests``) and top-finish rate (``top_share``).

    Ties share the better rank, so a top finish is any score at or above the lowest one in the top ``TOP_PERCENT``%.
    """
    ranked = with_row_number(
        history, "place", [-F.col("score"), "entrant"], ["contest"], size="entrants"
    )
    top = ranked.filter(100 * F.col("place") <= TOP_PERCENT * F.col("entrants"))
    with_cutoff = lookup_join(
        history,
        materialize(top.groupBy("contest").agg(F.min("score").alias("needed"))),
        "contest",
    )
    return with_cutoff.groupBy("entrant").agg(
        F.count("*").alias("past_contests"),
        F.avg(flag(F.col("score") >= F.col("needed"))).alias("top_share"),
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``history`` (Parquet, one score per contest and entrant) and ``entries`` (CSV); write ``predictions``."""
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{input_dir}/history")
    entries = read_csv(spark, f"{input_dir}/entries", ENTRY_SCHEMA, line_breaks=False)
    scored = lookup_join(
        entries, materialize(compute_top_finish_rates(history)), "entrant"
    ).select(
        F.concat_ws("_", "contest", "entrant").alias("entry_key"),
        F.zeroifnull("past_contests").alias("past_contests"),
        F.coalesce("top_share", F.lit(NO_HISTORY_SENTINEL)).alias("pred_score"),
    )
    scored = materialize(scored)
    write_csv(scored.drop("past_contests"), f"{output_dir}/predictions")
    return JobResult(scored)
