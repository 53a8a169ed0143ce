"""Build and write long-format contest submissions: ``subtaskID``, ``datapointID``, ``answer``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.runtime import materialize, create_local_df
from sparkathlon.sources.delimited import write_csv, write_quoted_csv

ANSWER_SCHEMA = "subtaskID int, datapointID string, answer string"
ANSWER_KEY = ("subtaskID", "datapointID")
# The datapointID used for table-level answers.
GLOBAL = "GLOBAL"


def build_row_answers(
    df: DataFrame,
    datapoint_col: ColumnOrName,
    answers: Mapping[int, ColumnOrName],
    answer_type: str = "string",
) -> DataFrame:
    """Unpivot the answer columns into one row per input row and subtask, in a single scan."""
    answer_structs = (
        F.struct(
            F.lit(subtask).alias("subtaskID"),
            as_column(answer).cast(answer_type).alias("answer"),
        )
        for subtask, answer in answers.items()
    )
    long_df = df.select(
        as_column(datapoint_col).cast("string").alias("datapointID"),
        F.inline(F.array(*answer_structs)),
    )
    return long_df.select(*ANSWER_KEY, "answer")


def build_summary_answers(
    spark: SparkSession, answers: Iterable[tuple[int, str, object]]
) -> DataFrame:
    """Build a small answer DataFrame from (subtask, datapoint, value) tuples."""
    rows = (
        (subtask, datapoint, None if value is None else str(value))
        for subtask, datapoint, value in answers
    )
    return create_local_df(spark, rows, ANSWER_SCHEMA)


def write_answers(folder: str, *dfs: DataFrame, quote_all: bool = False) -> None:
    """Union the answers and write them as CSV, sorted by subtask and datapoint. Numeric IDs sort numerically."""
    answers_df = reduce(DataFrame.unionByName, dfs)
    sorted_df = answers_df.orderBy(
        "subtaskID", F.col("datapointID").try_cast("bigint"), "datapointID"
    )
    (write_quoted_csv if quote_all else write_csv)(sorted_df, folder)


def fill_template(template_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Join answers onto the template. Raise ValueError unless every template row matches exactly one answer."""
    grouped_df = answers_df.groupBy(*ANSWER_KEY).agg(
        F.count("*").alias("offers"), F.min("answer").alias("answer")
    )
    joined_df = materialize(
        template_df.select(*ANSWER_KEY).join(grouped_df, list(ANSWER_KEY), "left")
    )
    invalid_df = joined_df.filter(~F.col("offers").eqNullSafe(1))
    invalid_count, example = invalid_df.agg(
        F.count("*"), F.min(F.struct(*ANSWER_KEY))
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} template rows do not get exactly one answer, for example {tuple(example)}"
        )
    return joined_df.drop("offers")
