"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.llm.words import WORD_PATTERN
from sparkathlon.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row version key group spans cut size rate copies place rank slots found features is_trusted a.b".split()


def get_test_tables_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_test_table(name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_test_tables_dir()}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(seed: int, num_words: int) -> str:
    """Generate seeded random text in which about a third of the words are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice("the of and to in is that it was for".split())
        return "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(3, 9)))

    return " ".join(generate_word() for _ in range(num_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions in operators."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
