"""Pipeline from raw documents to packed training sequences: filter, remove boilerplate, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns. Handling of null
texts and ids, duplicate rows, empty tables and extra columns is documented by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.llm.frames import (
    ROW_COL,
    repartition_small_scan,
    materialize,
    unpack_row,
    pack_row,
)
from sparkathlon.llm.line_dedup import drop_recurring_lines
from sparkathlon.llm.mixing import cyclic_weights, mix_documents
from sparkathlon.llm.packing import pack_pieces
from sparkathlon.llm.quality_rules import apply_quality_rules
from sparkathlon.llm.queries import SOURCE_WEIGHTS, tokenize_corpus
from sparkathlon.llm.simhash import drop_near_duplicates


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules, unchanged. Null and empty texts are dropped."""
    flagged_df = apply_quality_rules(
        repartition_small_scan(docs).select("text", pack_row())
    )
    return unpack_row(flagged_df.filter("kept"), {})


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from each document and recompute ``n_chars``. The resulting text may be empty."""
    metadata = F.col(ROW_COL).withField("text", F.lit("")).alias(ROW_COL)
    cleaned_df = drop_recurring_lines(
        docs.select("doc_id", "text", pack_row()).select("doc_id", "text", metadata)
    )
    return unpack_row(
        cleaned_df, {"text": "text", "n_chars": F.length("text").cast("long")}
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, keeping its id. Empty texts are dropped."""
    return mix_documents(docs, cyclic_weights(*SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ``ids`` and position in a training sequence."""
    return pack_pieces(tokenize_corpus(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
