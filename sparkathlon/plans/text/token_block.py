"""Pack documents into fixed-length blocks of token ids for language-model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import null_to_empty, words
from sparkathlon.operators.joins import skewed_lookup_join
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.operators.sequences import concat_document_tokens, pack_blocks
from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.runtime import materialize, run_concurrently, spread
from sparkathlon.sources.tables import load_table


def _vocabulary(documents: DataFrame, tokens: Column) -> DataFrame:
    """Return each distinct ``token`` with its ``count`` and a 1-based ``token_id`` assigned in code point order."""
    counts = materialize(
        documents.select(F.explode(tokens).alias("token")).groupBy("token").count()
    )
    indexed = with_row_number(counts, "token_id", ["token"])
    return materialize(indexed.withColumn("token_id", F.col("token_id").cast("int")))


def build_token_blocks(documents: DataFrame, block_size: int) -> DataFrame:
    """Concatenate each source's documents in id order and split them into blocks of 1-based, word-level token ids."""
    documents = spread(
        documents.select("doc_id", null_to_empty("source").alias("shard"), "text"),
        "doc_id",
    )
    tokens = words("text")
    vocabulary, token_stream = run_concurrently(
        documents.sparkSession,
        lambda: _vocabulary(documents, tokens),
        lambda: concat_document_tokens(documents, "shard", "doc_id", tokens),
    )
    return pack_blocks(
        skewed_lookup_join(token_stream, vocabulary, "token", "count"),
        "shard",
        "token_id",
        block_size,
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, block_size: int = 128
) -> JobResult:
    """Read ``documents.parquet``; write ``blocks`` as Parquet, with ``labels`` equal to ``input_ids``."""
    blocks = build_token_blocks(load_table(spark, input_dir, "documents"), block_size)
    blocks.withColumn("labels", F.col("input_ids")).write.parquet(
        f"{output_dir}/blocks"
    )
    return JobResult(spark.read.schema(blocks.schema).parquet(f"{output_dir}/blocks"))


def token_block_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per source and block of 128 token ids."""
    return run_on_tables(spark, tables_dir, run)
