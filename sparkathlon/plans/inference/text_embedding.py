"""Embed posts with a pretrained encoder, caching results so that each distinct text is encoded only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.inference import TextModel
from sparkathlon.operators.joins import lookup_join
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize, create_local_df, spread
from sparkathlon.sources.folders import list_complete_runs, next_run_path
from sparkathlon.sources.tables import load_table

EMBEDDING_CACHE_SCHEMA = "text_hash string, vector array<float>"


def _read_cached_embeddings(spark: SparkSession, cache_dir: str) -> DataFrame:
    runs = list_complete_runs(spark, cache_dir)
    return (
        spark.read.schema(EMBEDDING_CACHE_SCHEMA).parquet(*runs)
        if runs
        else create_local_df(spark, [], EMBEDDING_CACHE_SCHEMA)
    )


def with_embeddings(
    df: DataFrame, text_col: str, model: TextModel, window: int, cache_root: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``text_col`` replaced by a ``vector`` column, and the number of newly encoded texts.

    Embeddings are cached by text hash, separately for each model and window, so later runs encode only new texts.
    """
    spark = df.sparkSession
    cache_dir = f"{cache_root}/{model.fingerprint}-{window}"
    hashed = df.withColumn("text_hash", F.sha2(text_col, 256))
    distinct_texts = hashed.select("text_hash", text_col).dropna().distinct()
    cache_misses = materialize(
        distinct_texts.join(
            _read_cached_embeddings(spark, cache_dir), "text_hash", "left_anti"
        )
    )
    if miss_count := cache_misses.count():
        embeddings = spread(cache_misses, "text_hash").select(
            "text_hash", model.embed(text_col, window).alias("vector")
        )
        embeddings.write.parquet(next_run_path(spark, cache_dir))
    return (
        lookup_join(
            hashed.drop(text_col),
            _read_cached_embeddings(spark, cache_dir),
            "text_hash",
        ).drop("text_hash"),
        miss_count,
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    cache_root: str,
    window: int = 256,
) -> JobResult:
    """Read ``posts.parquet``; write the body embeddings as the Parquet table ``vectors``, and ``report.json``."""
    posts = load_table(spark, input_dir, "posts").select("post_id", "body")
    embeddings, encoded_count = with_embeddings(
        posts, "body", TextModel.load(spark, model_dir), window, cache_root
    )
    embeddings.write.parquet(f"{output_dir}/vectors")
    saved_embeddings = spark.read.schema(embeddings.schema).parquet(
        f"{output_dir}/vectors"
    )
    return JobResult(saved_embeddings, {"encoded_texts": encoded_count}).reported(
        output_dir
    )
