"""Ingest texts, titles and embeddings from three individual files whose records are aligned by position."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import run_concurrently
from sparkathlon.sources.array_files import read_array_file, zip_by_position
from sparkathlon.sources.delimited import read_numbered_csv
from sparkathlon.sources.json_files import read_numbered_json_array


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``texts.csv``, ``titles.json`` and ``vectors.npy``, each in parallel tasks; write the Parquet table ``posts``.

    An all-NaN vector is treated as null. The job fails if the files have different record counts.
    """
    source_dfs = run_concurrently(
        spark,
        lambda: read_numbered_csv(
            spark, f"{input_dir}/texts.csv", "post_id bigint, body string"
        ),
        lambda: read_numbered_json_array(
            spark, f"{input_dir}/titles.json", "title string"
        ),
        lambda: read_array_file(spark, f"{input_dir}/vectors.npy", "embedding"),
    )
    # Spark orders NaN above every number, so the minimum is NaN only if all elements are NaN.
    embedding = F.when(~F.isnan(F.array_min("embedding")), F.col("embedding"))
    zip_by_position(*source_dfs).withColumn("embedding", embedding).write.parquet(
        f"{output_dir}/posts"
    )
    return JobResult(spark.read.parquet(f"{output_dir}/posts"))
