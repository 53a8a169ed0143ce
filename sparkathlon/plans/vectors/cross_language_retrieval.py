"""Cross-language post retrieval using a learned per-language projection of query embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.text import format_id
from sparkathlon.learning.alignment import QueryProjections
from sparkathlon.learning.neighbours import nearest
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.metrics import accuracy
from sparkathlon.plans.job import JobResult, held_out, filter_splits, create_job_dirs
from sparkathlon.plans.vectors.embeddings import filter_usable_embeddings
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.json_files import read_json_arrays, write_json_arrays
from sparkathlon.sources.tables import load_table

DOCUMENT_PREFIX = "doc_"
CORPUS_SCHEMA = "post_id bigint, embedding array<float>"
QUERY_SCHEMA = "query_id bigint, split string, query_language string, embedding array<float>, correct_post_id bigint"


def _retrieve_top_posts(
    queries: DataFrame, vector: ColumnOrName, corpus: DataFrame, output_col: str
) -> DataFrame:
    top_matches = nearest(queries.select("query_id", vector), corpus)
    return materialize(
        top_matches.select("query_id", F.col("item_id").alias(output_col))
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read JSON arrays from the ``corpus`` and ``queries`` directories; write ``answers`` and ``report.json``."""
    corpus, queries = run_concurrently(
        spark,
        lambda: materialize(
            filter_usable_embeddings(
                read_json_arrays(spark, f"{input_dir}/corpus", CORPUS_SCHEMA)
            )
        ),
        lambda: materialize(
            filter_usable_embeddings(
                read_json_arrays(spark, f"{input_dir}/queries", QUERY_SCHEMA)
            )
        ),
    )
    labelled = materialize(
        lookup_join(
            queries,
            corpus.toDF("correct_post_id", "wanted"),
            "correct_post_id",
            "inner",
        )
    )
    projections = QueryProjections.fit(
        filter_splits(labelled, "train"), "query_language", "embedding", "wanted"
    )
    held_out_queries = held_out(queries)
    validation = filter_splits(labelled, "valid")
    aligned, baseline = run_concurrently(
        spark,
        lambda: _retrieve_top_posts(
            held_out_queries,
            projections.apply("query_language", "embedding"),
            corpus,
            "after",
        ),
        lambda: _retrieve_top_posts(validation, "embedding", corpus, "before"),
    )

    answer_cols = F.col("after").alias("post_id"), format_id(
        "after", DOCUMENT_PREFIX
    ).alias("answer")
    rows = held_out_queries.join(aligned, "query_id", "left").select(
        "query_id", "split", "query_language", *answer_cols
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(filter_splits(rows, "test"), "query_id", {1: "answer"}),
    )

    language = F.when(
        F.col("query_language").isin(*projections.maps), F.col("query_language")
    ).otherwise("unmapped")
    scores = F.struct(
        *(
            accuracy("correct_post_id", stage).alias(stage)
            for stage in ("before", "after")
        )
    )
    accuracies = (
        validation.join(baseline, "query_id")
        .join(aligned, "query_id")
        .groupBy(language)
        .agg(scores)
        .collect()
    )
    report = {
        "valid_accuracy": {
            name: stage_scores.asDict() for name, stage_scores in sorted(accuracies)
        }
    }
    return JobResult(rows, report).reported(output_dir)


def cross_language_retrieval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrieve the nearest post by cosine similarity for each held-out query with a usable embedding.

    Query embeddings are first transformed by their language's projection.
    """
    input_dir, output_dir = create_job_dirs(spark, "retrieval")
    posts, queries = (
        load_table(spark, tables_dir, name) for name in ("posts", "search_queries")
    )
    run_concurrently(
        spark,
        lambda: write_json_arrays(
            posts.select("post_id", "embedding"), f"{input_dir}/corpus", "post_id"
        ),
        lambda: write_json_arrays(queries, f"{input_dir}/queries", "query_id"),
    )
    return run(spark, input_dir, output_dir).rows
