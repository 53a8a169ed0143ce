"""Label posts by their nearest topic centroids, without training a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.neighbours import nearest
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.metrics import accuracy
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.operators.pooling import mean_vector
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    run_on_tables,
    write_predictions,
)
from sparkathlon.plans.vectors.embeddings import known_topic, filter_usable_embeddings
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import EMBEDDING_SIZE, load_table


def compute_class_centroids(train: DataFrame) -> DataFrame:
    """Return each topic's mean ``embedding`` and an ``item_id`` assigned in ascending order of topic name."""
    by_topic = train.filter(F.isnotnull("topic")).groupBy("topic")
    centroids = materialize(
        by_topic.agg(mean_vector("embedding", EMBEDDING_SIZE).alias("embedding"))
    )
    return materialize(
        with_row_number(filter_usable_embeddings(centroids), "item_id", ["topic"])
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, places: int = 5
) -> JobResult:
    """Read ``posts.parquet``; write each test post's top ``places`` topics as ``predictions``, and ``report.json``."""
    posts = filter_usable_embeddings(load_table(spark, input_dir, "posts")).withColumn(
        "topic", known_topic()
    )
    centroids = compute_class_centroids(filter_splits(posts, "train"))
    queries = held_out(posts)
    matches = nearest(
        queries.select("post_id", "embedding"),
        centroids.select("item_id", "embedding"),
        places,
    )
    top_topics = lookup_join(
        matches, centroids.select("item_id", "topic"), "item_id"
    ).withColumnRenamed("query_id", "post_id")
    ranked = materialize(
        top_topics.join(
            queries.select("post_id", "split", F.col("topic").alias("truth")), "post_id"
        )
    )

    topic_cols = {
        f"topic_{rank}": F.when(F.col("place") == rank, F.col("topic"))
        for rank in range(1, places + 1)
    }
    pivoted = ranked.groupBy("post_id", "split").agg(
        *(F.max(topic).alias(name) for name, topic in topic_cols.items())
    )
    write_predictions(pivoted, output_dir, "post_id", *topic_cols)
    top1_accuracy = (
        filter_splits(ranked, "valid")
        .filter(F.col("place") == 1)
        .agg(accuracy("truth", "topic"))
    )
    rows = ranked.select("post_id", "place", "topic", "cosine")
    return JobResult(rows, {"valid_accuracy": top1_accuracy.first()[0]}).reported(
        output_dir
    )


def zero_shot_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five topics by centroid similarity for each held-out post with a usable embedding."""
    return run_on_tables(spark, tables_dir, run)
