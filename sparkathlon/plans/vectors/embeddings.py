"""Embedding and topic validation helpers, and queries that pool, decode and serialize vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions import vectors
from sparkathlon.functions.numeric import logistic
from sparkathlon.operators.pooling import pool_vectors
from sparkathlon.runtime import spread
from sparkathlon.sources.tables import EMBEDDING_SIZE, load_table

UNSORTED_TOPIC = "unsorted"
OPTIONS, CLASS_LOGITS, CODE_BITS = 4, 8, 16


def has_usable_embedding() -> Column:
    """Return whether the row's embedding has the expected dimension, is finite and is not all zeros."""
    return vectors.is_finite_nonzero_vector("embedding", EMBEDDING_SIZE)


def filter_usable_embeddings(df: DataFrame) -> DataFrame:
    """Return the rows with a usable embedding."""
    return df.filter(has_usable_embedding())


def known_topic() -> Column:
    """Return the post's topic, or null if it is missing or ``unsorted``."""
    return F.nullif("topic", F.lit(UNSORTED_TOPIC))


def author_vector_pooling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pool embeddings per author: the overall mean, plus the mean and last embedding of posts with a title.

    ``fused`` concatenates the overall mean with the element-wise product of the two means.
    """
    posts = filter_usable_embeddings(load_table(spark, tables_dir, "posts")).filter(
        F.isnotnull("author_id")
    )
    pooled = pool_vectors(
        posts, "author_id", "embedding", EMBEDDING_SIZE, F.isnotnull("title"), "post_id"
    )
    fused = F.concat(
        "mean_vector", vectors.elementwise_product("mean_vector", "masked_mean")
    )
    return pooled.withColumnRenamed("members", "post_count").withColumn("fused", fused)


def option_score_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode stored logits into the best of four options, class probabilities, and sign bits packed as an integer."""
    outputs = load_table(spark, tables_dir, "embeddings")
    logits = F.col("logits")
    outputs = outputs.select(
        "vec_id", vectors.as_doubles(F.slice("embedding", 1, CODE_BITS)).alias("logits")
    )
    scores = F.array(
        *(
            logistic(logits[option]) + logistic(logits[option + OPTIONS])
            for option in range(OPTIONS)
        )
    )
    scored = outputs.filter(vectors.is_finite_vector(logits, CODE_BITS)).withColumn(
        "option_scores", scores
    )
    return scored.select(
        "vec_id",
        "option_scores",
        vectors.argmax("option_scores").alias("answer"),
        vectors.softmax(F.slice(logits, 1, CLASS_LOGITS)).alias("class_probabilities"),
        vectors.bits_to_signed_int(F.transform(logits, lambda logit: logit > 0))
        .cast("int")
        .alias("signed_code"),
    )


def vector_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serialize each query vector to text and parse it back as wide columns and, from '|x|y|...|', x and y arrays."""
    queries = load_table(spark, tables_dir, "search_queries").filter(
        vectors.is_finite_vector("embedding", EMBEDDING_SIZE)
    )
    serialized = spread(queries, "query_id").select(
        "query_id", vectors.vector_to_text("embedding", ";").alias("cell")
    )
    coordinates = F.concat(
        F.lit("|"), F.replace("cell", F.lit(";"), F.lit("|")), F.lit("|")
    )
    parsed_cols = {
        "coordinates": vectors.text_to_vector(coordinates, "|"),
        "values": vectors.text_to_vector("cell", ";"),
    }
    xs, ys = vectors.deinterleave("coordinates")
    wide_cols = vectors.vector_to_columns("values", ["p0", "p1", "p2", "p3"])
    return serialized.withColumns(parsed_cols).select(
        "query_id", "cell", xs.alias("xs"), ys.alias("ys"), *wide_cols
    )
