"""Queries for TF-IDF weighting, text statistics and pattern extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions import text
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.statistics import compute_value_frequencies
from sparkathlon.operators.tfidf import TfidfResult
from sparkathlon.runtime import spread
from sparkathlon.sources.tables import load_table

VOCABULARY_SIZE = 20_000
# Romanian letters with diacritics.
DIACRITICS = "ăâîșțĂÂÎȘȚ"
# Maps the emoji used in posts to their meanings.
SYMBOL_MEANINGS = {"🔥": "hot", "👀": "look", "🍰": "easy"}


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights per document over the 20,000 most frequent unigrams and bigrams."""
    documents = spread(
        load_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    tokens = text.word_tokens("text")
    return TfidfResult.of(
        documents, tokens, VOCABULARY_SIZE, keep=["doc_id"], with_pairs=True
    ).per_term()


def text_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return character, word and symbol counts, first and last sentences, and first-word frequency per non-null body."""
    posts = load_table(spark, tables_dir, "posts").filter(F.isnotnull("body"))
    posts = posts.select("post_id", "body", text.first_word("body").alias("first_word"))
    with_frequencies = lookup_join(
        spread(posts, "post_id"),
        compute_value_frequencies(posts, "first_word"),
        "first_word",
    )
    return with_frequencies.withColumn("sentences", text.sentences("body")).select(
        "post_id",
        F.length("body").alias("chars"),
        text.word_count("body").alias("words"),
        text.count_occurrences("body", "#").alias("hashes"),
        text.count_occurrences("body", "..").alias("double_dots"),
        text.count_characters("body", text.ASCII_PUNCTUATION).alias("punctuation"),
        text.count_characters("body", DIACRITICS).alias("diacritics"),
        F.get("sentences", 0).alias("first_sentence"),
        F.try_element_at("sentences", F.lit(-1)).alias("last_sentence"),
        "first_word",
        F.col("share").alias("first_word_share"),
    )


def pattern_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each post's answer choice and integer coordinate pairs, and append emoji meanings to its body."""
    body = text.null_to_empty("body")
    return load_table(spark, tables_dir, "posts").select(
        "post_id",
        text.extract_answer_index(body).alias("choice"),
        text.extract_integer_pairs(body).alias("points"),
        text.append_symbol_meanings(body, SYMBOL_MEANINGS).alias("expanded"),
    )
