"""Noisy-channel spelling correction for substitution errors: replace each word with the most likely known word."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, constant
from sparkathlon.functions.text import all_matches
from sparkathlon.operators.joins import lookup_join, tiled_join
from sparkathlon.runtime import map_concurrently, materialize

WORD_PATTERN = r"\p{L}++"
ALPHABET_SIZE = 26
# Words are split into this many segments. The first candidate join pairs words that differ in at most two of them.
NUM_SEGMENTS = 8
# Per-letter probability of an out-of-vocabulary word. Above uniform, as real words are likelier than random strings.
NEW_LETTER_PROBABILITY = 1 / 12


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the positions at which two equal-length strings differ."""
    mismatches = F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: a != b)
    return F.size(F.array_remove(mismatches, False))


def _mask_letters(word: str) -> Column:
    return F.regexp_replace(word, "[a-z]", "-")


def _wildcard_hashes(word: str) -> Column:
    """Generate blocking keys. Two words share a key if they differ only in letters a-z within at most two segments."""
    wildcard_pairs = constant(
        list(combinations(range(NUM_SEGMENTS), 2)), "array<array<int>>"
    )
    masked_word = _mask_letters(word)

    def slice_segments(first: Column, end: Column) -> Column:
        start, stop = (
            F.floor(boundary * F.length(word) / NUM_SEGMENTS).cast("int")
            for boundary in (first, end)
        )
        return F.substring(word, start + 1, stop - start)

    def hash_pattern(pair: Column) -> Column:
        fixed_parts = (
            slice_segments(F.lit(0), pair[0]),
            slice_segments(pair[0] + 1, pair[1]),
            slice_segments(pair[1] + 1, F.lit(NUM_SEGMENTS)),
        )
        return F.xxhash64(F.concat_ws(" ", masked_word, *fixed_parts))

    return F.explode(F.array_distinct(F.transform(wildcard_pairs, hash_pattern))).alias(
        "pattern"
    )


def _segment_hashes(word: str) -> Column:
    """Generate blocking keys. Words with the same ``frame`` share a key if they differ in at most ``reach`` letters."""

    def hash_segment(index: Column) -> Column:
        start, stop = (
            F.floor(end * F.length(word) / (F.col("reach") + 1)).cast("int")
            for end in (index, index + 1)
        )
        return F.xxhash64(
            "frame", "reach", index, F.substring(word, start + 1, stop - start)
        )

    return F.explode(F.transform(F.sequence(F.lit(0), "reach"), hash_segment)).alias(
        "part"
    )


def _join_on_hashes(tokens: DataFrame, words: DataFrame, key: str) -> DataFrame:
    """Materialize both sides and use a tiled join, as the hash keys are expensive to compute and may be heavily skewed."""
    return tiled_join(
        *map_concurrently(tokens.sparkSession, materialize, [tokens, words]), key
    )


def _find_distant_candidates(
    tokens_df: DataFrame, vocab_df: DataFrame, typo_log_odds: float, oov_score: Column
) -> DataFrame:
    """Return candidate pairs covering every ``word`` that could reach a ``piece``'s ``to_beat`` score with 3+ typos.

    A word's ``reach`` is the maximum number of typos at which it still outscores an out-of-vocabulary word.
    """
    length = F.length("word")
    max_typos = (
        F.least(F.floor((oov_score - F.log("count")) / typo_log_odds), length)
        if typo_log_odds < 0
        else length
    )
    max_score = F.log("count") + typo_log_odds * (3 if typo_log_odds < 0 else length)
    vocab_df = vocab_df.withColumn("frame", _mask_letters("word")).withColumns(
        {"reach": max_typos.cast("int"), "at_best": max_score}
    )
    vocab_df = vocab_df.filter("reach > 2")
    bounds_df = materialize(
        vocab_df.groupBy("frame", "reach").agg(F.max("at_best").alias("at_best"))
    )
    improvable_df = lookup_join(tokens_df, bounds_df, "frame", "inner").filter(
        "at_best >= to_beat"
    )
    candidates_df = _join_on_hashes(
        improvable_df.select("piece", "to_beat", _segment_hashes("piece")),
        vocab_df.select("*", _segment_hashes("word")),
        "part",
    )
    # Levenshtein distance is a lower bound on Hamming distance and is faster to compute.
    return candidates_df.filter("at_best >= to_beat").filter(
        F.levenshtein("piece", "word") <= F.col("reach")
    )


def _select_best_corrections(pairs: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return the best ``repair`` for each ``piece`` where a known word outscores an out-of-vocabulary word."""
    letter_count = F.length(F.regexp_replace("correct", "[^a-z]+", ""))
    num_typos, num_letters = pairs.agg(
        F.sum(hamming_distance("misspelled", "correct")), F.sum(letter_count)
    ).first()
    typo_log_odds = math.log(
        ((num_typos or 0) + 0.5)
        / (max((num_letters or 0) - (num_typos or 0), 0) + 0.5)
        / (ALPHABET_SIZE - 1)
    )
    vocab_df = materialize(
        pairs.select(F.explode(all_matches("correct", WORD_PATTERN)).alias("word"))
        .groupBy("word")
        .count()
    )
    # Good-Turing estimate: the expected count of unseen words is the number of words seen once (Good, 1953).
    oov_score = math.log(vocab_df.filter("count = 1").count() + 1) + F.length(
        "frame"
    ) * math.log(NEW_LETTER_PROBABILITY)

    tokens_df = materialize(tokens_df)
    candidates_df = _join_on_hashes(
        tokens_df.select("piece", _wildcard_hashes("piece")),
        vocab_df.select("*", _wildcard_hashes("word")),
        "pattern",
    )
    score = (F.log("count") + typo_log_odds * hamming_distance("piece", "word")).alias(
        "score"
    )
    candidate = F.struct(score, "word")
    near_df = materialize(
        candidates_df.drop("pattern")
        .distinct()
        .groupBy("piece")
        .agg(F.max(candidate).alias("best"))
    )
    scored_df = tokens_df.join(near_df, "piece", "left").withColumn(
        "frame", _mask_letters("piece")
    )
    distant_df = _find_distant_candidates(
        scored_df.withColumn("to_beat", F.greatest("best.score", oov_score)),
        vocab_df,
        typo_log_odds,
        oov_score,
    )
    combined_df = near_df.unionByName(
        distant_df.select("piece", candidate.alias("best"))
    )
    best_df = (
        combined_df.groupBy("piece")
        .agg(F.max("best").alias("best"))
        .withColumn("frame", _mask_letters("piece"))
    )
    return materialize(
        best_df.filter(F.col("best.score") > oov_score).select(
            "piece", F.col("best.word").alias("repair")
        )
    )


def correct_spelling(pairs: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """Add a ``corrected`` column to ``texts``, training on ``pairs`` of ``misspelled`` and ``correct`` texts.

    Only letters a-z are replaced, so ``corrected`` has the same length as ``misspelled``. The most likely word is
    found regardless of the number of typos. ``key`` must be unique.
    """
    tokens_df = texts.select(
        key,
        F.posexplode(all_matches("misspelled", rf"{WORD_PATTERN}|\P{{L}}++")).alias(
            "place", "piece"
        ),
    )
    corrections_df = _select_best_corrections(
        pairs,
        tokens_df.select("piece").filter(F.col("piece").rlike("[a-z]")).distinct(),
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", F.coalesce("repair", "piece").alias("text")))
    )
    corrected_df = (
        lookup_join(tokens_df, corrections_df, "piece")
        .groupBy(key)
        .agg(F.array_join(sorted_tokens["text"], "").alias("corrected"))
    )
    return texts.join(corrected_df, key, "left").withColumn(
        "corrected", F.coalesce("corrected", "misspelled")
    )
