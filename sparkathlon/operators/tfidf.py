"""L2-normalised TF-IDF with smoothed IDF: tf * (ln((1 + document count) / (1 + document frequency)) + 1).

Only building the vocabulary requires a shuffle, and counts are pre-aggregated, so frequent terms cause no skew.
Documents are then vectorised and weighted within their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import append_bigrams, words
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.word_pairs import pair_counts, with_term_counts, count_words
from sparkathlon.runtime import materialize, create_local_df

MAX_TERMS = 1_000_000
# MLlib sends a predefined vocabulary to the JVM one term at a time. Above this size, passing a DataFrame is faster.
DIRECT_TERMS = 2_000


def _top_term_counts(counts: DataFrame, size: int) -> dict[str, int]:
    if size > MAX_TERMS:
        raise ValueError(
            f"a vocabulary is sent to every executor, so it may hold at most {MAX_TERMS} terms"
        )
    # Materialize first to merge the top terms on an executor. A direct collect sends every task's to the driver.
    return dict(
        materialize(counts.orderBy(F.desc("count"), "term").limit(size)).collect()
    )


def top_terms(documents: DataFrame, terms: Column, size: int) -> list[str]:
    """Return the ``size`` most frequent terms in descending order of count, breaking ties lexicographically."""
    return list(
        _top_term_counts(
            documents.select(F.explode(terms).alias("term")).groupBy("term").count(),
            size,
        )
    )


def top_unigrams_and_bigrams(documents: DataFrame, text: str, size: int) -> list[str]:
    """Return the :func:`top_terms` among the unigrams and bigrams of a column of words separated by single spaces.

    A bigram is never more frequent than either of its words, so only bigrams of the top unigrams are counted. Any other
    bigram can at most tie with the last top unigram. If such a tie could affect the result, all bigrams are counted.
    """
    texts = documents.select(text)
    top_unigrams = _top_term_counts(count_words(texts), size)
    if not top_unigrams:
        return []
    min_count = min(top_unigrams.values()) if len(top_unigrams) == size else 0
    counts = top_unigrams | _top_term_counts(
        pair_counts(texts, list(top_unigrams), min_count), size
    )
    vocabulary = sorted(counts, key=lambda term: (-counts[term], term))[:size]
    return (
        vocabulary
        if counts[vocabulary[-1]] > min_count
        else top_terms(texts, append_bigrams(words(text)), size)
    )


def build_count_vectorizer(
    vocabulary: list[str], input_col: str, counts: str
) -> CountVectorizerModel:
    """Build a model that counts vocabulary terms in the array column ``input_col`` into the sparse vector ``counts``.

    Vector indices follow the returned model's ``vocabulary``, whose order may differ from the input.
    """
    if len(vocabulary) > DIRECT_TERMS:
        vocabulary_df = create_local_df(
            SparkSession.active(), [[vocabulary]], f"{input_col} array<string>"
        )
        return CountVectorizer(
            inputCol=input_col, outputCol=counts, vocabSize=len(vocabulary)
        ).fit(vocabulary_df)
    # The empty string never occurs as a term, so it is a safe placeholder to avoid zero-length vectors.
    return CountVectorizerModel.from_vocabulary(vocabulary or [""], input_col, counts)


@dataclass(frozen=True)
class TfidfResult:
    """Documents with their term ``counts`` and TF-IDF ``weights`` as sparse MLlib vectors over the vocabulary."""

    rows: DataFrame
    vocabulary: list[str]

    @staticmethod
    def of(
        documents: DataFrame,
        terms: Column,
        size: int,
        keep: Sequence[str],
        fit_filter: Column | str = "true",
        with_pairs: bool = False,
    ) -> TfidfResult:
        """Fit the IDF of the ``size`` most frequent terms on rows matching ``fit_filter``, then weight all documents.

        ``with_pairs`` adds space-separated bigrams, in which case terms must be words without whitespace.
        """
        if with_pairs:
            texts = materialize(
                documents.select(*keep, F.array_join(terms, " ").alias("_text"))
            )
            vocabulary = indexed_terms = top_unigrams_and_bigrams(
                texts.filter(fit_filter), "_text", size
            )
            vectorized = materialize(
                with_term_counts(texts, "_text", vocabulary, "counts")
            )
        else:
            vocabulary = top_terms(documents.filter(fit_filter), terms, size)
            vectorizer = build_count_vectorizer(vocabulary, "_terms", "counts")
            vectorized = materialize(
                vectorizer.transform(
                    documents.select(*keep, terms.alias("_terms"))
                ).drop("_terms")
            )
            indexed_terms = vectorizer.vocabulary
        idf = (
            IDF(inputCol="counts").fit(vectorized.filter(fit_filter)).idf.toArray() + 1
            if vocabulary
            else [1.0]
        )
        weighted = ElementwiseProduct(
            scalingVec=idf, inputCol="counts", outputCol="_raw"
        ).transform(vectorized)
        normalized = Normalizer(inputCol="_raw", outputCol="weights").transform(
            weighted
        )
        return TfidfResult(normalized.drop("_raw"), indexed_terms)

    def per_term(self) -> DataFrame:
        """Return one row per document and vocabulary ``term`` it contains, with ``occurrences`` and ``weight``."""
        passthrough_cols = self.rows.drop("counts", "weights").columns
        unwrapped = self.rows.withColumns(
            {name: F.unwrap_udt(name) for name in ("counts", "weights")}
        )
        entries = F.inline(
            F.arrays_zip("counts.indices", "counts.values", "weights.values")
        )
        exploded = unwrapped.select(
            *passthrough_cols, entries.alias("_place", "occurrences", "weight")
        )
        terms = create_local_df(
            self.rows.sparkSession,
            enumerate(self.vocabulary),
            "_place int, term string",
        )
        joined = lookup_join(exploded, terms, "_place", "inner")
        return joined.select(
            *passthrough_cols, "term", F.col("occurrences").cast("bigint"), "weight"
        )
