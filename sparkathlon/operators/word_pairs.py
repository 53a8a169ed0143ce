"""Unigram and bigram counting with integer term IDs, which avoids building strings for the many rare bigrams.

Texts must consist of words separated by single spaces. Given a list of n words, a unigram's ID is its index in the
list, and a bigram's ID is (first + 1) * n + second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkathlon.operators.batches import row_chunks

# Texts are processed in chunks of about this size to bound memory usage per task.
CHUNK_BYTES = 16 * 2**20


def count_words(texts: DataFrame) -> DataFrame:
    """Return each unigram ``term`` in the texts with its ``count``."""

    def count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches):
            terms, counts = pc.value_counts(
                pc.split_pattern(chunk[0], " ").flatten()
            ).flatten()
            yield pa.record_batch({"term": terms, "count": counts})

    partial_counts = texts.mapInArrow(
        count_unigrams, "term string, count bigint"
    ).filter(F.col("term") != "")
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def pair_counts(texts: DataFrame, words: list[str], min_count: int) -> DataFrame:
    """Return each bigram ``term`` of the given words that occurs at least ``min_count`` times, with its ``count``."""
    word_array = pa.array(words, pa.string())

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches):
            term_ids = _encode_terms(chunk[0], word_array)[1]
            bigram_ids, counts = np.unique(
                term_ids[term_ids >= len(word_array)], return_counts=True
            )
            yield pa.record_batch({"pair": bigram_ids, "count": counts})

    def decode(bigram_ids: pa.Array) -> pa.Array:
        first, second = np.divmod(bigram_ids.to_numpy(), len(word_array))
        return pc.binary_join_element_wise(
            word_array.take(first - 1), word_array.take(second), " "
        )

    totals = (
        texts.mapInArrow(count_bigrams, "pair bigint, count bigint")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    return totals.filter(F.col("count") >= min_count).select(
        F.arrow_udf(decode, "string")("pair").alias("term"), "count"
    )


def with_term_counts(
    df: DataFrame, text_col: str, vocabulary: list[str], output_col: str
) -> DataFrame:
    """Replace ``text_col`` with a sparse MLlib vector of counts for the vocabulary's unigrams and bigrams."""
    ngrams = [term.split(" ") for term in vocabulary]
    word_ids = {
        word: index
        for index, word in enumerate(
            dict.fromkeys(word for ngram in ngrams for word in ngram)
        )
    }
    ngram_ids = [
        word_ids[last] + sum((word_ids[word] + 1) * len(word_ids) for word in prefix)
        for *prefix, last in ngrams
    ]
    word_array = pa.array(list(word_ids), pa.string())
    vocabulary_ids = pa.array(ngram_ids, pa.int64())
    size = max(len(vocabulary), 1)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches):
            row_indices, term_ids = _encode_terms(chunk[text_col], word_array)
            term_indices = _lookup_indices(pa.array(term_ids), vocabulary_ids)
            flat_indices, counts = np.unique(
                (row_indices * size + term_indices)[term_indices >= 0],
                return_counts=True,
            )
            yield chunk.drop_columns(text_col).append_column(
                output_col,
                _build_sparse_vectors(flat_indices, counts, len(chunk), size),
            )

    return df.mapInArrow(
        vectorize,
        StructType([*df.drop(text_col).schema, StructField(output_col, VectorUDT())]),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from (
            batch[rows]
            for rows in row_chunks(len(batch), batch.nbytes // len(batch), CHUNK_BYTES)
        )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


def _encode_terms(texts: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term ID of every unigram and bigram occurrence made up of the given words."""
    tokens = pc.split_pattern(texts, " ")
    row_indices = pc.list_parent_indices(tokens).to_numpy()
    word_ids = _lookup_indices(tokens.flatten(), words)
    is_known = word_ids >= 0
    bigram_starts = np.flatnonzero(
        is_known[:-1] & is_known[1:] & (row_indices[:-1] == row_indices[1:])
    )
    bigram_ids = (word_ids[bigram_starts] + 1) * len(words) + word_ids[
        bigram_starts + 1
    ]
    return np.append(row_indices[is_known], row_indices[bigram_starts]), np.append(
        word_ids[is_known], bigram_ids
    )


def _build_sparse_vectors(
    flat_indices: np.ndarray, values: np.ndarray, num_rows: int, size: int
) -> pa.StructArray:
    """Build one MLlib sparse vector struct per matrix row from the sorted row-major indices of the nonzero entries."""
    offsets = np.searchsorted(flat_indices, np.arange(num_rows + 1) * size).astype(
        np.int32
    )
    fields = {
        "type": pa.array(np.zeros(num_rows, np.int8)),
        "size": pa.array(np.full(num_rows, size, np.int32)),
        "indices": pa.ListArray.from_arrays(
            offsets, (flat_indices % size).astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, values.astype(float)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
