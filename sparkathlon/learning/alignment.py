"""Align query embeddings with their document embeddings and evaluate the alignment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.functions.vectors import l2_normalize
from sparkathlon.learning.matching import Metric
from sparkathlon.operators.batches import (
    group_indices_by_key,
    deterministic_matmul,
    to_arrow,
    to_matrix,
)
from sparkathlon.operators.moments import Moments, collect_grouped_moments
from sparkathlon.operators.ordering import with_row_number

# Prior strengths, in pseudo-examples, towards the optimal rotation and towards the identity in unobserved directions.
ROTATION_PRIOR, IDENTITY_PRIOR = 1.0, 1e-3


@dataclass(frozen=True)
class QueryProjections:
    """Per-language linear projections from query embeddings into the document embedding space.

    Document embeddings are left unchanged, so a single document index serves all languages.
    """

    maps: dict[str, np.ndarray]

    @staticmethod
    def fit(
        pairs: DataFrame, language: str, query: ColumnOrName, document: ColumnOrName
    ) -> QueryProjections:
        """Fit the projections for all languages in a single scan of the query-document pairs."""
        valid_pairs = pairs.filter(F.isnotnull(language))
        moments = collect_grouped_moments(
            valid_pairs, language, F.concat(l2_normalize(query), l2_normalize(document))
        )
        return QueryProjections(
            {
                lang: _fit_projection(lang_moments)
                for lang, lang_moments in moments.items()
            }
        )

    def apply(self, language: ColumnOrName, query: ColumnOrName) -> Column:
        """Project the query embedding, leaving it unchanged if its language has no projection."""

        def project(languages: pa.Array, vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            for lang, rows in group_indices_by_key(languages):
                if lang in self.maps:
                    matrix[rows] = deterministic_matmul(matrix[rows], self.maps[lang])
            return to_arrow(matrix)

        return F.arrow_udf(project, "array<double>")(language, query)


def _fit_projection(moments: Moments) -> np.ndarray:
    """Fit least squares regularized towards the Procrustes rotation (Schönemann, 1966), which needs far less data."""
    dim = len(moments.mean) // 2
    gram = moments.scatter + moments.count * np.outer(moments.mean, moments.mean)
    identity = np.eye(dim)
    query_gram = gram[:dim, :dim]
    cross_gram = gram[:dim, dim:]
    u, _, vt = np.linalg.svd(cross_gram + IDENTITY_PRIOR * identity)
    return np.linalg.solve(
        query_gram + ROTATION_PRIOR * identity, cross_gram + ROTATION_PRIOR * u @ vt
    )


def contrastive_losses(
    pairs: DataFrame,
    key: str,
    query: str,
    document: str,
    group_by: Sequence[str],
    batch_size: int,
    temperature: float,
) -> DataFrame:
    """Split each group into batches in ``key`` order and compute the symmetric in-batch cross-entropy of each."""

    def compute_losses(batches: pa.Array) -> pa.Array:
        sizes = batches.value_lengths()
        losses = np.empty(len(batches))
        for size, rows in group_indices_by_key(sizes):
            members = batches.take(rows).flatten()
            embeddings = (
                Metric.COSINE.points(to_matrix(members.field(name)))
                for name in (query, document)
            )
            queries, documents = (
                matrix.reshape(len(rows), size, -1) for matrix in embeddings
            )
            logits = queries @ documents.swapaxes(1, 2) / temperature
            log_normalizers = (
                np.logaddexp.reduce(logits, axis=1)
                + np.logaddexp.reduce(logits, axis=2)
            ) / 2
            losses[rows] = (log_normalizers - np.einsum("bii->bi", logits)).mean(axis=1)
        return pa.array(losses)

    numbered = with_row_number(pairs, "_place", [key], group_by, start=0)
    batches = numbered.groupBy(
        *group_by, F.expr(f"_place div {batch_size}").alias("batch_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct("_place", query, document))).alias(
            "_members"
        )
    )
    loss = F.arrow_udf(compute_losses, "double")("_members")
    return batches.select(
        *group_by,
        "batch_no",
        F.size("_members").alias("batch_size"),
        loss.alias("loss"),
    )
