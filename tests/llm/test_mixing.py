"""Test source mixing against reference targets computed by iterative redistribution."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sparkathlon.llm import queries
from sparkathlon.llm.mixing import mix_documents, named_weights, plan_mixture
from tests.llm.corpora import uses_python_udf, read_test_table, table, words


def redistribute_capped_targets(sizes: pd.Series, weights: np.ndarray) -> pd.Series:
    is_capped = np.zeros(len(sizes), bool)
    while True:
        budget_per_weight = (sizes.sum() - 3 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        targets = (3.0 * sizes).where(is_capped, budget_per_weight * weights)
        if not (targets > 3 * sizes).any():
            return targets
        is_capped |= (targets > 3 * sizes).values


def test_mixes_skewed_small_and_null_sources(spark, tmp_path):
    documents_pdf = (
        read_test_table("documents").set_index("doc_id", drop=False).rename_axis(None)
    )
    documents_pdf.loc[documents_pdf.index[::3], "source"] = "Hot"
    documents_pdf.loc[documents_pdf.index[:6], "source"] = [
        "tiny",
        "é",
        "é",
        None,
        None,
        "blank",
    ]
    documents_pdf.loc[documents_pdf.index[5], "text"] = None
    documents_pdf.to_parquet(tmp_path / "documents.parquet", index=False)
    result_df = queries.source_mixing(spark, str(tmp_path))
    mix_pdf = (
        result_df.toPandas()
        .set_index("doc_id")
        .sort_index()
        .fillna({"source": "\U0010ffff"})
    )

    assert not uses_python_udf(result_df)
    assert mix_pdf["size"].tolist() == [
        len(words(text)) for text in documents_pdf.sort_index().text
    ]
    by_source = mix_pdf.groupby("source")
    targets = redistribute_capped_targets(
        by_source["size"].sum(), np.arange(by_source.ngroups) % 3 + 1
    )
    assert (
        by_source.source_size.max() == by_source["size"].sum()
    ).all() and np.allclose(by_source.target.max(), targets)
    assert (
        (by_source.taken.sum() - targets).abs()
        <= by_source["size"].max() / 2 + 1e-3 * targets
    ).all()
    assert (mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]).all() and (
        (mix_pdf.copies - mix_pdf.rate).abs() < 1
    ).all()
    assert mix_pdf.copies.max() == 3 and np.allclose(
        (mix_pdf.rate * mix_pdf["size"]).groupby(mix_pdf.source).sum(),
        targets,
        rtol=2e-3,
    )
    unclipped_pdf = mix_pdf[mix_pdf.rate.between(1e-200, 2.999)]
    tilts = (np.log(unclipped_pdf.rate) / unclipped_pdf["size"]).groupby(
        unclipped_pdf.source
    )
    assert np.allclose(tilts.min(), tilts.max())


def test_mixture_matches_planned_copy_counts_for_edge_case_rows(spark):
    rows = [(doc_id, "w " * (doc_id + 1), "a") for doc_id in range(40)] + [
        (50, "x " * 10, None)
    ] * 30
    rows += [
        (None, "y " * 7, None),
        (51, None, "a"),
        (52, "", "a"),
        (53, "z " * 100_000, "unwanted"),
    ]
    documents_df = table(spark, rows, "doc_id long, text string, source string")
    weighting = named_weights({"a": 1, None: 1})
    planned_rows = plan_mixture(documents_df, weighting, scale=0.01).collect()
    mixed_df = mix_documents(documents_df.repartition(5), weighting, scale=0.01)

    copy_counts = Counter()
    for row in planned_rows:
        copy_counts[row.doc_id] += row.copies
    assert len(planned_rows) == len(rows) and {
        row.copies for row in planned_rows if row.doc_id == 50
    } == {1, 2}
    assert (
        mixed_df.columns == documents_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == +copy_counts
    )
    assert copy_counts[51] == copy_counts[52] == copy_counts[53] == 0
    with pytest.raises(ValueError):
        named_weights({"a": -1})


def test_empty_input(spark):
    documents_df = table(spark, [], "doc_id long, text string, source string")
    assert plan_mixture(documents_df, named_weights({"a": 1})).collect() == []
