"""Test the positive-unlabelled classifier's held-out accuracy and check its risk against a direct computation."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from sparkathlon.llm import queries
from sparkathlon.llm.quality_classifier import (
    L2_PENALTY,
    fit_positive_unlabelled,
    score_quality,
)
from sparkathlon.llm.text_features import FEATURES, text_features
from tests.llm.corpora import prose, read_test_table, get_test_tables_dir, table
from tests.support import pairwise_auc


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    labels = read_test_table("labels").set_index("doc_id").quality
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.index]
    )
    labels.where(~is_held_out, 1 - labels).reset_index().to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_test_tables_dir()}/documents.parquet"
    )
    scores_pdf = (
        queries.quality_classifier(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert (
        len(scores_pdf) == len(read_test_table("documents"))
        and scores_pdf.score.between(0, 1).all()
    )
    assert (scores_pdf.held_out[labels.index] == is_held_out).all()
    held_out_pdf = scores_pdf.loc[labels.index[is_held_out]]
    assert pairwise_auc(labels, held_out_pdf.score) > 0.98
    assert (held_out_pdf.predicted == labels[is_held_out]).groupby(
        labels[is_held_out]
    ).mean().min() > 0.9


def test_estimates_class_prior_and_minimizes_non_negative_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6_000) < 0.4
    is_trusted = is_positive & (rng.random(len(is_positive)) < 0.3)
    features = rng.uniform(0, 0.3, (len(is_positive), len(FEATURES)))
    features[~is_positive, 0] += 0.6
    model = fit_positive_unlabelled(
        table(
            spark,
            zip(features.tolist(), is_trusted.tolist()),
            "features array<double>, is_trusted boolean",
        )
    )

    def compute_risk(weights: np.ndarray) -> float:
        margins = features @ weights[:-1] + weights[-1]
        negative_risk = (
            np.logaddexp(0, margins).mean()
            - model.prior * np.logaddexp(0, margins[is_trusted]).mean()
        )
        positive_risk = model.prior * np.logaddexp(0, -margins[is_trusted]).mean()
        return (
            positive_risk + max(negative_risk, 0) + L2_PENALTY * weights @ weights / 2
        )

    assert model.converged and 0.35 < model.prior < 0.41
    perturbed_weights = model.weights + rng.normal(0, 0.05, (300, len(model.weights)))
    assert (
        compute_risk(model.weights) < min(map(compute_risk, perturbed_weights)) + 2e-4
    )
    assert (
        (features @ model.weights[:-1] + model.weights[-1] > 0) == is_positive
    ).mean() > 0.99


def test_features_use_full_text_and_are_batch_independent():
    texts = [
        "",
        "one",
        "a a a a a a",
        prose(1, 400_000) + " ###" * 100_000,
        " \n",
        "a a a a a a",
    ]
    batch_features = np.array(text_features(pa.array(texts)).to_pylist())
    assert np.allclose(
        batch_features,
        [text_features(pa.array([text])).to_pylist()[0] for text in texts],
        atol=1e-5,
    )
    assert (
        batch_features.min() >= 0
        and batch_features.max() <= 1
        and batch_features[3, FEATURES.index("symbols")] > 0.5
    )


def test_edge_case_rows_and_missing_labels(spark):
    rows = [(doc_id, prose(doc_id, 80)) for doc_id in (0, *range(30))] + [
        (30, None),
        (31, ""),
        (None, "x"),
    ]
    trusted_df = table(spark, [(0,), (0,), (1,), (2,), (None,), (999,)], "doc_id long")
    scores = score_quality(table(spark, rows), trusted_df).collect()
    assert (
        len(scores) == len(rows)
        and len(set(scores)) == len(rows) - 1
        and dict(scores)[30] == dict(scores)[31]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {
        row.score
        for row in score_quality(table(spark, rows), trusted_df.limit(0)).collect()
    } == {0.5}
    assert score_quality(table(spark, []), trusted_df).collect() == []
