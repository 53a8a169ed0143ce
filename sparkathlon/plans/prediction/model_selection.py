"""Feature selection and model selection for the deposit classifier."""

from __future__ import annotations

import math

from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.hashing import DEFAULT_SEED
from sparkathlon.learning.features import (
    MAX_DENSE_FEATURES,
    FEATURES_COL,
    FeatureEncoder,
    category_tokens,
)
from sparkathlon.learning.supervised import (
    gbt_classifier,
    fit_classifier,
    forest,
    logistic,
)
from sparkathlon.operators.metrics import accuracy, cross_entropy
from sparkathlon.plans.job import binary_label, filter_splits
from sparkathlon.runtime import map_concurrently, materialize, create_local_df
from sparkathlon.sources.tables import (
    CONTACT_CATEGORICAL_COLUMNS,
    CONTACT_NUMERIC_COLUMNS,
    load_table,
)

NUM_SELECTED_FEATURES = 5
HIDDEN_UNITS = 8


def _fit_encoder(train_df: DataFrame) -> FeatureEncoder:
    return FeatureEncoder.fit(
        train_df,
        CONTACT_NUMERIC_COLUMNS,
        category_tokens(CONTACT_CATEGORICAL_COLUMNS),
        MAX_DENSE_FEATURES,
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the ten input columns by random forest feature importance, summing one-hot features by source column."""
    train_df = filter_splits(load_table(spark, tables_dir, "bank_contacts"), "train")
    encoder = _fit_encoder(train_df)
    estimator = forest(trees=20, depth=6).setFeatureSubsetStrategy("0.5")
    model = fit_classifier(
        encoder.encode(train_df), "contact_id", binary_label("deposit"), estimator
    ).model

    importances = dict.fromkeys(
        (*CONTACT_NUMERIC_COLUMNS, *CONTACT_CATEGORICAL_COLUMNS), 0.0
    )
    for source_col, importance in zip(
        encoder.sources(), model.featureImportances.toArray() if model else ()
    ):
        if source_col in importances:
            importances[source_col] += float(importance)
    if not any(importances.values()):
        importances = dict.fromkeys(importances, 1 / len(importances))
    ranked_cols = enumerate(
        sorted(importances, key=lambda name: (-importances[name], name)), 1
    )
    rows = (
        (name, importances[name], rank, rank <= NUM_SELECTED_FEATURES)
        for rank, name in ranked_cols
    )
    return create_local_df(
        spark, rows, "feature string, importance double, place int, kept boolean"
    )


def learner_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit five classifiers on the same training set and rank them by validation cross-entropy."""
    contacts_df = load_table(spark, tables_dir, "bank_contacts").filter(
        F.col("deposit").isin(0, 1)
    )
    encoder = _fit_encoder(filter_splits(contacts_df, "train"))
    examples_df = materialize(
        encoder.encode(contacts_df).select(
            "contact_id", "split", "deposit", FEATURES_COL
        )
    )
    layers = [len(encoder.sources()), HIDDEN_UNITS, 2]
    estimators = {
        "logistic regression": logistic(),
        "random forest": forest(trees=20, depth=6),
        "boosted trees": gbt_classifier(),
        "support vector machine": LinearSVC(regParam=1e-3, maxIter=20),
        "neural network": MultilayerPerceptronClassifier(
            layers=layers, maxIter=30, seed=DEFAULT_SEED
        ),
    }

    def evaluate_estimator(name: str) -> tuple:
        model = fit_classifier(
            filter_splits(examples_df, "train"),
            "contact_id",
            "deposit",
            estimators[name],
        )
        scored_df = model.with_probabilities(
            filter_splits(examples_df, "valid"), "chances"
        )
        loss = cross_entropy(model.place_of("deposit"), "chances")
        return (
            name,
            *scored_df.agg(
                loss, accuracy("deposit", model.most_likely("chances"))
            ).first(),
        )

    ranked_results = sorted(
        map_concurrently(spark, evaluate_estimator, estimators),
        key=lambda row: math.inf if row[1] is None else row[1],
    )
    rows = ((*row, rank) for rank, row in enumerate(ranked_results, 1))
    return create_local_df(
        spark, rows, "learner string, cross_entropy double, accuracy double, place int"
    )
