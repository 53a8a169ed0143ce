"""A common interface to MLlib estimators that accepts any label type and handles degenerate training sets."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column, constant
from sparkathlon.functions.hashing import DEFAULT_SEED
from sparkathlon.functions.numeric import finite_or_null
from sparkathlon.functions.vectors import argmax
from sparkathlon.learning.features import FEATURES_COL
from sparkathlon.runtime import materialize, choose_num_partitions

logger = logging.getLogger(__name__)

MAX_CLASSES = 10_000
TRAINING_ROWS_PER_TASK = (8_000, 1_000_000)


def logistic(
    penalty: float = 1e-3, steps: int = 15, standardise: bool = False
) -> LogisticRegression:
    """Create an L2-regularised binary or multinomial logistic regression. Each iteration scans the data."""
    return LogisticRegression(
        regParam=penalty, maxIter=steps, tol=1e-4, standardization=standardise
    )


def forest(trees: int = 40, depth: int = 8) -> RandomForestClassifier:
    """Create a random forest classifier. All trees are trained together, with one scan per level."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=DEFAULT_SEED)


def gbt_classifier(trees: int = 10, depth: int = 3) -> GBTClassifier:
    """Create a binary GBT classifier. Each level of each tree costs a scan, so use few trees and a large step size."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        minInstancesPerNode=20,
        seed=DEFAULT_SEED,
    )


def ridge_regressor(penalty: float = 1e-2) -> LinearRegression:
    """Create an L2-regularised linear regression, solved in one scan."""
    return LinearRegression(regParam=penalty, standardization=False)


def forest_regressor(trees: int = 20, depth: int = 7) -> RandomForestRegressor:
    """Create a random forest regressor."""
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.6",
        seed=DEFAULT_SEED,
    )


def _repartition_for_training(
    examples_df: DataFrame, key: str, num_rows: int
) -> DataFrame:
    """Repartition and sort by key, since MLlib's random sampling depends on partitioning and row order."""
    num_partitions = choose_num_partitions(
        examples_df.sparkSession, num_rows, *TRAINING_ROWS_PER_TASK
    )
    return materialize(
        examples_df.repartition(num_partitions, key).sortWithinPartitions(key).drop(key)
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its classes in ascending order. ``model`` is None if there are fewer than two classes."""

    classes: list
    class_type: str
    model: Model | None
    calibration: Model | None = None

    def with_probabilities(self, df: DataFrame, name: str) -> DataFrame:
        """Add an array of class probabilities. Raw margins are converted by the calibration model."""
        if self.model is None:
            return df.withColumn(
                name, constant([1.0] * len(self.classes), "array<double>")
            )
        final_stage = (
            (self.calibration or self.model).copy().setProbabilityCol("_chances")
        )
        input_df = self.model.transform(df) if self.calibration else df
        scored_df = (
            final_stage.setRawPredictionCol("_logits")
            .setPredictionCol("_place")
            .transform(input_df)
        )
        return scored_df.select(*df.columns, vector_to_array("_chances").alias(name))

    def place_of(self, label: ColumnOrName) -> Column:
        """Return the zero-based class index of ``label``, or -1 if it is not a known class."""
        return (
            F.array_position(
                constant(self.classes, f"array<{self.class_type}>"), as_column(label)
            )
            - 1
        ).cast("int")

    def most_likely(self, probabilities: ColumnOrName) -> Column:
        """Return the class with the highest probability, breaking ties by the smallest class."""
        return F.get(
            constant(self.classes, f"array<{self.class_type}>"), argmax(probabilities)
        )

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add the most likely class."""
        return self.with_probabilities(df, name).withColumn(
            name, self.most_likely(name)
        )

    def with_chance_of(
        self, df: DataFrame, name: str, target_class: object = 1
    ) -> DataFrame:
        """Add the probability of ``target_class``, or 0 if it was not seen in training."""
        probability = (
            F.col(name)[self.classes.index(target_class)]
            if target_class in self.classes
            else F.lit(0.0)
        )
        return self.with_probabilities(df, name).withColumn(name, probability)


def fit_classifier(
    train_df: DataFrame,
    key: str,
    label: ColumnOrName,
    estimator: Estimator,
    balanced: bool = False,
) -> Classifier:
    """Fit a classifier on ``features`` for rows with a non-null ``label``. If ``balanced``, weight classes equally."""
    labelled_df = train_df.select(
        key, FEATURES_COL, as_column(label).alias("class")
    ).filter(F.isnotnull("class"))
    class_type = labelled_df.schema["class"].dataType.simpleString()
    class_counts = dict(
        labelled_df.groupBy("class")
        .count()
        .orderBy("class")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    untrained = Classifier(list(class_counts), class_type, None)
    if len(class_counts) < 2:
        return untrained

    num_rows = sum(class_counts.values())
    class_index = untrained.place_of("class")
    class_weights = constant(
        [num_rows / len(class_counts) / count for count in class_counts.values()],
        "array<double>",
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}}
    encoded_label = class_index.cast("double").alias("label", metadata=label_metadata)
    examples_df = labelled_df.select(
        key, FEATURES_COL, encoded_label, class_weights[class_index].alias("weight")
    )
    estimator = estimator.copy().setWeightCol("weight") if balanced else estimator
    examples_df = _repartition_for_training(examples_df, key, num_rows)
    model = estimator.fit(examples_df)
    if (
        isinstance(estimator, LogisticRegression)
        and model.summary.totalIterations >= estimator.getMaxIter()
    ):
        *_, previous_loss, final_loss = model.summary.objectiveHistory
        logger.warning(
            "logistic regression used all its steps; the last gained %.2g",
            previous_loss - final_loss,
        )
    if model.hasParam("probabilityCol"):
        return replace(untrained, model=model)
    # Platt scaling: calibrate the margins with a logistic regression (Platt, 1999).
    margins_df = (
        model.setRawPredictionCol("_margins")
        .setPredictionCol("_side")
        .transform(examples_df)
    )
    return replace(
        untrained,
        model=model,
        calibration=logistic(steps=30).setFeaturesCol("_margins").fit(margins_df),
    )


def fit_regressor(
    train_df: DataFrame, key: str, target: ColumnOrName, estimator: Estimator, name: str
) -> PipelineModel:
    """Fit on ``features`` for rows with a finite ``target``. The model adds the column ``name`` and can be saved."""
    examples_df = train_df.select(
        key, FEATURES_COL, finite_or_null(target).alias("label")
    ).filter(F.isnotnull("label"))
    num_rows, min_label, max_label = examples_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double('{min_label or 0.0}') AS {name} FROM __THIS__"
                )
            ]
        )
    return PipelineModel(
        [
            estimator.copy()
            .setPredictionCol(name)
            .fit(_repartition_for_training(examples_df, key, num_rows))
        ]
    )
