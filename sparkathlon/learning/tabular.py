"""Gradient-boosted trees for tables with train/valid/test splits and numeric, categorical and token-list features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.numeric import finite_or_null
from sparkathlon.learning.boosting import (
    BoostedTrees,
    BoostingParams,
    fit_boosted_trees,
)
from sparkathlon.learning.supervised import Classifier
from sparkathlon.learning.target_statistics import with_target_encoding
from sparkathlon.runtime import materialize

# Capped because every leaf and every category stores one value per class.
MAX_CLASSES = 256


@dataclass(frozen=True)
class BoostingResult:
    """Validation and test rows with ``predicted`` and, for classification, ``probabilities`` in ``classes`` order."""

    rows: DataFrame
    model: BoostedTrees
    classes: list


def calendar_features(time: ColumnOrName) -> list[Column]:
    """Extract numeric features from a date or timestamp: epoch day, month, day of year/month/week, hour and minute."""
    time = as_column(time).cast("timestamp_ntz")
    extractors = (F.month, F.dayofyear, F.dayofmonth, F.weekday, F.hour, F.minute)
    return [F.unix_date(time.cast("date")), *(extract(time) for extract in extractors)]


def fit_predict_boosted(
    df: DataFrame,
    key: ColumnOrName,
    target: ColumnOrName,
    params: BoostingParams,
    numeric_cols: Sequence[ColumnOrName],
    token_lists: Sequence[Column] = (),
) -> BoostingResult:
    """Fit on the train split with early stopping on the validation split, then predict the validation and test rows.

    Missing numeric values and unseen tokens are supported. A validation row whose class is absent from the train split
    counts as misclassified.
    """
    target = as_column(target)
    is_train = F.col("split") == "train"
    label_encoder = None
    label = finite_or_null(target)
    targets = [F.col("_label")]
    if params.loss == "softmax":
        classes_df = (
            df.filter(is_train)
            .select(target.alias("class"))
            .dropna()
            .distinct()
            .orderBy("class")
        )
        label_encoder = Classifier(
            [row[0] for row in classes_df.take(MAX_CLASSES + 1)],
            classes_df.dtypes[0][1],
            None,
        )
        if len(label_encoder.classes) > MAX_CLASSES:
            raise ValueError(
                f"boosted trees are meant for at most {MAX_CLASSES} classes"
            )
        label = label_encoder.place_of(target)
        targets = [
            (F.col("_label") == index).cast("double")
            for index in range(max(len(label_encoder.classes), 1))
        ]

    labelled_df = df.withColumns({"_example": as_column(key), "_label": label})
    encoded_df = with_target_encoding(
        labelled_df, "_example", token_lists, targets, is_train
    )
    features = F.concat(
        F.array(F.lit(0.0), *map(finite_or_null, numeric_cols)), "_statistics"
    )
    training_cols = {
        "key": F.col("_example"),
        "inputs": features,
        "label": F.col("_label"),
        "is_valid": ~is_train,
    }
    aliased_cols = (column.alias(name) for name, column in training_cols.items())
    examples_df = materialize(
        encoded_df.select(F.struct(*df.columns).alias("row"), *aliased_cols)
    )
    model = fit_boosted_trees(
        examples_df.filter(F.col("row.split").isin("train", "valid")),
        "key",
        params,
        len(targets),
    )

    eval_df = examples_df.filter(F.col("row.split").isin("valid", "test"))
    if label_encoder is None:
        return BoostingResult(
            materialize(
                eval_df.select("row.*", model.predict("inputs")[0].alias("predicted"))
            ),
            model,
            [],
        )
    scored_df = eval_df.select(
        "row.*",
        F.slice(model.predict("inputs"), 1, len(label_encoder.classes)).alias(
            "probabilities"
        ),
    )
    predictions_df = scored_df.withColumn(
        "predicted", label_encoder.most_likely("probabilities")
    )
    return BoostingResult(materialize(predictions_df), model, label_encoder.classes)
