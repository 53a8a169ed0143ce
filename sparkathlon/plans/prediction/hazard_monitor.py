"""Safety sensor monitoring: anomaly scoring, risk banding and hazard classification."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import band, finite_or_null, recode
from sparkathlon.learning.features import FeatureEncoder
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.operators.metrics import classification_summary
from sparkathlon.operators.moments import mahalanobis, vector_moments
from sparkathlon.operators.quantiles import quantiles
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.operators.statistics import spearman_correlations
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import (
    build_row_answers,
    build_summary_answers,
    write_answers,
)
from sparkathlon.sources.tables import HAZARD_CLASSES, MEASUREMENT_COLUMNS

NUM_RISK_FEATURES = 6
RISK_QUANTILES = (0.33, 0.66)
RISK_BANDS = ("LOW", "MEDIUM", "HIGH")


def compute_class_stats(train_df: DataFrame) -> dict[str, float | None]:
    """Return each hazard class's percentage of the training rows, mean temperature and mean gas reading."""
    agg_exprs = {}
    for hazard in HAZARD_CLASSES:
        is_hazard = F.col("hazard") == hazard
        agg_exprs[f"{hazard}_percent"] = F.try_divide(
            100 * F.count_if(is_hazard), F.count("*")
        )
        for name in ("temp_c", "gas_raw"):
            agg_exprs[f"{hazard}_mean_{name}"] = F.avg(
                F.when(is_hazard, finite_or_null(name))
            )
    return (
        train_df.agg(
            *(F.round(expr, 2).alias(name) for name, expr in agg_exprs.items())
        )
        .first()
        .asDict()
    )


def fit_risk_model(
    train_df: DataFrame, scaler: Standardiser
) -> tuple[Column, list[str], list[float]]:
    """Return the Mahalanobis distance from the normal class, the features it uses and the risk band thresholds.

    Selects the measurements with the highest Spearman correlation with hazard severity.
    """
    severity = recode(
        "hazard", {hazard: code for code, hazard in enumerate(HAZARD_CLASSES)}
    )
    imputed_df = train_df.select(
        *(scaler.filled(name).alias(name) for name in MEASUREMENT_COLUMNS),
        severity.alias("severity"),
    )
    correlations = spearman_correlations(imputed_df, MEASUREMENT_COLUMNS, "severity")
    ranked_cols = sorted(
        MEASUREMENT_COLUMNS,
        key=lambda name: (
            math.inf if correlations[name] is None else -correlations[name]
        ),
    )
    selected_cols = ranked_cols[:NUM_RISK_FEATURES]
    features = scaler.vector(selected_cols)
    distance = mahalanobis(
        features,
        vector_moments(
            train_df.filter(F.col("hazard") == HAZARD_CLASSES[0]),
            features,
            len(selected_cols),
        ),
    )
    thresholds = quantiles(
        materialize(train_df.select(distance.alias("distance"))),
        "distance",
        RISK_QUANTILES,
    )
    return distance, selected_cols, [threshold or 0.0 for threshold in thresholds]


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor reading CSV splits and write ``answers`` and ``report.json``."""
    readings_df = read_contest_splits(
        spark,
        input_dir,
        "sensor_readings",
        "reading_id",
        *MEASUREMENT_COLUMNS,
        "hazard",
    )
    train_df = filter_splits(readings_df, "train")
    encoder = FeatureEncoder(
        Standardiser.fit_with_medians(train_df, MEASUREMENT_COLUMNS)
    )
    encoded_df = encoder.encode(train_df.filter(F.col("hazard").isin(*HAZARD_CLASSES)))
    (distance, selected_cols, thresholds), model, class_stats = run_concurrently(
        spark,
        lambda: fit_risk_model(train_df, encoder.numbers),
        lambda: fit_classifier(encoded_df, "reading_id", "hazard", logistic()),
        lambda: compute_class_stats(train_df),
    )
    scored_df = model.with_prediction(
        encoder.encode(held_out(readings_df)), "predicted"
    ).withColumn("distance", distance)
    rounded_distance = F.bround("distance", 2)
    risk_band = band(rounded_distance, thresholds, RISK_BANDS).alias("risk_band")
    prediction = F.coalesce("predicted", F.lit(HAZARD_CLASSES[0])).alias("predicted")
    scored_df = materialize(
        scored_df.select(
            "reading_id", "split", "distance", risk_band, prediction, "hazard"
        )
    )

    write_answers(
        f"{output_dir}/answers",
        build_summary_answers(
            spark, ((1, name, value) for name, value in class_stats.items())
        ),
        build_row_answers(
            filter_splits(scored_df, "test"),
            "reading_id",
            {2: rounded_distance, 3: "risk_band", 4: "predicted"},
        ),
    )
    report = {
        "watched_measurements": selected_cols,
        "risk_quantiles": thresholds,
        "classes": class_stats,
        "valid": classification_summary(
            filter_splits(scored_df, "valid"), "hazard", "predicted"
        ),
    }
    return JobResult(scored_df.drop("hazard"), report).reported(output_dir)


def hazard_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Mahalanobis distance, risk band and predicted hazard for each validation or test reading."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
