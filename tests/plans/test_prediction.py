"""Test supervised jobs: compare exact computations with NumPy and pandas, and evaluate models on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sparkathlon.plans.audits import cohort_answer_sheet, rare_class_outlier
from sparkathlon.plans.prediction import (
    alert_failure,
    car_price,
    clip_action,
    deposit_campaign,
    fold_model,
    grid_search,
    hazard_monitor,
    linear_price,
    multi_target,
    reading_time,
    robust_surface,
    signal_inlier,
    tabular_baseline,
)
from sparkathlon.plans.prediction.model_selection import (
    feature_importance,
    learner_leaderboard,
)
from sparkathlon.sources.tables import (
    CONTACT_NUMERIC_COLUMNS,
    HAZARD_CLASSES,
    LISTING_NUMERIC_COLUMNS,
    MEASUREMENT_COLUMNS,
)
from tests.brute_force import mahalanobis_distances, principal_axes
from tests.support import (
    to_indexed_pandas,
    pairwise_auc,
    read_table,
    standardize_measurements,
    read_output_csv,
    read_output_report,
)


def join_validation_labels(
    predictions: pd.DataFrame, source: pd.DataFrame
) -> pd.DataFrame:
    """Return the validation predictions joined to their source rows.

    Asserts that the predictions cover exactly the validation and test splits.
    """
    assert list(predictions.index) == sorted(
        source.index[source.split.isin(["valid", "test"])]
    )
    return predictions.join(source, rsuffix="_given").query("split == 'valid'")


def filter_valid_prices(listings: pd.DataFrame) -> pd.DataFrame:
    return listings[np.isfinite(listings.price) & (listings.price > 0)]


def median_baseline_mae(listings: pd.DataFrame) -> float:
    train, valid = (
        filter_valid_prices(listings[listings.split == split]).price
        for split in ("train", "valid")
    )
    return (valid - train.median()).abs().mean()


def test_deposit_campaign(spark, tables, exported, tmp_path):
    contacts = read_table(tables, "bank_contacts")
    rows = to_indexed_pandas(
        deposit_campaign.run(spark, exported("bank_contacts"), str(tmp_path)).rows
    )
    valid = join_validation_labels(rows, contacts).query("deposit in (0, 1)")
    confusion_matrix = pd.crosstab(valid.deposit, valid.predicted).to_numpy()
    macro_f1 = (
        2
        * confusion_matrix.diagonal()
        / (confusion_matrix.sum(axis=0) + confusion_matrix.sum(axis=1))
    ).mean()
    assert (
        read_output_report(tmp_path)["valid"]["macro_f1"] == pytest.approx(macro_f1)
        and macro_f1 >= 0.65
    )

    train, test = (
        contacts[contacts.split == split].sort_index() for split in ("train", "test")
    )
    numeric = train[list(CONTACT_NUMERIC_COLUMNS)]
    z_scores = (
        ((test[numeric.columns] - numeric.mean()) / numeric.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )
    pc1, pc2 = ((z_scores - z_scores.mean(axis=0)) @ principal_axes(z_scores, 2)).T
    assert (
        list(rows.side[test.index]) == list(10 * pc1 - 1 > pc2)
        and valid.side.isna().all()
    )

    month_counts = (
        train[train.contact_kind == "telephone"].groupby("contact_month").size()
    )
    summary = [
        train.groupby("job").deposit.mean().idxmax(),
        (-month_counts).sort_values(kind="stable").index[1],
    ]
    answers = read_output_csv(tmp_path / "answers")
    assert (
        [row["answer"] for row in answers[:2]]
        == summary
        == list(rows[["top_job", "second_month"]].iloc[0])
    )
    assert len(answers) == 2 + 2 * len(test)


def test_car_price(spark, tables, exported, tmp_path):
    listings = read_table(tables, "car_listings")
    rows = to_indexed_pandas(
        car_price.run(spark, exported("car_listings"), str(tmp_path)).rows
    )
    valid = filter_valid_prices(join_validation_labels(rows, listings))
    assert rows.predicted_price.between(0, np.inf, inclusive="neither").all()
    assert (
        valid.price - valid.predicted_price
    ).abs().mean() <= 0.65 * median_baseline_mae(listings)
    null_counts = listings.colour.isna().groupby(listings.split).sum()
    assert read_output_report(tmp_path)["nulls"]["colour"] == {
        "train": null_counts["train"],
        "test": null_counts["test"],
    }
    assert (
        len(read_output_csv(tmp_path / "predictions"))
        == (listings.split == "test").sum()
    )


def test_hazard_monitor(spark, tables, exported, tmp_path):
    readings = read_table(tables, "sensor_readings")
    rows = to_indexed_pandas(
        hazard_monitor.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    valid = join_validation_labels(rows, readings).dropna(subset="hazard")
    assert (valid.predicted == valid.hazard).mean() >= 0.9

    scaled = standardize_measurements(readings)
    is_train = readings.split == "train"
    labels = (
        readings.hazard[is_train]
        .map({hazard: code for code, hazard in enumerate(HAZARD_CLASSES)})
        .dropna()
    )
    top_features = scaled[
        scaled.loc[labels.index].rank().corrwith(labels.rank()).nlargest(6).index
    ]
    normal = top_features[is_train & (readings.hazard == "NORMAL")]
    distances = pd.Series(
        mahalanobis_distances(normal.to_numpy(), top_features.to_numpy()),
        readings.index,
    )
    thresholds = distances[is_train].quantile([0.33, 0.66])
    assert list(rows.distance) == pytest.approx(list(distances[rows.index]))
    bands = np.array(["LOW", "MEDIUM", "HIGH"])[
        np.searchsorted(thresholds, rows.distance.round(2), side="right")
    ]
    assert list(rows.risk_band) == list(bands)
    assert read_output_report(tmp_path)["watched_measurements"] == list(
        top_features.columns
    )
    assert [row["subtaskID"] for row in read_output_csv(tmp_path / "answers")[:13]] == [
        "1"
    ] * 12 + ["2"]


def test_alert_failure(spark, tables, exported, tmp_path):
    readings = read_table(tables, "sensor_readings").replace([np.inf, -np.inf], np.nan)
    rows = to_indexed_pandas(
        alert_failure.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    valid = join_validation_labels(rows, readings)
    assert np.isfinite(rows.predicted_score).all()
    assert (rows.predicted_failure == (rows.failure_probability >= 0.5)).all()
    assert pairwise_auc(valid.failure, valid.failure_probability) >= 0.75
    baseline_mae = (
        (
            valid.anomaly_score
            - readings.query("split == 'train'").anomaly_score.median()
        )
        .abs()
        .mean()
    )
    assert (
        valid.anomaly_score - valid.predicted_score
    ).abs().mean() <= 0.8 * baseline_mae


def test_clip_action(spark, tables, exported, tmp_path):
    frames = read_table(tables, "clip_frames").drop_duplicates(
        ["clip_id", "frame_number"]
    )
    rows = to_indexed_pandas(
        clip_action.run(spark, exported("clip_frames"), str(tmp_path)).rows
    )
    valid = join_validation_labels(rows, frames.drop_duplicates("clip_id")).dropna(
        subset=["action_class", "camera"]
    )
    assert list(rows.frames) == list(frames.clip_id.value_counts()[rows.index])
    probabilities = np.stack(rows.action_probabilities)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert list(probabilities.argmax(axis=1)) == list(rows.predicted_action)
    assert (valid.predicted_action == valid.action_class).mean() >= 0.75
    assert (valid.predicted_camera == valid.camera).mean() >= 0.65


def test_reading_time(spark, tables, exported, tmp_path):
    words = read_table(tables, "word_readings")
    group_keys = ["split", "text_name", "participant_id"]
    rows = to_indexed_pandas(
        reading_time.run(spark, exported("word_readings"), str(tmp_path)).rows
    )
    valid = join_validation_labels(rows, words).loc[
        lambda df: np.isfinite(df.reading_ms)
    ]
    r_squared = 1 - (
        (valid.reading_ms - valid.predicted_ms) ** 2
    ).mean() / valid.reading_ms.var(ddof=0)
    score = 50 * (abs(valid.reading_ms.corr(valid.predicted_ms)) + max(r_squared, 0))
    assert (
        read_output_report(tmp_path)["valid"]["score"] == pytest.approx(score)
        and score >= 35
    )

    train = words[(words.split == "train") & np.isfinite(words.reading_ms)]
    skip_rate = (
        train.assign(skipped=train.reading_ms == 0)
        .groupby(group_keys)
        .skipped.mean()
        .mean()
    )
    thresholds = rows.groupby(group_keys).raw_ms.transform("quantile", skip_rate)
    assert list(rows.zero_share.unique()) == [pytest.approx(skip_rate)]
    assert list(rows.predicted_ms) == list(
        rows.raw_ms.where(rows.raw_ms >= thresholds, 0.0)
    )


def test_fold_model(spark, tables, exported, tmp_path):
    rows = to_indexed_pandas(
        fold_model.run(spark, exported("bank_contacts"), str(tmp_path)).rows
    )
    valid = join_validation_labels(rows, read_table(tables, "bank_contacts"))
    first_row = rows.iloc[0]
    assert pairwise_auc(valid.deposit, valid.probability) >= 0.75
    assert (rows.predicted == (rows.probability >= 0.91)).all()
    cv_scores = first_row.fold_accuracy
    assert (len(cv_scores), first_row.best_fold) == (5, cv_scores.argmax())
    assert (first_row.mean_accuracy, first_row.accuracy_deviation) == pytest.approx(
        (cv_scores.mean(), cv_scores.std())
    )


def test_grid_search(spark, tables, exported, tmp_path):
    listings = read_table(tables, "car_listings")
    rows = to_indexed_pandas(
        grid_search.run(spark, exported("car_listings"), str(tmp_path)).rows
    )
    assert (
        list(rows.index[rows.is_best])
        == list(rows.valid_error.dropna().index)
        == [rows.mean_error.idxmin()]
    )
    assert rows.valid_error.max() <= 0.8 * median_baseline_mae(listings)

    train = filter_valid_prices(listings[listings.split == "train"]).sort_index()
    numeric = train[list(LISTING_NUMERIC_COLUMNS)]
    one_hot = pd.get_dummies(
        train[list(grid_search.CATEGORICAL_FEATURES)], dummy_na=True
    )
    features = np.column_stack(
        [((numeric - numeric.mean()) / numeric.std(ddof=0)).fillna(0), one_hot]
    )
    target = np.log(train.price.to_numpy())
    errors = []
    for fold in np.array_split(np.arange(len(train)), 5):
        x = np.delete(features, fold, axis=0)
        y = np.delete(target, fold)
        centred = x - x.mean(axis=0)
        weights = np.linalg.solve(
            centred.T @ centred + 10 * np.eye(x.shape[1]), centred.T @ y
        )
        predictions = (features[fold] - x.mean(axis=0)) @ weights + y.mean()
        errors.append(np.abs(np.exp(predictions) - np.exp(target[fold])).mean())
    assert list(rows.fold_errors["ridge=10, target=log"]) == pytest.approx(errors)


def test_multi_target(spark, tables, exported, tmp_path):
    rows = to_indexed_pandas(
        multi_target.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    valid = join_validation_labels(
        rows, read_table(tables, "sensor_readings").replace([np.inf, -np.inf], np.nan)
    )
    assert list(rows.answer) == [
        ";".join(f"{value:.6f}" for value in values) for values in rows.predicted
    ]
    for target, predictions in zip(
        multi_target.TARGET_COLUMNS, np.stack(valid.predicted).T
    ):
        assert ((valid[target] - predictions) ** 2).mean() <= 0.5 * valid[target].var(
            ddof=0
        )


def test_linear_price(spark, tables):
    listings = read_table(tables, "car_listings")
    rows = to_indexed_pandas(linear_price.linear_price_job(spark, tables))
    train = listings[listings.split == "train"]
    numeric_columns = list(LISTING_NUMERIC_COLUMNS)
    features = (
        listings[numeric_columns]
        .fillna(train[numeric_columns].median())
        .assign(one=1.0)
    )
    weights = np.linalg.lstsq(
        features.loc[filter_valid_prices(train).index], filter_valid_prices(train).price
    )[0]
    valid = filter_valid_prices(join_validation_labels(rows, listings))
    assert list(rows.predicted_price) == pytest.approx(
        list(features.loc[rows.index] @ weights)
    )
    assert rows.valid_rmse.iloc[0] == pytest.approx(
        ((valid.price - valid.predicted_price) ** 2).mean() ** 0.5
    )


def test_feature_importance(spark, tables):
    train = read_table(tables, "bank_contacts").query("split == 'train'")
    rows = to_indexed_pandas(feature_importance(spark, tables)).sort_values("place")
    assert (
        rows.index[0]
        == train[list(CONTACT_NUMERIC_COLUMNS)].corrwith(train.deposit).abs().idxmax()
    )
    assert (
        rows.importance.sum() == pytest.approx(1)
        and rows.importance.is_monotonic_decreasing
    )
    assert list(rows.kept) == [True] * 5 + [False] * 5


def test_learner_leaderboard(spark, tables):
    valid = read_table(tables, "bank_contacts").query(
        "split == 'valid' and deposit in (0, 1)"
    )
    priors = valid.deposit.value_counts(normalize=True)
    rows = to_indexed_pandas(learner_leaderboard(spark, tables)).sort_values("place")
    assert len(rows) == 5 and rows.cross_entropy.is_monotonic_increasing
    assert (
        rows.accuracy.min() > priors.max()
        and rows.cross_entropy.max() < -(priors * np.log(priors)).sum()
    )


def test_baseline_regression_on_guide_prices(spark, tables):
    listings = read_table(tables, "car_listings").assign(
        price=lambda df: df.guide_price
    )
    valid = filter_valid_prices(
        join_validation_labels(
            to_indexed_pandas(tabular_baseline.tabular_baseline_job(spark, tables)),
            listings,
        )
    )
    assert (valid.price - valid.predicted).abs().mean() <= 0.75 * median_baseline_mae(
        listings
    )


def test_baseline_regression_on_actual_prices(spark, tables, exported, tmp_path):
    listings = read_table(tables, "car_listings")
    options = {
        "task": "regress-log",
        "texts": ["title", "extras"],
        "exclude": ["guide_price"],
    }
    result = tabular_baseline.run(
        spark, exported("car_listings"), str(tmp_path), "listing_id", "price", **options
    )
    valid = filter_valid_prices(
        join_validation_labels(to_indexed_pandas(result.rows), listings)
    )
    # Actual prices are less noisy than guide prices, so the error bound is tighter.
    assert (valid.price - valid.predicted).abs().mean() <= 0.65 * median_baseline_mae(
        listings
    )


def test_baseline_classification_from_train_and_test_csv(spark, tmp_path):
    pets = pd.DataFrame(
        {"Pet ID": range(300), "Top speed (km.h)": np.arange(300) % 7, "tame": True}
    )
    pets["sound"] = ["a loud Woof", "Meow, meow", "tweet"] * 100
    pets["kind"] = ["dog", "cat", "bird"] * 100
    pets[6:].to_csv(tmp_path / "train.csv", index=False)
    pets[:6].drop(columns="kind").to_csv(tmp_path / "test.csv", index=False)
    result = tabular_baseline.run(
        spark, str(tmp_path), str(tmp_path / "out"), "Pet ID", "kind", texts=["sound"]
    )
    assert result.report["valid"]["accuracy"] == 1
    predictions = {
        int(row["Pet ID"]): row["kind"]
        for row in read_output_csv(tmp_path / "out" / "predictions")
    }
    assert predictions == pets.kind[:6].to_dict()


def quadratic_design_matrix(readings: pd.DataFrame) -> np.ndarray:
    x, y = readings.sensor_x, readings.sensor_y
    return np.column_stack([x * 0 + 1, x, y, x * x, y * y, x * y])


def max_inlier_count(
    design_matrix: np.ndarray, energy: pd.Series, threshold: float
) -> int:
    subsets = np.random.default_rng(0).integers(
        len(design_matrix), size=(3000, design_matrix.shape[1])
    )
    coefficients = (
        np.linalg.pinv(design_matrix[subsets]) @ energy.to_numpy()[subsets, None]
    )[:, :, 0]
    return (
        (np.abs(coefficients @ design_matrix.T - energy.to_numpy()) <= threshold)
        .sum(axis=1)
        .max()
    )


def test_robust_surface(spark, tables, exported, tmp_path):
    readings = read_table(tables, "sensor_readings").sort_index()
    readings = readings[
        np.isfinite(readings[list(robust_surface.SURFACE_COLUMNS)]).all(axis=1)
    ]
    rows = to_indexed_pandas(
        robust_surface.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    train = readings[readings.split == "train"]
    threshold = rows.threshold.iloc[0]
    assert threshold == pytest.approx(0.275 * train.flux_energy.std())
    assert list(rows.predicted) == pytest.approx(
        list(quadratic_design_matrix(readings) @ rows.weights.iloc[0])
    )
    assert list(rows.inlier) == list(
        (rows.predicted - readings.flux_energy).abs() <= threshold
    )
    assert rows.inlier[train.index].sum() >= 0.95 * max_inlier_count(
        quadratic_design_matrix(train), train.flux_energy, threshold
    )


def test_signal_inlier(spark, tables, exported, tmp_path):
    readings = read_table(tables, "sensor_readings").sort_index()
    rows = to_indexed_pandas(
        signal_inlier.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    has_label = np.isfinite(readings[list(robust_surface.SURFACE_COLUMNS)]).all(
        axis=1
    ) & (readings.split != "test")
    assert (
        list(rows.on_surface.notna()) == list(has_label)
        and rows.predicted.isin([0, 1]).all()
    )
    train = readings[has_label & (readings.split == "train")]
    valid = rows[rows.split == "valid"]
    max_inliers = max_inlier_count(
        quadratic_design_matrix(train)[:, 1:], train.flux_energy, 525
    )
    assert rows.on_surface[train.index].sum() >= 0.95 * max_inliers
    correlation = valid.on_surface.corr(valid.predicted)
    assert (
        read_output_report(tmp_path)["valid_matthews"] == pytest.approx(correlation)
        and correlation >= 0.65
    )


def test_rare_class_outlier(spark, tables, exported, tmp_path):
    train = read_table(tables, "sensor_readings").query("split == 'train'")
    values = train[list(MEASUREMENT_COLUMNS)]
    healthy, failed = (
        values[np.isfinite(values).all(axis=1) & (train.failure == label)]
        for label in (0, 1)
    )
    above_mean_count = (failed.vibration > healthy.vibration.mean()).sum()
    mean_diff = failed.vibration.mean() - healthy.vibration.mean()
    distance = mahalanobis_distances(failed.to_numpy(), failed.to_numpy()).mean()
    (row,) = rare_class_outlier.run(
        spark, exported("sensor_readings"), str(tmp_path)
    ).rows.collect()
    assert tuple(row) == pytest.approx(
        (len(failed), above_mean_count, abs(mean_diff), distance)
    )
    assert [row["answer"] for row in read_output_csv(tmp_path / "answers")] == [
        str(above_mean_count),
        f"{distance:.2f}",
    ]


def test_cohort_answer_sheet_writes_integer_counts_and_rounded_percentages(
    spark, exported, tmp_path
):
    cohort_answer_sheet.run(spark, exported("bank_contacts"), str(tmp_path))
    decimals = {
        (row["subtaskID"], len(row["answer"].partition(".")[2]))
        for row in read_output_csv(tmp_path / "answers")
    }
    assert {pair for pair in decimals if pair[1]} == {("3", 6), ("5", 2), ("6", 6)}
