"""Test the boosted tree, neural network, kernel classifier, subspace search and graph cut jobs on stored tables."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sparkathlon.learning.kernels import fit_kernel_classifier
from sparkathlon.plans.clustering.subspaces import hidden_channel_source
from sparkathlon.plans.prediction import pairwise_ranking, tabular_baseline
from sparkathlon.plans.prediction.journey_kind import journey_kind_job
from sparkathlon.plans.prediction.kernel_classifier import kernel_classifier_job
from sparkathlon.plans.prediction.motion_forecast import (
    FRAME_KEY,
    build_motion_examples,
    motion_forecast_job,
)
from sparkathlon.plans.prediction.neural_regression import neural_regression_job
from sparkathlon.plans.prediction.speed_forecast import speed_forecast_job
from sparkathlon.sources.tables import CHANNELS, JOINT_COLUMNS, load_table
from tests.brute_force import svm_decision_values
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    read_table,
    standardize_measurements,
    write_table,
    read_output_csv,
)


@pytest.fixture(scope="module")
def pings(tables) -> pd.DataFrame:
    valid_pings = (
        read_table(tables, "vehicle_positions")
        .drop_duplicates("ping_id")
        .dropna(subset="recorded_at")
    )
    return valid_pings.assign(date=valid_pings.recorded_at.dt.date)


def test_journey_kind(spark, tables, pings):
    positions = pings[["latitude", "longitude"]]
    gps_fixes = pings[np.isfinite(positions).all(axis=1) & (positions != 0).any(axis=1)]
    labels = gps_fixes.groupby(["vehicle_id", "date"]).vehicle_type.min()
    is_train = labels.index.get_level_values(0) % 7 < 5
    priors = labels[is_train].value_counts(normalize=True).sort_index()
    rows = (
        journey_kind_job(spark, tables)
        .toPandas()
        .set_index(["vehicle_id", "journey_date"])
        .sort_index()
    )
    assert list(rows.index) == list(labels.index[~is_train])
    probs = np.stack(rows.probabilities)
    assert (
        np.allclose(probs.sum(axis=1), 1)
        and (priors.index[probs.argmax(axis=1)] == rows.predicted_type).all()
    )
    one_hot_labels = labels[~is_train].values[:, None] == priors.index.values
    assert (rows.predicted_type.values == labels[~is_train])[
        one_hot_labels.any(axis=1)
    ].mean() >= 0.6
    assert np.log(probs[one_hot_labels]).sum() > (one_hot_labels @ np.log(priors)).sum()


def test_speed_forecast(spark, tables, pings):
    speeds = (
        pings[pings.speed_kmh.between(0, np.inf, "neither")]
        .groupby(["vehicle_id", "date"])
        .speed_kmh.mean()
    )
    is_train = speeds.index.get_level_values(1) < pd.Timestamp("2025-02-01").date()
    rows = (
        speed_forecast_job(spark, tables)
        .toPandas()
        .set_index(["vehicle_id", "service_date"])
        .sort_index()
    )
    assert list(rows.index) == list(speeds.index[~is_train]) and np.allclose(
        rows.mean_kmh, speeds[~is_train]
    )
    mae = (rows.mean_kmh - rows.predicted_kmh).abs().mean()
    assert mae <= 0.75 * (rows.mean_kmh - speeds[is_train].median()).abs().mean()


def test_neural_regression_fits_energy_surface(spark, tables):
    rows = to_indexed_pandas(neural_regression_job(spark, tables))
    energy = (
        read_table(tables, "sensor_readings")
        .query("split in ('valid', 'test')")
        .flux_energy.sort_index()
    )
    assert list(rows.index) == list(energy.index) and np.isfinite(rows.predicted).all()
    energy = energy[np.isfinite(energy)]
    assert 1 - ((energy - rows.predicted) ** 2).mean() / energy.var(ddof=0) >= 0.18


def test_baseline_learns_date_features_despite_outliers(spark, tmp_path):
    days = pd.DataFrame(
        {"id": range(1_000), "day": pd.date_range("2020-01-01", periods=1_000)}
    )
    days["sales"] = np.where(days.day.dt.weekday >= 5, 30.0, 10.0)
    days[:-14].assign(sales=days.sales + 5_000 * (days.id % 20 == 0)).to_csv(
        tmp_path / "train.csv", index=False
    )
    days[-14:].drop(columns="sales").to_csv(tmp_path / "test.csv", index=False)
    result = tabular_baseline.run(
        spark, str(tmp_path), str(tmp_path / "out"), "id", "sales", "regress-absolute"
    )
    assert to_indexed_pandas(
        result.rows.where("split = 'test'")
    ).predicted.values == pytest.approx(days.sales[-14:].values, abs=1)


def test_hidden_channel_source_finds_low_rank_subspace(spark, tables):
    rows = to_indexed_pandas(hidden_channel_source(spark, tables))
    readings = (
        read_table(tables, "channel_readings")
        .loc[rows.index, list(CHANNELS)]
        .drop_duplicates()
    )
    singular_values = np.linalg.svd(readings - readings.mean(), compute_uv=False)
    assert (
        len(readings) == 20
        and rows.residual.max() < 0.002
        and singular_values[3] < 0.01 < singular_values[2]
    )


def test_motion_forecast(spark, tables):
    frames = read_table(tables, "clip_frames")
    frames = frames[np.isfinite(frames[list(JOINT_COLUMNS)]).all(axis=1)].set_index(
        list(FRAME_KEY)
    )
    poses = dict(zip(frames.index, frames[list(JOINT_COLUMNS)].values))
    examples = {}
    for (clip_id, frame_number), split in frames.split.items():
        if all((clip_id, frame_number - lag) in poses for lag in range(4)):
            window = np.array(
                [poses[clip_id, frame_number - lag] for lag in (3, 2, 1, 0)]
            )
            deltas = np.diff(window, axis=0)
            examples[clip_id, frame_number] = (
                split,
                np.append(window[:3], deltas[:2]).tolist(),
                deltas[2].tolist(),
            )
    examples_df = build_motion_examples(
        load_table(spark, tables, "clip_frames"), stretch_frames=5
    )
    assert_same_rows(examples_df, [key + example for key, example in examples.items()])

    rows = sorted(motion_forecast_job(spark, tables).collect())
    assert [row[:2] for row in rows] == sorted(
        key for key in examples if examples[key][0] in ("valid", "test")
    )
    targets, predicted = np.array(
        [(examples[row[:2]][2], row.predicted) for row in rows]
    ).swapaxes(0, 1)
    assert np.linalg.norm(targets - predicted) <= 0.75 * np.linalg.norm(targets)
    assert np.array([row.answer.split(";") for row in rows], float) == pytest.approx(
        predicted, abs=5.1e-7
    )


def test_kernel_classifier_approximates_exact_svm(spark, tables):
    readings = read_table(tables, "sensor_readings")
    rows = to_indexed_pandas(kernel_classifier_job(spark, tables))
    features = standardize_measurements(readings)
    labels = 2 * (readings.hazard.dropna() == "OVERHEAT") - 1
    train, valid = (labels[readings.split == split] for split in ("train", "valid"))
    expected = svm_decision_values(
        features.loc[train.index].values,
        train.values,
        features.loc[rows.index].values,
        1 / 8,
    )
    assert (
        len(rows) == readings.split.isin(["valid", "test"]).sum()
        and np.abs(rows.score - expected).mean() < 0.06
    )
    y_pred = rows.predicted[valid.index] == 1
    y_true = valid == 1
    assert (rows.predicted == np.sign(rows.score)).all()
    assert 2 * sum(y_pred & y_true) >= 0.85 * (sum(y_pred) + sum(y_true))


@pytest.mark.parametrize(("count", "score"), [(0, -1), (3, 1)])
def test_kernel_classifier_handles_empty_or_single_class_input(spark, count, score):
    df = spark.range(3).selectExpr("id", "array(double(id)) AS vector", "1 AS sign")
    model = fit_kernel_classifier(df.limit(count), "id", "vector", "sign", 1.0)
    assert df.select(model.score("vector")).first()[0] == score


def test_pairwise_ranking_ranks_within_lots_and_reports_accuracy(
    spark, tables, tmp_path
):
    listings = pq.read_table(f"{tables}/car_listings.parquet").to_pylist()
    listings = [
        listing
        for listing in listings
        if listing["split"] == "test" or 0 < (listing["price"] or 0) < np.inf
    ]
    for split, lot_no in product(("train", "valid", "test"), range(4)):
        lot = (
            listing
            for listing in listings
            if (listing["split"], listing["listing_id"] % 4) == (split, lot_no)
        )
        write_table(tmp_path / "lots" / split / f"lot_{lot_no}", "car_listings", lot)
    result = pairwise_ranking.run(spark, str(tmp_path / "lots"), str(tmp_path / "out"))
    rows = to_indexed_pandas(result.rows).join(read_table(tables, "car_listings").price)
    valid = rows[rows.split == "valid"]
    pairs = valid.merge(valid, on="lot_no").query("price_x > price_y")
    assert (
        0.8
        <= (pairs.score_x > pairs.score_y).mean()
        == pytest.approx(result.report["valid_pairs_in_order"])
    )
    first_lot = rows.query("split == 'test' and lot_no == 0").sort_values("place")
    assert read_output_csv(tmp_path / "out" / "answers")[0]["answer"] == " ".join(
        map(str, first_lot.index)
    )
