"""Test the clustering jobs against reference implementations and expected cluster properties."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from sparkathlon.plans.clustering import (
    anchored_cluster,
    cluster_baseline,
    component_cluster,
    density_cluster,
    mixture_cluster,
    moving_centres,
    nested_cluster,
)
from sparkathlon.plans.clustering.author_cluster import author_cluster_job
from sparkathlon.plans.clustering.linkage import linkage_merge_table
from sparkathlon.plans.clustering.masked_cluster import masked_cluster_job
from sparkathlon.plans.clustering.model_partition import two_model_partition
from sparkathlon.plans.clustering.night_depot import night_depot_job
from sparkathlon.plans.clustering.radial_population import classify_populations
from sparkathlon.plans.clustering.subspaces import (
    hidden_subspace_job,
    subspace_residual,
)
from sparkathlon.plans.clustering.text_cluster import text_cluster_job
from sparkathlon.plans.clustering.transit_zone import transit_zone_job
from sparkathlon.runtime import create_local_df
from sparkathlon.sources.tables import (
    CHANNELS,
    LISTING_NUMERIC_COLUMNS,
    MEASUREMENT_COLUMNS,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    write_text_file,
    read_table,
    standardize_measurements,
    get_valid_embeddings,
    read_output_csv,
)

POSITION_COLUMNS = ["sensor_x", "sensor_y"]
LAT_LON_COLUMNS = ["latitude", "longitude"]


@pytest.fixture(scope="module")
def readings(tables) -> pd.DataFrame:
    return read_table(tables, "sensor_readings").sort_index()


@pytest.fixture(scope="module")
def fixes(tables) -> pd.DataFrame:
    """Return deduplicated pings with valid coordinates and a town index derived from rounded latitude."""
    pings = (
        read_table(tables, "vehicle_positions").drop_duplicates("ping_id").sort_index()
    )
    pings = pings[
        np.isfinite(pings[LAT_LON_COLUMNS]).all(axis=1)
        & pings[LAT_LON_COLUMNS].any(axis=1)
    ]
    return pings.assign(
        town=pings.latitude.round().rank(method="dense").astype(int) - 1
    )


def test_transit_zones(spark, tables, fixes):
    centroids = fixes.groupby("town")[LAT_LON_COLUMNS].mean()
    towns_by_vehicle = fixes.groupby("vehicle_id").town.agg(list)
    town_set_counts = Counter(frozenset(towns) for towns in towns_by_vehicle)
    expected = [
        (
            vehicle_id,
            len(towns),
            towns[0],
            *centroids.loc[towns[0]],
            sorted(set(towns)),
            town_set_counts[frozenset(towns)],
        )
        for vehicle_id, towns in towns_by_vehicle.items()
    ]
    assert_same_rows(transit_zone_job(spark, tables), expected)


def test_night_depots(spark, tables, fixes):
    night_pings = fixes[
        (fixes.vehicle_type == 10) & fixes.recorded_at.dt.hour.between(3, 5)
    ]
    depots = sorted(night_depot_job(spark, tables).collect())
    points = night_pings[LAT_LON_COLUMNS].to_numpy()
    labels = np.linalg.norm(
        points[:, None] - sorted(depot[1:3] for depot in depots), axis=2
    ).argmin(axis=1)
    groups = night_pings.groupby(labels)
    assert_same_rows(
        depots,
        (
            (
                label,
                *group[LAT_LON_COLUMNS].mean(),
                len(group),
                group.vehicle_id.nunique(),
            )
            for label, group in groups
        ),
    )
    assert brute_force.kmeans_inertia(
        points, labels
    ) <= 1.05 * brute_force.best_kmeans_inertia(points, 3)


def test_density_clusters(spark, readings, exported, tmp_path):
    points = readings.loc[
        np.isfinite(readings[POSITION_COLUMNS]).all(axis=1), POSITION_COLUMNS
    ]
    scaled = ((points - points.mean()) / points.std(ddof=0)).to_numpy()
    expected = brute_force.brute_force_dbscan(points.index, scaled, 0.16, 5)
    result_df = density_cluster.run(
        spark, exported("sensor_readings"), str(tmp_path)
    ).rows
    assert_same_rows(
        result_df,
        (
            (key, is_core, cluster is None, cluster)
            for key, is_core, cluster in expected
        ),
    )


def test_moving_centres(spark, readings, exported, tmp_path):
    timestamps = pd.to_datetime(
        readings.logged_at, format="%Y-%m-%d %H:%M:%S", errors="coerce"
    )
    is_valid = timestamps.dt.strftime("%Y-%m-%d %H:%M:%S") == readings.logged_at
    is_valid &= np.isfinite(readings[POSITION_COLUMNS]).all(axis=1)
    result = moving_centres.run(
        spark, exported("sensor_readings"), str(tmp_path)
    ).rows.toPandas()
    result = result.sort_values(["logged_day", "track"])
    for day, positions in readings.loc[is_valid, POSITION_COLUMNS].groupby(
        timestamps.dt.date
    ):
        points = positions.to_numpy()
        centroids = result.loc[
            result.logged_day == day, ["centre_x", "centre_y"]
        ].to_numpy()
        if len(positions.drop_duplicates()) < 5:
            assert not len(centroids)
            continue
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        assert positions.groupby(labels).mean().sort_values(
            "sensor_x"
        ).to_numpy() == pytest.approx(centroids)
        assert brute_force.kmeans_inertia(
            points, labels
        ) <= 2 * brute_force.best_kmeans_inertia(points, 5, attempts=10)
    day_offsets = [
        (day - result.logged_day.min()).days for day in result.logged_day.unique()
    ]
    for axis in "xy":
        slopes, intercepts = np.polyfit(
            day_offsets, np.sort(result[f"centre_{axis}"].to_numpy().reshape(-1, 5)), 1
        )
        assert result[f"trend_{axis}"].to_numpy() == pytest.approx(
            (np.outer(day_offsets, slopes) + intercepts).ravel()
        )
        assert result[f"forecast_{axis}"].to_numpy()[-5:] == pytest.approx(
            500 * slopes + intercepts
        )
    last_row = read_output_csv(tmp_path / "answers")[-1]
    assert last_row["datapointID"] == "500|4" and re.fullmatch(
        r"-?\d+\.\d{3}\|-?\d+\.\d{3}", last_row["answer"]
    )


def test_component_clusters(spark, readings, exported, tmp_path):
    result = to_indexed_pandas(
        component_cluster.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    scaled = standardize_measurements(readings).to_numpy()
    is_train = (readings.split == "train").to_numpy()
    projected = scaled @ brute_force.principal_axes(scaled[is_train], 2)
    assert result[["pc1", "pc2"]].to_numpy() == pytest.approx(projected, abs=1e-9)
    assert result.explained_share.iloc[0] == pytest.approx(
        projected[is_train].var(axis=0).sum() / 8
    )
    points = projected[is_train]
    labels = result.cluster.to_numpy()[is_train]
    assert (
        set(labels) == {0, 1, 2, 3}
        and brute_force.nearest_centroid_accuracy(points, labels) == 1
    )
    assert brute_force.kmeans_inertia(
        points, labels
    ) <= 1.05 * brute_force.best_kmeans_inertia(points, 4)


def test_mixture_clusters(spark, readings, exported, tmp_path):
    result = to_indexed_pandas(
        mixture_cluster.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    memberships = np.stack(result.memberships)
    train = result[result.split == "train"]
    assert memberships.sum(axis=1) == pytest.approx(1) and list(
        memberships.argmax(axis=1)
    ) == list(result.component)
    covariance = standardize_measurements(readings).loc[train.index].cov(ddof=0)
    assert (
        train.log_density.mean()
        >= 1 - np.linalg.slogdet(2 * np.pi * np.e * covariance)[1] / 2
    )
    assert set(train.component) == {0, 1, 2} and np.isfinite(result.log_density).all()


def test_anchored_clusters(spark, readings, exported, tmp_path):
    result = to_indexed_pandas(
        anchored_cluster.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    complete = readings[np.isfinite(readings[list(MEASUREMENT_COLUMNS)]).all(axis=1)]
    assert result.side[result.is_anchor].to_dict() == {
        complete.query("split == 'train' and hazard == 'FIRE'").index[0]: 1
    }
    anchor_cluster_rate = (
        (result.side == 1)[result.split == "valid"].groupby(readings.hazard).mean()
    )
    assert anchor_cluster_rate["FIRE"] >= 0.8 and anchor_cluster_rate["NORMAL"] <= 0.1
    assert {row["ranking"] for row in read_output_csv(tmp_path / "predictions")} == {
        "A",
        "B",
    }


def test_nested_clusters(spark, readings, exported, tmp_path):
    result = to_indexed_pandas(
        nested_cluster.run(spark, exported("sensor_readings"), str(tmp_path)).rows
    )
    assert list(result.cluster_of_two.unique()) == [0, 1] and list(
        result.cluster_of_three.unique()
    ) == [0, 1, 2]
    assert len(result.drop_duplicates()) == 3
    points = standardize_measurements(readings).to_numpy()
    labels = result.cluster_of_three.to_numpy()
    assert brute_force.kmeans_inertia(
        points, labels
    ) <= 0.6 * brute_force.kmeans_inertia(points, 0 * labels)


def test_masked_clusters(spark, tables):
    _, points = get_valid_embeddings(read_table(tables, "posts"))
    result = to_indexed_pandas(masked_cluster_job(spark, tables))
    for labels, num_clusters in (
        (result.coarse.to_numpy(), 2),
        (result.fine.to_numpy(), 4),
    ):
        sizes = list(np.bincount(labels))
        assert sizes == sorted(sizes, reverse=True) and len(sizes) == num_clusters
        assert brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
        assert brute_force.kmeans_inertia(
            points, labels
        ) <= 1.05 * brute_force.best_kmeans_inertia(points, num_clusters)
    assert list(result.answer) == list(result.fine.where(result.coarse == 0, -1))


def test_author_clusters(spark, tables):
    posts, _ = get_valid_embeddings(read_table(tables, "posts"))
    result = to_indexed_pandas(author_cluster_job(spark, tables))
    train_authors = posts.author_id[posts.split == "train"]
    test_authors = posts.author_id[posts.split == "test"]
    num_clusters = (
        9
        * round(len(test_authors) / (train_authors.count() / train_authors.nunique()))
        // 10
    )
    assert list(result.index) == list(test_authors.index) and set(
        result.cluster
    ) == set(range(num_clusters))
    assert (result.cluster_count.iloc[0], len(result.kept_dimensions.iloc[0])) == (
        num_clusters,
        29,
    )
    assert (
        brute_force.adjusted_rand_index(
            result.cluster[test_authors.notna()], test_authors.dropna()
        )
        >= 0.35
    )


def test_text_clusters(spark, tables):
    bodies = read_table(tables, "posts").sort_index().body.fillna("")
    counts = pd.DataFrame(
        [Counter(re.findall(r"\w\w+", body.lower())) for body in bodies]
    ).fillna(0)
    counts = counts[
        (-counts.sum().sort_index()).sort_values(kind="stable").index[:1000]
    ].to_numpy()
    weights = counts * (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1)
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    result = to_indexed_pandas(text_cluster_job(spark, tables))
    assert list(result.kept_tokens) == list((counts > 0).sum(axis=1)) and set(
        result.cluster
    ) == {0, 1, 2, 3}
    assert (
        brute_force.nearest_centroid_accuracy(
            weights / weights.std(axis=0), result.cluster.to_numpy()
        )
        >= 0.99
    )


def test_subspaces(spark, tables, readings):
    values = readings[list(MEASUREMENT_COLUMNS)].loc[
        lambda df: np.isfinite(df).all(axis=1)
    ]
    scaled = (values - values.mean()) / values.std(ddof=0)

    def get_smallest_residuals(fit_data: pd.DataFrame) -> pd.Series:
        axes = brute_force.principal_axes(fit_data.to_numpy(), 3)
        centred = (scaled - fit_data.mean()).to_numpy()
        return pd.Series(
            np.linalg.norm(centred - centred @ axes @ axes.T, axis=1), scaled.index
        ).nsmallest(20)

    def to_ranked_rows(residuals: pd.Series) -> list[tuple]:
        return list(zip(residuals.index, range(1, 21), residuals))

    assert_same_rows(
        subspace_residual(spark, tables), to_ranked_rows(get_smallest_residuals(scaled))
    )


def test_hidden_subspace_fits_twenty_closest_readings(spark, tables):
    values = read_table(tables, "channel_readings").sort_index()[list(CHANNELS)]
    values = values[np.isfinite(values).all(axis=1)].drop_duplicates()
    rows = hidden_subspace_job(spark, tables).collect()
    centred = values - rows[0].origin
    basis = np.array(rows[0].directions)
    residuals = np.linalg.norm(
        centred.values - centred.values @ basis.T @ basis, axis=1
    )
    closest = pd.Series(residuals, values.index).nsmallest(20)
    assert_same_rows(
        (row[:3] for row in rows), zip(closest.index, range(1, 21), closest)
    )
    assert basis @ basis.T == pytest.approx(np.eye(3)) and closest.sum() <= 0.02


def test_merge_table_matches_ward_linkage(spark, tables, readings):
    values = readings[list(MEASUREMENT_COLUMNS)].loc[
        lambda df: np.isfinite(df).all(axis=1)
    ]
    merges = brute_force.agglomerative_merges(
        (values / values.std(ddof=0)).to_numpy(), "ward"
    )
    ids = values.index.tolist()
    expected = [(ids[left], ids[right], *rest) for left, right, *rest in merges]
    assert_same_rows(linkage_merge_table(spark, tables), expected)


def test_two_model_partition_separates_jammed_readings(spark, tables, readings):
    result = to_indexed_pandas(two_model_partition(spark, tables)).join(readings)
    x = result.sensor_x
    y = result.sensor_y
    is_position_model = result.source == "position"
    features = np.column_stack([x * 0 + 1, x, y, x * x, y * y, x * y])
    residuals = (
        result.flux_energy
        - features
        @ np.linalg.lstsq(
            features[is_position_model], result.flux_energy[is_position_model]
        )[0]
    )
    assert ((residuals.abs() <= 525) == is_position_model).mean() >= 0.98
    # About 30% of readings are jammed and do not fit the position model.
    assert (result.source == "weather").mean() == pytest.approx(0.3, abs=0.08)


def test_baseline_clusters_car_listings(spark, tables):
    listings = read_table(tables, "car_listings").sort_index()
    is_train = listings.split == "train"
    features = listings[list(LISTING_NUMERIC_COLUMNS)][is_train]
    imputed = features.fillna(features.median())
    result = to_indexed_pandas(cluster_baseline.cluster_baseline_job(spark, tables))
    assert list(result.index) == list(listings.index) and set(result.cluster) == {
        0,
        1,
        2,
        3,
    }
    points = (imputed / imputed.std()).to_numpy()
    assert (
        brute_force.nearest_centroid_accuracy(
            points, result.cluster[is_train].to_numpy()
        )
        >= 0.99
    )


@pytest.mark.parametrize("method", ["mixture", "ward"])
def test_baseline_recovers_gaussian_blobs_from_csv(spark, tmp_path, method):
    true_labels = np.arange(300) % 3
    blobs = pd.DataFrame(
        20 * np.eye(3)[true_labels] + np.random.default_rng(0).normal(size=(300, 3)),
        columns=list("xyz"),
    )
    blobs.assign(note="text").to_csv(tmp_path / "train.csv", index_label="row.id")
    result = cluster_baseline.run(
        spark, str(tmp_path), str(tmp_path / "out"), "row.id", 3, method, components=2
    )
    assert (
        brute_force.adjusted_rand_index(
            to_indexed_pandas(result.rows).cluster, true_labels
        )
        == 1
    )


@pytest.mark.parametrize("method", cluster_baseline.METHODS)
def test_baseline_returns_single_cluster_without_numeric_features(
    spark, tmp_path, method
):
    input_dir = write_text_file(
        tmp_path, "train.csv", "id,note,size\n1,a,\n2,b,\n3,c,\n"
    )
    result = to_indexed_pandas(
        cluster_baseline.run(
            spark, input_dir, str(tmp_path / "out"), "id", 2, method
        ).rows
    )
    assert list(result.cluster) == [0, 0, 0]


def test_baseline_caps_components_at_feature_count(spark, tmp_path):
    input_dir = write_text_file(
        tmp_path, "train.csv", "id,size\n1,0\n2,1\n3,50\n4,51\n"
    )
    result = to_indexed_pandas(
        cluster_baseline.run(
            spark, input_dir, str(tmp_path / "out"), "id", 2, "mixture", components=3
        ).rows
    )
    assert brute_force.adjusted_rand_index(result.cluster, np.array([0, 0, 1, 1])) == 1


def test_identical_populations_at_median_get_same_class(spark):
    rng = np.random.default_rng(0)
    base_points = rng.normal(size=(50, 2))
    shuffled_copies = [
        (population_id, *point)
        for population_id in range(21)
        for point in rng.permutation(base_points)
    ]
    points_df = create_local_df(
        spark,
        [*shuffled_copies, (21, 9.0, 9.0)],
        "population bigint, x double, y double",
    )
    assert list(to_indexed_pandas(classify_populations(points_df)).outer_class) == [
        0
    ] * 21 + [1]
