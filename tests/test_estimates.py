"""Test estimates against exact values and model predictions against holdout labels."""

from collections import Counter

import numpy as np
import pytest

from landloom import Grid, TileScheme
from landloom.operators import estimates, layer, learning
from landloom.queries import inputs, layers, mosaics, rasters, tiles
from tests.support import shapes
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_parcel, square

parametrize_data_sets = pytest.mark.parametrize("data_set", ["sample", "odd", "empty"])


@parametrize_data_sets
def test_class_cover_estimate_is_exact_for_small_layer(spark, data_folders, data_set):
    exact_counts = Counter(
        dict(rasters.layer_class_counts(spark, data_folders[data_set]).collect())
    )
    actual = rasters.approx_class_cover(spark, data_folders[data_set]).collect()
    assert_same_rows(
        actual,
        [
            (code, count / exact_counts.total(), count)
            for code, count in exact_counts.items()
        ],
    )


def test_class_cover_estimate_is_accurate_and_deterministic_for_large_striped_layer(
    table,
):
    stripes = [
        make_parcel(i, str(i % 4 // 3), [square(8 * i, 0, 8, 8000)]) for i in range(800)
    ]
    features_df = layer.get_valid_features(
        table("parcels", [make_parcel(-1, "9", [square(0, 0, 64)]), *stripes])
    )
    first_run, second_run = (
        estimates.estimate_class_cover(df, Grid()).collect()
        for df in (features_df, features_df.repartition(3))
    )

    assert_same_rows(first_run, second_run)
    assert {row.class_code: row.share for row in first_run} == pytest.approx(
        {0: 0.75, 1: 0.25}, abs=0.01
    )
    assert 0 < abs(sum(row.cell_count for row in first_run) / (6400 * 8000) - 1) < 0.05


def test_class_cover_estimate_is_accurate_with_overlapping_features(table):
    overlapping_parcels = [
        make_parcel(i, "1", [square(0, 0, 1500)]) for i in range(400)
    ]
    features_df = layer.get_valid_features(
        table(
            "parcels",
            [*overlapping_parcels, make_parcel(400, "2", [square(0, 0, 700)])],
        )
    )
    shares = {
        row.class_code: row.share
        for row in estimates.estimate_class_cover(features_df, Grid()).collect()
    }
    assert shares[2] == pytest.approx(49 / 225, abs=0.002)


@parametrize_data_sets
def test_tile_estimates_are_within_five_percent(
    spark, data_folders, expected, data_set
):
    actual = tiles.approx_tiles_per_level(spark, data_folders[data_set]).collect()
    assert sorted(row.z for row in actual) == list(
        range(20 if data_set != "empty" else 0)
    )
    boxes = [shapes.box(rings) for *_, rings in expected[data_set].features]
    for z, n_pairs, approx_tiles in actual:
        pairs = [
            (tx, ty)
            for columns, rows in (shapes.get_tile_ranges(box, z) for box in boxes)
            for tx in columns
            for ty in rows
        ]
        assert n_pairs == len(pairs) and approx_tiles == pytest.approx(
            len(set(pairs)), rel=0.05
        )


def test_estimates_billions_of_tiles_without_enumerating_them(table):
    rings = [square(0.5, 0.5, 200_000), square(100_000.5, 0.5, 200_000)]
    features_df = layer.get_valid_features(
        table("parcels", [make_parcel(i, "1", [ring]) for i, ring in enumerate(rings)])
    )
    for z, _, approx_tiles in estimates.estimate_tiles_per_level(
        features_df, TileScheme()
    ).collect():
        columns, rows = shapes.get_tile_ranges(shapes.box(rings), z)
        assert approx_tiles == pytest.approx(len(columns) * len(rows), rel=0.05)


@parametrize_data_sets
def test_quantile_rank_error_is_within_one_percent(
    spark, data_folders, expected, data_set
):
    by_label = group_by_key(
        (label, rings) for _, label, rings in expected[data_set].features
    )
    actual = layers.approx_feature_size_quantiles(
        spark, data_folders[data_set]
    ).collect()
    assert sorted(row[:3] for row in actual) == [
        (k, p, len(by_label[k])) for k in sorted(by_label) for p in (10, 50, 90, 99)
    ]
    for label, p, n, *values in actual:
        for value, metric in zip(values, (shapes.area, shapes.vertex_count)):
            ranked = enumerate(sorted(map(metric, by_label[label])), 1)
            assert any(
                abs(rank - p * n / 100) <= 0.01 * n + 1
                for rank, v in ranked
                if abs(v - value) < 1e-6
            )


def test_holdout_predictions_are_accurate_and_deterministic(spark, data_folders):
    first_run, second_run = (
        layers.predict_missing_labels(spark, data_folders["sample"]).collect()
        for _ in range(2)
    )
    assert sorted(first_run) == sorted(second_run)
    holdout = [row for row in first_run if row.role == "holdout"]
    assert (
        len(holdout) >= 400
        and np.mean([row.predicted_label == row.label for row in holdout]) >= 0.45
    )


@parametrize_data_sets
def test_predicts_known_label_for_every_non_training_feature(
    spark, data_folders, expected, data_set
):
    labels = {
        row["feature_id"]: shapes.label(row["dlbm"])
        for row in expected[data_set].rows("parcels")
    }
    training_labels = {
        feature_id: label
        for feature_id, label in labels.items()
        if label is not None and feature_id % 5
    }
    predictions = layers.predict_missing_labels(spark, data_folders[data_set]).collect()
    assert sorted(row.feature_id for row in predictions) == sorted(
        labels.keys() - training_labels.keys()
    )
    assert all(
        row.predicted_label in training_labels.values() and 0 < row.confidence <= 1
        for row in predictions
    )


def test_batching_classes_does_not_change_predictions(spark, monkeypatch):
    training_df = spark.range(300).selectExpr(
        "id % 9 AS label",
        "id % 9 + id % 7 / 9 AS a",
        "1D AS flat",
        "double(NULL) AS blank",
    )
    unlabelled_df = training_df.filter("label < 5").drop("label")
    feature_cols = ["a", "flat", "blank"]
    unbatched = learning.predict_labels(
        training_df, unlabelled_df, feature_cols
    ).collect()
    monkeypatch.setattr(learning, "CLASSES_AT_ONCE", 4)
    assert_same_rows(
        learning.predict_labels(training_df, unlabelled_df, feature_cols).collect(),
        unbatched,
    )
    assert {
        row[-2:]
        for row in learning.predict_labels(
            training_df.limit(0), unlabelled_df, feature_cols
        ).collect()
    } == {(None, None)}


def test_landscape_clusters_are_compact_and_deterministic(
    spark, data_folders, expected
):
    actual = mosaics.cluster_landscape_squares(spark, data_folders["sample"]).collect()
    legend_df = inputs.read_table(spark, data_folders["sample"], "land_classes")
    assert_same_rows(
        learning.cluster_landscapes(
            inputs.read_merged_raster(spark, data_folders["sample"]).repartition(3),
            legend_df,
        ).collect(),
        actual,
    )

    group_by_code = {row.class_code: row.class_group for row in legend_df.collect()}
    squares = group_by_key(
        ((cx // 16, cy // 16), group_by_code.get(code))
        for (cx, cy), code in expected["sample"].mosaic.items()
    )
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(groups)) for key, groups in squares.items()
    )
    vectors = np.array(
        [
            [
                squares[row[:2]].count(g) / row.n_cells
                for g in set(group_by_code.values())
            ]
            for row in actual
        ]
    )
    clusters = np.array([row.cluster_no for row in actual])
    assert set(clusters) == set(range(6))
    squared_distances = np.array(
        [
            ((vectors - vectors[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(6)
        ]
    )
    assert (
        np.choose(clusters, squared_distances).sum()
        <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(squared_distances.argmin(axis=0) == clusters) >= 0.95


@pytest.mark.parametrize("n_squares", [0, 1])
def test_clustering_handles_fewer_squares_than_clusters(spark, table, n_squares):
    raster_df = spark.range(n_squares).selectExpr(
        "id AS px", "id AS py", "11L AS class_code", "7L AS mask"
    )
    assert (
        learning.cluster_landscapes(raster_df, table("land_classes")).collect()
        == [(0, 0, 3, 0)] * n_squares
    )
