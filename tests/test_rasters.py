"""Tests for rasterization, mosaics, pyramids and area fractions."""

import random
from collections import Counter

import pytest

from landloom import Grid
from landloom.operators import (
    layer,
    mosaic,
    overlay,
    patches,
    pyramids,
    rasterize,
    squares,
    summaries,
)
from landloom.queries import rasters
from landloom.sources import images
from tests.support import codecs, made_up, shapes
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows
from tests.support.made_up import HOME, make_parcel, ring, square
from tests.support.outputs import collect_cells, get_physical_plan

SMALL_GRID = Grid(cell_size=1.0, west=0.0, north=4.0)
SQUARE = [(0, 0), (0, 4), (4, 4), (4, 0)]

# Each case is (features in ascending ID order, expected cell count per feature on SMALL_GRID).
HAND_COMPUTED_CASES = {
    "square": ([[SQUARE]], [16]),
    "hole": ([[SQUARE, [(1, 1), (3, 1), (3, 3), (1, 3)]]], [12]),
    "shared diagonal": (
        [[[(0, 0), (0, 4), (4, 4)]], [[(0, 0), (4, 4), (4, 0)]]],
        [6, 10],
    ),
    "concave": ([[[(0, 0), (0, 4), (2, 4), (2, 2), (4, 2), (4, 0)]]], [12]),
    "two parts": (
        [[[(0, 0), (0, 4), (1, 4), (1, 0)], [(3, 0), (3, 4), (4, 4), (4, 0)]]],
        [8],
    ),
    "sliver": ([[[(0.1, 0), (0.1, 4), (0.4, 4), (0.4, 0)]]], [0]),
    "negative cells": ([[[(-2, 3), (-2, 5), (0, 5), (0, 3)]]], [4]),
    "corners on centres": ([[[(0.5, 2.5), (0.5, 3.5), (1.5, 3.5), (1.5, 2.5)]]], [1]),
    "overlap": ([[SQUARE], [[(2, 0), (2, 4), (6, 4), (6, 0)]]], [8, 16]),
}


def test_cell_counts_match_hand_computed_cases(table):
    rows = [
        make_parcel(
            i,
            str(i),
            [[[float(x), float(y)] for x, y in outline] for outline in rings],
            case_id,
        )
        for case_id, (features, _) in enumerate(HAND_COMPUTED_CASES.values())
        for i, rings in enumerate(features)
    ]
    rasterized_df = rasterize.burn(
        layer.get_valid_features(table("parcels", rows)), SMALL_GRID, per=["source_id"]
    )
    counts = Counter(
        (row.source_id, row.class_code)
        for row in patches.unpack(rasterized_df).collect()
    )
    for case_id, (name, (_, expected_counts)) in enumerate(HAND_COMPUTED_CASES.items()):
        assert [
            counts[case_id, i] for i in range(len(expected_counts))
        ] == expected_counts, name


@pytest.mark.parametrize("digits", [8, 20])
def test_edges_through_cell_centres_follow_top_left_rule_despite_rounding(
    table, digits
):
    outlines = (
        [[round(c, digits) for c in p] for p in square(3 * i + 0.5, 3 * i + 0.5, 1)]
        for i in range(300)
    )
    features_df = layer.get_valid_features(
        table("parcels", [make_parcel(1, "5", list(outlines))])
    )
    assert collect_cells(rasterize.burn(features_df, Grid())) == {
        (HOME[0] + 3 * i, HOME[1] + 3 * i): 5 for i in range(300)
    }


def test_cell_centre_on_pixel_corner_samples_south_east_pixel(table):
    pixels = [[row % 2 * 2 + column % 2 for column in range(200)] for row in range(200)]
    image = codecs.encode_tiff(
        pixels, made_up.cell_to_point(0, 0), shapes.CELL_SIZE / 2
    )
    resampled_df = images.resample_to_grid_patches(
        images.scan(table("raster_files", [("a.tif", None, image)]))[1], Grid()
    )
    assert Counter(collect_cells(resampled_df).values()) == {3: 100 * 100}


def test_large_polygon_is_rasterized_exactly_across_multiple_tasks(table):
    large_polygon_df = layer.get_valid_features(
        table(
            "parcels",
            [make_parcel(1, "5", [square(0, 0, 9000), square(9, 9, 500)[::-1]])],
        )
    )
    rasterized_df = rasterize.burn(large_polygon_df, Grid())
    counts_per_task = patches.class_counts(
        rasterized_df.selectExpr("*", "spark_partition_id() AS task"), "task"
    ).collect()
    assert sum(row.cell_count for row in counts_per_task) == 9000**2 - 500**2
    assert len(counts_per_task) > 1


def test_rasterization_prunes_columns_and_does_not_shuffle_geometry(
    spark, data_folders
):
    plan = get_physical_plan(rasters.layer_class_counts(spark, data_folders["sample"]))
    assert "ReadSchema: struct<feature_id:bigint,dlbm:string,geom:" in plan
    assert not any(
        "rings" in node for node in plan.split("\n\n") if ") Exchange\n" in node
    )


def test_flatten_cells_handles_skewed_cells(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id AS raster_id", "id % 2 AS cx", "0L AS cy", "id % 7 AS class_code"
    )
    assert_same_rows(
        mosaic.flatten_cells(skewed_df).collect(),
        [(0, 0, 199_998 % 7, 199_998, 100_000), (1, 0, 199_999 % 7, 199_999, 100_000)],
    )


def test_salted_join_on_skewed_patch_returns_each_pair_once(spark):
    skewed_df = spark.range(60).selectExpr(
        "id", "0L AS px", "0L AS py", "id % 3 + 1 AS mask"
    )
    pairs = (
        overlay.find_overlaps(skewed_df, "id", lane_rows=7)
        .select("a.id", "b.id")
        .collect()
    )
    assert_same_rows(
        pairs,
        [(a, b) for b in range(60) for a in range(b) if (a % 3 + 1) & (b % 3 + 1)],
    )


def test_each_pyramid_level_uses_mode_of_base_cells(table, expected):
    actual_rows = pyramids.downsample_to_cells(
        mosaic.flatten(table("raster_cells")), top_level=6
    ).collect()
    cells = expected["odd"].mosaic
    codes_by_cell = group_by_key(
        ((k, cx >> k, cy >> k), code)
        for (cx, cy), code in cells.items()
        for k in range(1, 7)
    )
    expected_rows = [
        (*cell, max(sorted(set(codes)), key=codes.count), len(codes))
        for cell, codes in codes_by_cell.items()
    ]
    assert_same_rows(actual_rows, expected_rows)


def test_patch_subsampling_matches_cell_subsampling(table, expected):
    sample = collect_cells(
        summaries.subsample_patches(mosaic.flatten(table("raster_cells")))
    )
    assert sample == {
        (cx, cy): code
        for (cx, cy), code in expected["odd"].mosaic.items()
        if cx % 7 == cy % 7 == 0
    }


def clipped_fractions(features):
    fractions = Counter()
    for _, label, rings in features:
        scaled_rings = [
            [
                ((x + 180) / shapes.CELL_SIZE / 8, (90 - y) / shapes.CELL_SIZE / 8)
                for x, y in r
            ]
            for r in rings
        ]
        left, top, right, bottom = map(int, shapes.box(scaled_rings))
        for cx in range(left, right + 1):
            for cy in range(top, bottom + 1):
                clipped_rings = (
                    shapes.clip([(u - cx, v - cy) for u, v in r], 1)
                    for r in scaled_rings
                )
                fractions[cx, cy, label] += (
                    abs(
                        sum(
                            shapes.double_area(clipped)
                            for clipped in clipped_rings
                            if clipped
                        )
                    )
                    / 2
                )
    return fractions


def assert_same_fractions(result_df, features):
    actual = {tuple(row[:3]): row.fraction for row in result_df.collect()}
    expected = clipped_fractions(features)
    assert all(
        abs(actual.get(key, 0) - expected[key]) < 1e-7
        for key in actual.keys() | expected.keys()
    )
    assert all(fraction > 0 for fraction in actual.values())


@pytest.mark.parametrize("data_set", ["sample", "odd", "empty"])
def test_cover_fractions_match_direct_clipping(spark, data_folders, expected, data_set):
    assert_same_fractions(
        rasters.class_cover_fractions(spark, data_folders[data_set]),
        expected[data_set].features,
    )


def test_feature_spanning_multiple_windows_is_counted_once(table):
    rings = [
        ring((0, 0), (2300, 150), (2300, 170), (0, 9)),
        made_up.make_random_ring(random.Random(1), 40, 100, 30, 50),
    ]
    features_df = layer.get_valid_features(
        table("parcels", [make_parcel(1, "5", rings)] * 2)
    )
    assert_same_fractions(
        squares.compute_cover_fractions(features_df, Grid().coarser(3)), [(1, 5, rings)]
    )
