"""Tests for labels, extents, coordinate systems, multipolygons and resharding."""

import pytest
from pyspark.sql.functions import col

from landloom import Extent, Grid, TileScheme
from landloom.operators import layer, multipolygons, rasterize
from landloom.sources.layers import read_layer
from tests.support.compare import assert_same_rows
from tests.support.made_up import cell_to_point, make_parcel, square


def test_numeric_codes_are_truncated_toward_zero(spark):
    codes_df = spark.createDataFrame(
        [(1.9,), (-1.9,), (1e9,), (float("nan"),), (None,)], "dlbm double"
    )
    assert [row.label for row in layer.with_label(codes_df).collect()] == [
        1,
        -1,
        None,
        None,
        None,
    ]


def test_unlabelled_rows_can_be_dropped_or_fail_the_job(spark):
    codes_df = spark.createDataFrame([("011",), ("0810A",)], "dlbm string")
    assert layer.with_label(codes_df, unlabelled="drop").collect() == [("011", 11)]
    with pytest.raises(Exception, match="'0810A' has no label"):
        layer.with_label(codes_df, unlabelled="fail").count()


@pytest.mark.parametrize("extent", [None, "", " ", ()])
def test_missing_extent_keeps_all_rows(table, extent):
    parcels_df = table("parcels")
    assert (
        layer.filter_extent(parcels_df, extent, "dlbm", "slope").count()
        == parcels_df.count()
    )


def test_extent_filter_includes_touching_bounding_box(table):
    parcels_df = table(
        "parcels",
        [
            make_parcel(1, "1", [square(0, 0, 4)]),
            make_parcel(2, "1", [square(0, 0, 3.99)]),
        ],
    )
    filtered_df = layer.filter_extent(
        parcels_df, (*cell_to_point(4, 9), *cell_to_point(9, 4)), "dlbm"
    )
    assert [row.feature_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize(
    "extent", ["2,0,1,1", (0, 2, 1, 1), "1 2 3", (0, 0, float("nan"), 1)]
)
def test_rejects_invalid_extent(extent):
    with pytest.raises(ValueError, match="extent"):
        Extent.of(extent)


def test_rejects_invalid_parameters(table):
    with pytest.raises(ValueError, match="no field"):
        layer.filter_extent(table("parcels"), None, "height")
    with pytest.raises(ValueError, match="cell size"):
        Grid(cell_size=0)
    with pytest.raises(ValueError, match="scale range"):
        TileScheme(min_scale=1000, max_scale=1e6)


def test_default_tile_scheme_has_twenty_zoom_levels():
    assert (TileScheme().first_level, TileScheme().last_level) == (0, 19)


def test_merge_keeps_duplicates_and_rejects_srid_mismatch(table):
    parcels_df = layer.declare_srid(table("parcels"))
    assert (
        layer.merge_layers(parcels_df, parcels_df.drop("srid", "slope")).count()
        == 2 * parcels_df.count()
    )
    wgs84_df = layer.declare_srid(parcels_df, 4326)
    for failing_df in (
        layer.merge_layers(parcels_df, wgs84_df),
        rasterize.burn(layer.get_valid_features(wgs84_df), Grid()),
    ):
        with pytest.raises(Exception, match="expected SRID 4610 but found 4326"):
            failing_df.count()


def test_each_shell_is_followed_by_its_holes(table):
    inner_hole = square(4, 4, 2)[::-1]
    inner_shell = square(3, 3, 4)
    outer_hole = square(1, 1, 8)[::-1]
    outer_shell = square(0, 0, 10)
    parcels_df = table(
        "parcels",
        [make_parcel(1, "1", [inner_hole, outer_shell, inner_shell, outer_hole])],
    )
    polygons = multipolygons.build_polygons_with_holes(parcels_df).first().polygons
    coordinates = [
        [[list(point) for point in zip(*ring)] for ring in polygon]
        for polygon in polygons
    ]
    assert coordinates == [[outer_shell, outer_hole], [inner_shell, inner_hole]]


def test_read_layer_generates_deterministic_ids_when_missing(spark, table, tmp_path):
    no_ids_df = table("parcels").select(col("geom").alias("$geometry"), "dlbm")
    no_ids_df.repartition(3).write.parquet(f"{tmp_path}/layer")
    first_df, second_df = (read_layer(spark, f"{tmp_path}/layer") for _ in range(2))
    assert set(first_df.columns) == {"geom", "dlbm", "source_id", "feature_id"}
    rows = first_df.drop("geom").collect()
    assert_same_rows(rows, second_df.drop("geom").collect())
    assert len({row.feature_id for row in rows}) == no_ids_df.count()
    assert {row.source_id for row in rows} == {0, 1, 2}
