"""Test the jobs that write mosaics, GeoTIFFs, PNG tiles and service drafts."""

import json
from collections import Counter
from unittest.mock import Mock

import pytest

from landloom.operators import mosaic
from landloom.plans import export, imagery
from landloom.sources import images
from landloom.sources.store import Store
from tests.support import codecs, made_up
from tests.support.brute_force import group_by_key
from tests.support.made_up import HOME, make_parcel, square
from tests.support.outputs import read_geotiff_cells, collect_cells, local
from tests.support.shapes import CELL_SIZE


@pytest.fixture
def image_folder(tmp_path):
    return made_up.write_folder(made_up.raster_files(), tmp_path / "images")


def coarser(cells, level):
    codes_by_parent = group_by_key(
        ((cx >> level, cy >> level), code) for (cx, cy), code in cells.items()
    )
    return {
        cell: max(sorted(set(codes)), key=codes.count)
        for cell, codes in codes_by_parent.items()
    }


def test_create_mosaic_writes_all_tables(spark, expected, image_folder, tmp_path):
    store = imagery.create_mosaic(spark, image_folder, str(tmp_path), "land")
    cells = collect_cells(store.read("raster"))

    assert Counter(cells.values()) == dict(expected["odd"].merge_raster_folder())
    assert collect_cells(store.read("overviews").filter("level = 3")) == coarser(
        cells, 3
    )
    pixels = dict(expected["odd"].usable_images)["Z.tif"]["pixels"]
    assert collect_cells(
        store.read("pyramids").filter("path = 'Z.tif' AND level = 2")
    ) == coarser(pixels, 2)
    assert store.read("statistics").first().n_cells == sum(
        cx % 7 == cy % 7 == 0 for cx, cy in cells
    )
    assert store.read("cell_sizes").filter("path = '*'").first()[1:3] == (
        CELL_SIZE / 2,
        32 * CELL_SIZE,
    )
    boundary = store.read("boundary").collect()
    assert all(
        sum(b.cx_min <= cx <= b.cx_max and b.cy_min <= cy <= b.cy_max for b in boundary)
        == 1
        for cx, cy in cells
    )
    rejection_reasons = {
        row.path: row.reason for row in store.read("refused").collect()
    }
    assert (
        rejection_reasons.items()
        >= {
            "a.tif": "duplicate",
            "foreign.tif": "other_srid",
            "text.tif": "not_tiff",
        }.items()
    )


def test_image_in_metres_is_catalogued_and_reported_but_contributes_no_cells(
    spark, tmp_path
):
    contents = {
        "good.tif": codecs.encode_tiff(
            [[7, 7]], made_up.cell_to_point(0, 0), CELL_SIZE
        ),
        "metres.tif": codecs.encode_tiff([[1, 3]], (500_000, 3_700_000), 30, srid=None),
    }
    folder = made_up.write_folder(
        [(k, None, v) for k, v in contents.items()], tmp_path / "images"
    )
    store = imagery.create_mosaic(spark, folder, str(tmp_path), "land")

    catalog = store.read("catalog").select("path", "status", "mean_code").collect()
    assert sorted(catalog) == [("good.tif", "added", 7), ("metres.tif", "added", 2)]
    assert store.read("unplaced").collect() == [("metres.tif", "off_the_globe")]
    assert list(collect_cells(store.read("raster")).values()) == [7, 7]


def test_interrupted_merge_publishes_nothing_and_can_be_restarted(
    spark, expected, image_folder, tmp_path, stop_at
):
    with stop_at(images, "write_blocks"):
        imagery.merge_images(spark, image_folder, str(tmp_path), "land")
    assert "attribute_table" not in Store(spark, f"{tmp_path}/land")

    store = imagery.merge_images(spark, image_folder, str(tmp_path), "land")
    cells = read_geotiff_cells(local(store.path("image")).glob("land_*.tif"))
    assert Counter(cells.values()) == dict(expected["odd"].merge_raster_folder())


def test_raster_pipeline_resumes_after_last_completed_stage(
    table, tmp_path, stop_at, monkeypatch
):
    polygon_with_hole = [square(0, 0, 6), square(2, 2, 2)[::-1]]
    parcels_df = table(
        "parcels",
        [
            make_parcel(1, "11", polygon_with_hole, 10),
            make_parcel(2, "13", [square(5, 0, 3, 6)], 9),
        ],
    )
    args = parcels_df, f"{tmp_path}/draft", f"{tmp_path}/publish", "land"
    with stop_at(imagery, "create_mosaic"):
        imagery.layer_to_image(*args)

    monkeypatch.setattr(
        export, "export_layer", Mock(side_effect=AssertionError("exported again"))
    )
    published = imagery.layer_to_image(*args)
    assert read_geotiff_cells(local(published.path("image")).glob("*.tif")) == {
        (HOME[0] + u, HOME[1] + v): 11 if u < 6 else 13
        for u in range(8)
        for v in range(6)
    }


def test_restart_with_different_input_does_not_publish_stale_output(
    table, tmp_path, stop_at
):
    parcels_df = table(
        "parcels",
        [
            make_parcel(1, "1", [square(0, 0, 4)]),
            make_parcel(2, "2", [square(9, 0, 5)]),
        ],
    )
    output_args = f"{tmp_path}/draft", f"{tmp_path}/publish", "land"
    with stop_at(imagery, "create_mosaic"):
        imagery.layer_to_image(parcels_df.filter("feature_id = 1"), *output_args)
    published = imagery.layer_to_image(
        parcels_df.filter("feature_id = 2"), *output_args
    )
    assert published.read("attribute_table").collect() == [(2, 25)]


def test_service_draft_contains_all_levels_and_definition(table, expected, tmp_path):
    draft = imagery.stage_service(
        mosaic.flatten(table("raster_cells")), str(tmp_path), "land"
    )
    folder = local(draft.path("service"))

    for level in range(4):
        assert read_geotiff_cells(
            folder.glob(f"land_{level}_*.tif"), CELL_SIZE * 2**level
        ) == coarser(expected["odd"].mosaic, level)
    definition = json.loads((folder / "land.json").read_text())
    assert (definition["name"], definition["tags"], definition["srid"]) == (
        "land",
        "lands,image service",
        4610,
    )
    assert definition["extent"]["xmin"] == -180 - 12 * CELL_SIZE


def test_rerun_overwrites_png_tiles(spark, table, tmp_path):
    for rows in ([(1, 5000, 0, 11)], [(1, -1, 2, 13), (1, -2, 2, 99)]):
        imagery.render_pictures(
            mosaic.flatten(table("raster_cells", rows)),
            table("land_classes"),
            str(tmp_path),
        )

    folder = local(Store(spark, str(tmp_path)).path("pictures"))
    assert sorted(str(path.relative_to(folder)) for path in folder.rglob("*.png")) == [
        f"{k}/-1/0.png" for k in range(4)
    ]
    assert codecs.read_png((folder / "0/-1/0.png").read_bytes()) == {
        (255, 2): (0xAB, 0xCD, 0xEF),
        (254, 2): (128, 128, 128),
    }


def test_sparse_source_output_size_scales_with_cell_count_not_extent(table, tmp_path):
    rows = [make_parcel(n, "11", [square(100_000 * n, 0, 20)], 1) for n in range(3)]
    rows.append(make_parcel(9, "13", [square(100_000, 0, 10)], 2))
    draft_folder = tmp_path / "draft"
    published = imagery.layer_to_image(
        table("parcels", rows), str(draft_folder), str(tmp_path), "land"
    )
    assert sorted(published.read("attribute_table").collect()) == [
        (11, 1100),
        (13, 100),
    ]
    assert 0 < sum(file.stat().st_size for file in draft_folder.rglob("*.tif")) < 20_000
