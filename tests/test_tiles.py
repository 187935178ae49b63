"""Tests for tile indexing, geometry clipping, tile encoding and packaging."""

import json
import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from landloom import TileScheme, runtime
from landloom.operators import layer, tile_cutting, tile_index, tile_pages
from landloom.operators.tile_cutting import IndexedLayer
from landloom.plans import export, merged_packages, packages, stored_tiles
from landloom.queries import tiles
from landloom.sources import folders
from landloom.sources.store import Store
from tests.support import codecs, made_up, shapes
from tests.support.brute_force import tile_set
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_random_ring, make_parcel, ring, square


def edge_set(rings):
    return {
        frozenset(edge) for vertices in rings for edge in pairwise(map(tuple, vertices))
    }


def assert_clipping_matches_brute_force(table, rows):
    indexed_layer = IndexedLayer.build(
        layer.get_valid_features(table("parcels", rows)), TileScheme()
    )
    expected_tiles = tile_set(
        [(row[0], int(row[2]), shapes.get_valid_rings(row[3]["rings"])) for row in rows]
    )
    assert_same_rows(
        indexed_layer.index.select("z", "tx", "ty", "weight").collect(),
        [(*tile, weight) for tile, (weight, _) in expected_tiles.items()],
    )
    assert_same_rows(
        tile_cutting.cut_tiles(indexed_layer)
        .select("z", "tx", "ty", "feature_id", "label", "double_area")
        .collect(),
        [
            (*tile, *feature)
            for tile, (_, features) in expected_tiles.items()
            for feature in features
        ],
    )


@pytest.mark.parametrize("data_set", ["sample", "odd"])
def test_stored_tiles_decode_to_clipped_polygons(spark, data_folders, data_set):
    clipped_by_key = {
        tuple(row[:4]): row
        for row in tiles.cut_tiles(spark, data_folders[data_set]).collect()
    }
    for tile in tiles.write_tile_store(spark, data_folders[data_set]).collect():
        decoded = codecs.read_vector_tile(tile.payload)
        assert decoded == sorted(decoded) and len(decoded) == tile.n_features
        for feature_id, label, rings in decoded:
            row = clipped_by_key.pop((*tile[:3], feature_id))
            areas = list(map(shapes.double_area, rings))
            assert (label, sum(areas), edge_set(rings)) == (
                row.label,
                row.double_area,
                edge_set(json.loads(row.rings)),
            )
            assert areas[0] > 0 and all(areas)
            assert all(
                a != b and 0 <= min(a) and max(a) <= 4096
                for r in rings
                for a, b in pairwise(r)
            )
    assert not clipped_by_key


def test_hole_listed_first_is_encoded_after_its_exterior_ring(table):
    rings = [
        square(210, 10, 30)[::-1],
        square(0, 0, 100),
        square(200, 0, 60),
        square(10, 10, 10)[::-1],
    ]
    features_df = layer.get_valid_features(
        table("parcels", [make_parcel(1, "5", rings)])
    )
    zoom_6_scheme = TileScheme(min_scale=4.6e6)
    (tile,) = tile_cutting.encode_tiles(
        IndexedLayer.build(features_df, zoom_6_scheme)
    ).collect()
    ((_, _, decoded),) = codecs.read_vector_tile(tile.payload)
    large_shell, small_hole, small_shell, large_hole = map(shapes.double_area, decoded)
    assert tile.z == 6 and large_shell > small_shell > 0 > small_hole > large_hole


def test_bbox_spanning_billions_of_tiles_descends_only_into_split_tiles(table):
    rng = random.Random(1)
    huge_ring = ring(
        (-200_000.3, -100_000.1),
        (150_000.2, -90_000.7),
        (30.4, 20.3),
        (-150_000.9, 200_000.6),
    )
    dense_parcels = [
        make_parcel(
            i,
            "7",
            [make_random_ring(rng, rng.uniform(0, 60), rng.uniform(0, 40), 6, 300)],
        )
        for i in range(12)
    ]
    assert_clipping_matches_brute_force(
        table, [*dense_parcels, make_parcel(99, "5", [huge_ring])]
    )


def test_clipping_matches_brute_force_with_small_tasks_and_shuffle_joins(
    table, monkeypatch
):
    monkeypatch.setattr(tile_index, "ROWS_PER_TASK", 16)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    road = ring((0.2, 0.3), (700.4, 300.1), (700.3, 303.7), (0.1, 3.9))
    assert_clipping_matches_brute_force(
        table,
        [
            make_parcel(1, "7", [make_random_ring(rng, 300, 130, 16, 1200)]),
            make_parcel(2, "5", [road]),
        ],
    )


def test_large_range_split_across_tasks_yields_each_tile_once(table, monkeypatch):
    monkeypatch.setattr(tile_index, "ROWS_PER_TASK", 50)
    rings = [square(0.5, 0.5, 90, 70)]
    bboxes_df = tile_index.compute_feature_bboxes(
        layer.get_valid_features(table("parcels", [make_parcel(1, "5", rings)])),
        TileScheme(),
    )
    expected_ranges = {
        z: shapes.get_tile_ranges(shapes.box(rings), z) for z in range(20)
    }
    assert_same_rows(
        tile_index.assign_tiles(bboxes_df, TileScheme())
        .select("z", "tx", "ty")
        .collect(),
        [
            (z, tx, ty)
            for z, (columns, rows) in expected_ranges.items()
            for tx in columns
            for ty in rows
        ],
    )


def test_scale_range_determines_root_and_leaf_zoom_levels(table, expected):
    scheme = TileScheme(min_scale=288895, max_scale=9028)
    index = IndexedLayer.build(
        layer.get_valid_features(table("parcels")), scheme
    ).index.collect()
    expected_roots = {
        (tx, ty)
        for *_, rings in expected["odd"].features
        for tx in shapes.get_tile_ranges(shapes.box(rings), 10)[0]
        for ty in shapes.get_tile_ranges(shapes.box(rings), 10)[1]
    }
    assert {(row.tx, row.ty) for row in index if row.z == 10} == expected_roots
    assert {tuple(row[:3]) for row in index if row.z != 10} == {
        tile for tile in expected["odd"].tiles if 10 < tile[0] <= 15
    }
    assert all(row.is_leaf for row in index if row.z == 15)


def test_oversized_tile_is_split_into_pages(table):
    indexed_layer = IndexedLayer.build(
        layer.get_valid_features(table("parcels")), TileScheme()
    )
    pages_df = runtime.checkpoint(
        tile_cutting.encode_tiles(indexed_layer, page_bytes=1000)
    )
    assert pages_df.filter("page > 2").count()

    expected_tiles = tile_pages.concatenate_pages(
        tile_cutting.encode_tiles(indexed_layer)
    ).collect()
    assert_same_rows(tile_pages.concatenate_pages(pages_df).collect(), expected_tiles)
    reassembled_df = tile_pages.assemble_pages(
        runtime.checkpoint(tile_pages.decode_pages(pages_df)), TileScheme(), 700
    )
    assert_same_rows(
        tile_pages.concatenate_pages(reassembled_df).collect(), expected_tiles
    )


def test_rerun_overwrites_tile_set_and_zoom_filter_prunes_partitions(table, tmp_path):
    for rows in (
        None,
        [make_parcel(1, "5", [make_random_ring(random.Random(1), 0, 0, 9, 1001)])],
    ):
        store = stored_tiles.write_tile_set(
            layer.get_valid_features(table("parcels", rows)), str(tmp_path), "land"
        )
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "z=12":
            file.write_bytes(b"made-up damage to all other levels")
    tiles_df = stored_tiles.read_tiles(store, level=12)
    assert [(row.z, row.label_sum) for row in tiles_df.collect()] == [(12, 5)]


def test_manifest_lists_only_completed_packages(spark, tmp_path, stop_at):
    shard_dir = made_up.write_folder(made_up.shard_files(), tmp_path / "shards")
    output_dir = f"{tmp_path}/out/deep"
    with stop_at(tile_cutting, "encode_tiles"):
        packages.shards_to_package(spark, shard_dir, output_dir)
    package = packages.shards_to_package(spark, shard_dir, output_dir)

    (entry,) = (
        packages.write_manifest(spark, f"{tmp_path}/out", f"{tmp_path}/manifest")
        .read("manifest")
        .collect()
    )
    assert package.name.startswith("vt_") and package.scheme == TileScheme()
    assert (entry.path, entry.description) == (
        f"deep/{package.name}.vtpk",
        f"vtpk layer: {package.name}",
    )


def test_vector_pipeline_resumes_without_duplicating_package(
    spark, table, tmp_path, stop_at, monkeypatch
):
    args = (
        table("parcels", [make_parcel(77, "5", [square(0, 0, 900)])] * 2),
        f"{tmp_path}/draft",
        f"{tmp_path}/packages",
    )
    with stop_at(packages, "write_manifest"):
        packages.layer_to_package(*args)

    monkeypatch.setattr(
        export, "export_layer", Mock(side_effect=AssertionError("exported again"))
    )
    monkeypatch.setattr(
        packages, "write_package", Mock(side_effect=AssertionError("cut again"))
    )
    package = packages.layer_to_package(*args)
    (tile,) = package.tiles.collect()
    assert [feature[:2] for feature in codecs.read_vector_tile(tile.payload)] == [
        (77, 5)
    ] * 2
    assert [
        entry.title
        for entry in Store(spark, f"{tmp_path}/packages/manifest")
        .read("manifest")
        .collect()
    ] == [package.name]


def test_builds_packages_only_for_new_or_changed_sources(
    spark, table, tmp_path, stop_at
):
    def build_packages(*rows):
        features_df = layer.get_valid_features(table("parcels", list(rows)))
        return {
            entry.source_id: entry
            for entry in packages.build_packages_per_source(features_df, str(tmp_path))
            .read("manifest")
            .collect()
        }

    parcel_a = make_parcel(1, "5", [square(0, 0, 900)], -1)
    parcel_b = make_parcel(2, "7", [square(0, 0, 900)], 2)
    first_manifest = build_packages(parcel_a)
    with stop_at(folders, "write_files"):
        build_packages(parcel_a, parcel_b)
    second_manifest = build_packages(parcel_a, parcel_b)

    assert (
        second_manifest[-1] == first_manifest[-1]
        and len(list(tmp_path.rglob("source_id=-1"))) == 1
    )
    package = packages.Package.open(spark, f"{tmp_path}/{second_manifest[2].path}")
    assert [(row.weight, row.n_features) for row in package.inventory().collect()] == [
        (5, 1)
    ]
    assert codecs.read_vector_tile(package.tiles.first().payload)[0][:2] == (2, 7)

    updated_manifest = build_packages(
        parcel_a, make_parcel(2, "8", [square(0, 0, 900)], 2)
    )
    manifest_df = packages.write_manifest(
        spark, str(tmp_path), f"{tmp_path}/listed"
    ).read("manifest")
    assert sorted(row.path for row in manifest_df.collect()) == [
        second_manifest[-1].path,
        second_manifest[2].path,
    ]
    rebuilt_package = packages.Package.open(
        spark, f"{tmp_path}/{updated_manifest[2].path}"
    )
    assert rebuilt_package.tiles.first().label_sum == 8


def test_merge_inherits_ancestor_features_and_rejects_invalid_packages(
    spark, table, tmp_path
):
    def write_package(name, rings, scheme=TileScheme()):
        features_df = layer.get_valid_features(
            table("parcels", [make_parcel(1, str(len(name)), rings)])
        )
        packages.write_package(
            IndexedLayer.build(features_df, scheme), str(tmp_path), name
        )

    write_package("wide", [square(-900, -900, 1800)])
    write_package("dense", [make_random_ring(random.Random(1), 0, 0, 5, 1001)])
    write_package("moved", [square(0, 0, 900)], TileScheme(west=0))
    write_package("cut", [square(0, 0, 900)])
    # Simulate corruption: a truncated tile file and a descriptor that is not valid JSON.
    next((tmp_path / "cut").glob("*/tiles/*/*.parquet")).write_bytes(b"PAR1")
    (tmp_path / "text.vtpk").write_text("copy failed")

    for _ in range(2):
        merged, report = merged_packages.merge_packages(
            spark, str(tmp_path), str(tmp_path)
        )
    expected_rejections = {
        "moved.vtpk": "other_scheme",
        "cut.vtpk": "incomplete",
        "text.vtpk": "incomplete",
    }
    assert dict(report.read("refused").collect()) == expected_rejections
    assert report.read("manifest").first().title == merged.name == "vt_merged"
    max_zoom_tile = merged.tiles.filter("z = 19 AND n_features = 2").first()
    inherited_feature, native_feature = codecs.read_vector_tile(max_zoom_tile.payload)
    assert (inherited_feature[:2], native_feature[:2]) == ((1, 4), (1, 5))
    assert shapes.double_area(inherited_feature[2][0]) == 2 * 4096**2
    assert max(row.n_packages for row in report.read("tiles").collect()) == 2
