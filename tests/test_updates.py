"""Incremental updates to stored layers, rasters, mosaics and tile sets match a full rebuild."""

import random

import pyarrow.parquet as pq
import pytest

from landloom.operators import layer, rasterize, tile_cutting
from landloom.plans import stored_layer, stored_raster, stored_tiles
from landloom.sources.store import Transaction, Store
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_random_ring, edit, make_parcel, square
from tests.support.outputs import collect_cells


def collect_ids_and_edits(store):
    return sorted(
        stored_layer.read_layer(store)
        .select("feature_id", "last_edit_id", "area")
        .collect()
    )


def read_base_columns(store):
    return stored_layer.read_layer(store).select(
        "feature_id", "source_id", "dlbm", "geom"
    )


def test_merge_is_atomic_and_idempotent(spark, table, tmp_path, stop_at):
    store_dir = str(tmp_path)
    original = collect_ids_and_edits(stored_layer.create(table("parcels"), store_dir))
    with stop_at(Transaction, "publish"):
        stored_layer.apply_edits(table("parcel_edits"), store_dir)
    assert collect_ids_and_edits(Store(spark, store_dir)) == original

    first_result, second_result = (
        collect_ids_and_edits(
            stored_layer.apply_edits(table("parcel_edits"), store_dir)
        )
        for _ in range(2)
    )
    assert first_result == second_result != original


@pytest.mark.parametrize("job", [stored_raster, stored_tiles])
def test_scattered_edit_cost_is_independent_of_layer_size(
    spark, table, tmp_path, monkeypatch, job
):
    def make_parcel_cluster(cluster_id):
        u = 3000 * (cluster_id % 10)
        v = 3000 * (cluster_id // 10)
        return [
            make_parcel(9 * cluster_id + i, "11", [square(u + 4 * i, v, 3)])
            for i in range(9)
        ]

    def record_feature_count(features, *args, **kwargs):
        feature_counts.append(getattr(features, "features", features).count())
        return original_func(features, *args, **kwargs)

    module, func_name = (
        (rasterize, "burn") if job is stored_raster else (tile_cutting, "encoded_cuts")
    )
    original_func = getattr(module, func_name)
    feature_counts = []
    written_row_counts = []
    edits = [
        edit(n, 9 * n, "update", "13", make_parcel_cluster(n)[0][3]["rings"], 1)
        for n in range(100)
    ]
    for n_clusters in (100, 1000):
        store_dir = f"{tmp_path}/{n_clusters}"
        job.create_from_layer(
            table("parcels", sum(map(make_parcel_cluster, range(n_clusters)), [])),
            store_dir,
        )
        existing_files = set(tmp_path.rglob("*.parquet"))
        with monkeypatch.context() as patch:
            patch.setattr(module, func_name, record_feature_count)
            job.refresh(table("parcel_edits", edits), store_dir)
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        written_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in new_files)
        )
    assert (
        feature_counts[0] == feature_counts[1]
        and written_row_counts[1] < 1.2 * written_row_counts[0]
    )


def test_apply_edits_requires_stored_layer(table, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no layer"):
        stored_layer.apply_edits(table("parcel_edits"), str(tmp_path))


def test_raster_refresh_matches_full_rebuild(spark, table, tmp_path, stop_at):
    store_dir = f"{tmp_path}/kept"
    edits = made_up.parcel_edits()
    original = stored_raster.create_from_layer(table("parcels"), store_dir)
    stored_raster.refresh(table("parcel_edits", edits[:5]), store_dir)
    assert Store(spark, store_dir).parts("raster")[0] == original.parts("raster")[0]
    with stop_at(Transaction, "publish"):
        stored_raster.refresh(table("parcel_edits", edits[5:]), store_dir)
    stored_raster.refresh(table("parcel_edits", edits[5:]), store_dir)

    refreshed = Store(spark, store_dir)
    rebuilt = stored_raster.create_from_layer(
        read_base_columns(refreshed), f"{tmp_path}/fresh"
    )
    assert (
        collect_cells(refreshed.read("raster"))
        == collect_cells(rebuilt.read("raster"))
        != collect_cells(original.read("raster"))
    )
    assert_same_rows(
        refreshed.read("attribute_table").collect(),
        rebuilt.read("attribute_table").collect(),
    )


def test_tile_set_refresh_matches_full_rebuild(spark, table, tmp_path, stop_at):
    store_dir = f"{tmp_path}/kept"
    edits = made_up.parcel_edits()
    original = stored_tiles.create_from_layer(table("parcels"), store_dir)
    stored_tiles.refresh(table("parcel_edits", edits[:5]), store_dir)
    assert Store(spark, store_dir).parts("tiles")[0] == original.parts("tiles")[0]
    with stop_at(Transaction, "publish"):
        stored_tiles.refresh(table("parcel_edits", edits[5:]), store_dir)
    stored_tiles.refresh(table("parcel_edits", edits[5:]), store_dir)

    refreshed = Store(spark, store_dir)
    rebuilt = stored_tiles.write_tile_set(
        layer.get_valid_features(read_base_columns(refreshed)), str(tmp_path), "fresh"
    )
    for name in ("tiles", "index"):
        assert_same_rows(refreshed.read(name).collect(), rebuilt.read(name).collect())


def test_refresh_splits_and_merges_quadtree_nodes(spark, table, tmp_path):
    def make_polygon(u, v, n_points):
        return [
            make_random_ring(
                rng, u + rng.uniform(0, 90), v + rng.uniform(0, 90), 5, n_points
            )
        ]

    rng = random.Random(5)
    store_dir = f"{tmp_path}/kept"
    rows = [
        make_parcel(i, "1", make_polygon(4000 * (i % 2), 0, 30 + 200 * (i % 2)))
        for i in range(40)
    ]
    edits = [
        edit(i, i, "update", "2", make_polygon(0, 9000 * (i % 3), 230), 1)
        for i in range(1, 36, 2)
    ]
    stored_tiles.create_from_layer(table("parcels", rows), store_dir)
    actions_df = stored_tiles.refresh(table("parcel_edits", edits), store_dir)
    assert {row.action for row in actions_df.collect()} == {"add", "remove", "rewrite"}

    refreshed = Store(spark, store_dir)
    rebuilt = stored_tiles.write_tile_set(
        layer.get_valid_features(read_base_columns(refreshed)), store_dir, "fresh"
    )
    for name in ("tiles", "index"):
        assert_same_rows(refreshed.read(name).collect(), rebuilt.read(name).collect())


def test_incremental_mosaic_matches_full_rebuild(table, tmp_path):
    loads_df = table("raster_loads")
    cells_df = table("raster_cells")
    for batch_df in (loads_df.filter("day(loaded_at) < 17"), loads_df, loads_df):
        incremental = stored_raster.append_rasters(
            batch_df, cells_df, f"{tmp_path}/grown"
        )
    rebuilt = stored_raster.append_rasters(loads_df, cells_df, f"{tmp_path}/fresh")

    for name in (
        "raster",
        "overviews",
        "boundary",
        "catalog",
        "refused",
        "attribute_table",
    ):
        assert_same_rows(incremental.read(name).collect(), rebuilt.read(name).collect())
    rejection_reasons = {
        row.raster_id: row.verdict for row in incremental.read("refused").collect()
    }
    assert rejection_reasons == {
        9: "other_srid",
        12: "duplicate",
        4: "duplicate",
        20: "duplicate",
    }
