"""Streaming results match a single batch run despite shuffled input and failures around commit."""

import random

import pytest

from landloom.plans import export
from landloom.queries import streams
from landloom.sources.folders import stream_folder
from landloom.sources.store import Transaction, Store
from landloom.sources.tables import stream_table
from landloom.streaming import features, packages, rasters
from tests.support import codecs, made_up
from tests.support.compare import assert_same_rows
from tests.support.outputs import read_geotiff_cells


@pytest.fixture
def rough_run(spark, tmp_path, monkeypatch):
    """Stream a table through a job in three micro-batches. The second fails before it is published,
    then again after it is published but before Spark commits it to the checkpoint."""
    publish = Transaction.publish

    def fail_after_publish(transaction):
        publish(transaction)
        if transaction.notes.get("batch") == 1:
            raise RuntimeError("stopped on purpose")

    def fail_before_publish(transaction):
        if transaction.notes.get("batch") == 1:
            raise RuntimeError("stopped on purpose")
        publish(transaction)

    def run(name, job):
        rows = getattr(made_up, name)()
        input_dir = tmp_path / f"{name}.parquet"
        output_dir = f"{tmp_path}/out"
        random.Random(1).shuffle(rows)
        input_dir.mkdir()
        for batch_id in range(3):
            made_up.write_rows(
                rows[batch_id::3], name, f"{input_dir}/{batch_id}.parquet"
            )
            for failing_publish in (
                (fail_before_publish, fail_after_publish) if batch_id == 1 else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="stopped on purpose"
                ):
                    patch.setattr(Transaction, "publish", failing_publish)
                    job(
                        stream_table(spark, str(tmp_path), name), output_dir
                    ).awaitTermination()
            job(stream_table(spark, str(tmp_path), name), output_dir).awaitTermination()
        store = Store(spark, output_dir)
        assert store.notes["batch"] == 2
        return store

    return run


def test_feature_export(rough_run, expected, tmp_path):
    store = rough_run("feature_lines", features.export_features)
    assert len(store.parts("files")) == 2
    totals_df = export.summarize_export(store, "received_day")
    expected_rows = list(expected["odd"].stream_feature_export())
    assert_same_rows(
        totals_df.select(
            "received_day",
            "n_records",
            "n_rejected",
            "n_parts",
            "n_vertices",
            "label_sum",
        ).collect(),
        expected_rows,
    )
    for day, n_exported, *_ in expected_rows:
        shards = (tmp_path / "out" / "shards" / str(day)).glob("*.shp")
        assert (
            sum(len(codecs.read_shp(shard.read_bytes())[1]) for shard in shards)
            == n_exported
        )


def test_shards_to_rasters(rough_run, expected, tmp_path):
    store = rough_run("shard_files", rasters.rasterize_shards)
    assert_same_rows(
        store.read("class_counts").collect(), expected["odd"].stream_shards_to_rasters()
    )
    assert {row.stem for row in store.read("waiting").collect()} == {
        "alone",
        "orphan",
        "UPPER",
    }
    expected_unreadable = [
        item
        for item in expected["odd"].shards.items()
        if isinstance(item[1], str) and item[1] != "no_dbf"
    ]
    assert_same_rows(
        store.read("unreadable").select("path", "status").collect(), expected_unreadable
    )
    assert (
        read_geotiff_cells([tmp_path / "out/images/main.tif"])
        == expected["odd"].shard_rasters["main.shp"]
    )


def test_streams_shards_from_directory(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    stem = "new 耕地+%41"
    shp = codecs.encode_shp([[made_up.square(0, 0, 2)]])
    dbf = codecs.encode_dbf(DLBM=["7"])
    for name, content in ((f"{stem}.dbf", dbf), (f"{stem}.shp", shp)):
        made_up.write_folder([(name, None, content)], input_dir)
        rasters.rasterize_shards(
            stream_folder(spark, str(input_dir)), f"{tmp_path}/out"
        ).awaitTermination()
    assert (
        list(read_geotiff_cells([tmp_path / f"out/images/{stem}.tif"]).values())
        == [7] * 4
    )


def test_pending_file_is_not_rewritten_by_next_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    files_per_batch = []
    for name in ("first.dbf", "second.dbf"):
        made_up.write_folder([(name, None, codecs.encode_dbf(DLBM=["7"]))], input_dir)
        rasters.rasterize_shards(
            stream_folder(spark, str(input_dir)), f"{tmp_path}/out"
        ).awaitTermination()
        pending_df = Store(spark, f"{tmp_path}/out").read("waiting")
        files_per_batch.append(set(pending_df.inputFiles()))
    assert files_per_batch[0] < files_per_batch[1] and pending_df.count() == 2


def test_layer_class_areas(spark, rough_run, table, data_folders):
    store = rough_run(
        "parcel_edits",
        lambda edits_df, output_dir: features.track_class_areas(
            table("parcels"), edits_df, output_dir
        ),
    )
    totals = [
        (*row[:3], float(row.area)) for row in store.read("class_totals").collect()
    ]
    assert_same_rows(
        totals, streams.stream_layer_class_areas(spark, data_folders["odd"]).collect()
    )


@pytest.mark.parametrize(
    ("source", "job", "result", "in_one_batch"),
    [
        (
            "parcel_edits",
            features.track_stale_tiles,
            "stale_tiles",
            streams.stream_stale_tiles,
        ),
        (
            "raster_cells",
            rasters.track_mosaic,
            "class_counts",
            streams.stream_mosaic_updates,
        ),
        (
            "package_files",
            packages.track_manifest,
            "manifest",
            streams.stream_package_manifest,
        ),
    ],
)
def test_incremental_table_matches_single_batch(
    spark, rough_run, data_folders, source, job, result, in_one_batch
):
    assert_same_rows(
        rough_run(source, job).read(result).collect(),
        in_one_batch(spark, data_folders["odd"]).collect(),
    )
