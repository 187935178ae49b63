"""Tests for reading exported shards without loading whole files into memory."""

import tracemalloc
from contextlib import ExitStack

import numpy as np
import pyarrow as pa

from landloom import runtime
from landloom.formats import shapefile
from landloom.kernels import ragged
from landloom.kernels.ragged import Rings
from landloom.plans import export
from landloom.sources import files, shapefiles
from tests.support.compare import assert_same_rows


def test_exported_shards_are_scanned_without_binary_columns(spark, table, tmp_path):
    export.export_layer(table("parcels"), str(tmp_path))
    shard_paths_df = export.read_exported_shards(spark, str(tmp_path))
    assert "binary" not in dict(shard_paths_df.dtypes).values()
    loaded_shards_df = shapefiles.find_shards(spark, str(tmp_path))
    expected_df = runtime.checkpoint(shapefiles.scan(loaded_shards_df))
    assert not shapefiles.select_records(expected_df).isEmpty()
    assert_same_rows(shapefiles.scan(shard_paths_df).collect(), expected_df.collect())


def test_chunking_large_shard_uses_less_memory_than_file_size(tmp_path, monkeypatch):
    n = 1500
    angles = np.tile(np.linspace(0, -6, 1000), 1500)
    rings = Rings(np.cos(angles), np.sin(angles), np.full(n, 1000), np.arange(n))
    records = shapefile.encode_records(rings)
    paths = [tmp_path / name for name in "sxd"]
    with ExitStack() as stack:
        writer = shapefile.ShapefileWriter(
            *(stack.enter_context(path.open("wb")) for path in paths)
        )
        writer.start(["DLBM"], n, len(ragged.unpack(records)[0]), [-1, -1, 1, 1])
        writer.add(records, np.arange(n))
        writer.finish()

    def hash_chunks(*shard_files):
        chunks = shapefiles._split_into_chunks(*shard_files, field="DLBM")
        return [(*metadata, hash(payload)) for *metadata, (payload,) in chunks]

    monkeypatch.setattr(shapefiles, "PORTION_RECORDS", 50)
    monkeypatch.setattr(files, "MAX_HELD_BYTES", 1 << 12)
    expected = hash_chunks(*(pa.array([path.read_bytes()]) for path in paths[::2]))
    tracemalloc.start()
    try:
        actual = hash_chunks(*(pa.array([str(path)]) for path in paths[::2]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == expected and len(actual) == 31
    assert peak_bytes < paths[0].stat().st_size / 3
