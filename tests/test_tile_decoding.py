"""Tile decoding uses memory proportional to the encoded tile size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from landloom.formats import mvt


def test_large_tile_is_not_materialized_as_python_objects():
    # The geometries are placeholder bytes, not MVT drawing commands.
    features = [(n, n % 5, b"%20d" % n) for n in range(60_000)]
    feature_type = pa.struct(
        {"feature_id": pa.int64(), "label": pa.int64(), "geometry": pa.binary()}
    )
    *_, tiles = mvt.encode_tiles([pa.array([features], pa.list_(feature_type))], 4096)
    tracemalloc.start()
    try:
        decoded = list(mvt.decode_features(pa.array([0]), tiles, pa.nulls(1)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    _, ids, labels, geometries = zip(*decoded)
    actual = zip(
        np.hstack(ids), np.hstack(labels), pa.concat_arrays(geometries).to_pylist()
    )
    assert list(actual) == features
    assert peak_bytes < 4 * tiles.nbytes
