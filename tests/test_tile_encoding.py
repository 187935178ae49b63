"""Tiles are encoded one batch of features at a time, regardless of tile size."""

import pyarrow as pa

from landloom import batches, runtime
from landloom.formats import mvt
from landloom.model import TileScheme
from landloom.operators import tile_pages
from landloom.operators.tile_index import TILE

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def make_skewed_tiles_df(spark):
    """Return features for one large tile and many small ones, with placeholder geometry bytes."""
    tile_exprs = "3 AS z", "if(id < 100, 0, id div 3) AS tx", "0L AS ty"
    feature_exprs = (
        "id * 37 % 211 AS feature_id",
        "id % 11 - 3 AS label",
        "binary(string(id)) AS geometry",
    )
    return spark.range(200).selectExpr(*tile_exprs, *feature_exprs)


def test_group_chunks_do_not_exceed_batch_size(spark):
    def compute_sizes(chunks):
        lengths = [chunk.value_lengths().to_numpy() for chunk in chunks]
        return sum(lengths), [int(max(map(sum, lengths)))] * len(chunks[0])

    sizes_df = batches.reduce_groups(
        make_skewed_tiles_df(spark), compute_sizes, TILE, ["label"], "n int, widest int"
    )
    with runtime.configured(spark, SMALL_BATCH_SETTINGS):
        rows = sizes_df.collect()
    counts = make_skewed_tiles_df(spark).groupBy(*TILE).count().collect()
    assert sorted(row[:4] for row in rows) == sorted(counts)
    assert max(row.widest for row in rows) == 7


def test_tile_bytes_are_independent_of_batch_and_page_size(spark):
    features_df = runtime.checkpoint(make_skewed_tiles_df(spark))
    expected_tiles = sorted(
        tile_pages.concatenate_pages(
            tile_pages.assemble_pages(features_df, TileScheme())
        ).collect()
    )
    with runtime.configured(spark, SMALL_BATCH_SETTINGS):
        for page_bytes in (tile_pages.PAGE_BYTES, 400, 10):
            pages_df = runtime.checkpoint(
                tile_pages.assemble_pages(features_df, TileScheme(), page_bytes)
            )
            assert (
                sorted(tile_pages.concatenate_pages(pages_df).collect())
                == expected_tiles
            )
            assert sorted(tile_pages.decode_pages(pages_df).collect()) == sorted(
                features_df.collect()
            )


def test_encodes_duplicate_features_without_collect_list(spark):
    features_df = make_skewed_tiles_df(spark).union(make_skewed_tiles_df(spark))
    pages_df = tile_pages.build_single_page_tiles(features_df, TILE, TileScheme())
    assert "collect_list" not in pages_df._jdf.queryExecution().analyzed().toString()
    with runtime.configured(spark, SMALL_BATCH_SETTINGS):
        assert sorted(tile_pages.decode_pages(pages_df).collect()) == sorted(
            features_df.collect()
        )


def test_encodes_tiles_per_source_without_collect_list(spark):
    features_df = make_skewed_tiles_df(spark).selectExpr(
        "feature_id % 3 AS source_id", "*"
    )
    pages_df = tile_pages.build_single_page_tiles(
        features_df, ["source_id", *TILE], TileScheme()
    )
    assert "collect_list" not in pages_df._jdf.queryExecution().analyzed().toString()
    with runtime.configured(spark, SMALL_BATCH_SETTINGS):
        actual = tile_pages.decode_pages(pages_df, "source_id").collect()
    assert sorted(actual) == sorted(features_df.collect())


def test_encoding_large_tile_releases_input_chunks():
    def make_chunk(start_id):
        """Return a chunk of 500 features with placeholder geometry bytes."""
        features = [
            (n, n % 7, bytes([n % 256]) * 200) for n in range(start_id, start_id + 500)
        ]
        feature_type = pa.struct(
            {"feature_id": pa.int64(), "label": pa.int64(), "geometry": pa.binary()}
        )
        return pa.array([features], pa.list_(feature_type))

    chunks = [make_chunk(start_id) for start_id in range(0, 10_000, 500)]
    combined = pa.ListArray.from_arrays([0, 10_000], pa.concat_arrays(chunks).flatten())
    *_, expected = mvt.encode_tiles([combined.take([0, 0])], 4096)
    allocated_before = pa.total_allocated_bytes()
    *_, tile = mvt.encode_tiles(chunks, 4096)
    assert tile[0] == expected[0]
    assert pa.total_allocated_bytes() < allocated_before - 0.9 * tile.nbytes


def test_coalescing_batches_does_not_copy_large_tile():
    small, large = (
        pa.record_batch([[bytes(n)]], ["tile"]) for n in (9, batches.BUNDLE_BYTES)
    )
    coalesced = list(batches._coalesce_batches(iter([small, small, large, small])))
    assert list(map(len, coalesced)) == [2, 1, 1] and coalesced[1] is large
