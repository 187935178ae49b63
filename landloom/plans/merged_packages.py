"""Merge tile packages whose indexes have different depths, without the source data.

The number of packages can be very large, so descriptors and data files are read on the executors
and the package list is never collected to the driver.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, monotonically_increasing_id

from landloom import batches, runtime
from landloom.formats import mvt
from landloom.functions import aggregates, geometry
from landloom.kernels.ragged import Rings
from landloom.model import TileScheme
from landloom.operators import joins, manifest, tile_cutting, tile_index, tile_pages
from landloom.operators.tile_cutting import IndexedLayer
from landloom.operators.tile_index import TILE
from landloom.plans import packages
from landloom.plans.packages import Package
from landloom.sources import files, folders, store
from landloom.sources.store import Store

_ROW_SCHEMA = f"z int, tx bigint, ty bigint, weight bigint, is_leaf boolean, {tile_pages.PAGE_SCHEMA}"
_READ_BATCH_SIZE = 256
# Use buffered reads to avoid loading a whole row group of tiles at once.
_READ_OPTIONS = {"buffer_size": 1 << 20, "pre_buffer": False}


def merge_packages(
    spark: SparkSession,
    package_folder: str,
    output_folder: str,
    scheme: TileScheme = TileScheme(),
    name: str = f"{packages.NAME_PREFIX}merged",
) -> tuple[Package, Store]:
    """Merge the packages in a folder (non-recursively) into the package `name`, overwriting it.

    A tile is split if any package splits it. Where a package's index is shallower, its quantized
    features are re-tiled into every descendant tile. Returns the package and a report containing
    the `manifest` row, the merged `tiles` with their feature lineage, and the rejected packages in
    `refused`.
    """
    target_path = files.qualify_path(
        spark, f"{output_folder}/{name}{manifest.EXTENSION}"
    )
    package_rows, rejected = _read_packages(spark, package_folder, scheme, target_path)

    index = runtime.checkpoint(
        _merge_indexes(package_rows.filter("weight IS NOT NULL"), scheme)
    )
    with runtime.configured(spark, batches.SMALL_BATCHES):
        decoded = runtime.checkpoint(
            tile_pages.decode_pages(package_rows.filter("page IS NOT NULL"), "path")
        )
    split_leaves = package_rows.filter("is_leaf").join(
        runtime.with_join_hint(index.filter("NOT is_leaf")), list(TILE), "left_semi"
    )
    features_to_retile = joins.lookup_join(
        decoded, split_leaves.select("path", *TILE), ["path", *TILE], "left_semi"
    )
    inherited = runtime.checkpoint(_retile_features(features_to_retile, index, scheme))
    tile_features = decoded.withColumn("is_inherited", lit(False)).unionByName(
        inherited.withColumn("is_inherited", lit(True))
    )

    tiles = tile_pages.assemble_pages(tile_features, scheme)
    package = packages.store_package(tiles, index, scheme, output_folder, name)
    lineage_stats = tile_features.groupBy(*TILE).agg(
        expr("count(DISTINCT path) AS n_packages"),
        expr("count_if(is_inherited) AS n_inherited"),
        expr("sum(label) AS label_sum"),
    )
    listing = spark.range(1).select(
        lit(name + manifest.EXTENSION).alias("path"),
        lit(len(files.read_bytes(target_path))).cast("bigint").alias("size_bytes"),
    )
    return package, store.save(
        f"{output_folder}/{name}/report",
        manifest=manifest.build_package_items(listing),
        tiles=package.inventory().join(lineage_stats, list(TILE), "left").fillna(0),
        refused=rejected,
    )


def _read_packages(
    spark: SparkSession, folder: str, scheme: TileScheme, target_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return valid packages' index rows and pages by `path`, and rejected ones with a `reason`."""
    root = files.qualify_path(spark, folder)
    paths = manifest.build_package_items(folders.list_folder(spark, folder)).select(
        "path"
    )
    paths = paths.filter(concat(lit(f"{root}/"), "path") != target_path)
    descriptors = runtime.checkpoint(
        batches.flat_map_rows(
            runtime.repartition_for_compute(paths, "path"),
            partial(_read_descriptors, root=root, scheme=scheme),
            ["path"],
            "reason string, n_tiles bigint, n_tile_features bigint, files array<string>",
            keep=["path"],
        )
    )
    data_files = runtime.repartition_for_compute(
        descriptors.selectExpr("path", "explode(files) AS file"), "file"
    )
    package_rows = runtime.checkpoint(
        batches.flat_map_rows(data_files, _read_files, ["file"], _ROW_SCHEMA)
    )

    actual_counts = package_rows.groupBy("path").agg(
        expr("count(weight) AS found_tiles"),
        expr("sum(nvl2(page, n_features, 0L)) AS found_features"),
    )
    is_complete = (
        "n_tiles = nvl(found_tiles, 0) AND n_tile_features = nvl(found_features, 0)"
    )
    rejected = runtime.checkpoint(
        descriptors.join(actual_counts.hint("merge"), "path", "left")
        .selectExpr(
            "path", f"nvl(reason, if({is_complete}, NULL, 'incomplete')) AS reason"
        )
        .dropna()
    )
    return (
        package_rows.join(runtime.with_join_hint(rejected), "path", "left_anti"),
        rejected,
    )


def _merge_indexes(indexes: DataFrame, scheme: TileScheme) -> DataFrame:
    """Return the root tiles and all children of split tiles, summing weights across packages."""
    root = indexes.sparkSession.sql("SELECT 0 AS z, 0L AS tx, 0L AS ty")
    children = tile_index.explode_children(indexes.filter("NOT is_leaf").select(*TILE))
    return (
        indexes.select(*TILE, "weight", "n_features", "is_leaf")
        .unionByName(children.union(root.filter(f"z = {scheme.first_level}")), True)
        .groupBy(*TILE)
        .agg(
            *aggregates.sum_columns("weight", "n_features"),
            expr("nvl(every(is_leaf), true) is_leaf"),
        )
        .fillna(0)
    )


def _retile_features(
    tile_features: DataFrame, index: DataFrame, scheme: TileScheme
) -> DataFrame:
    """Clip quantized features to descendant index tiles. IDs need not be unique across packages."""
    geometries = batches.flat_map_rows(
        tile_features.selectExpr("*", "feature_id AS shown_id", "z + 1 AS first_z"),
        partial(_convert_to_degrees, scheme=scheme),
        ["geometry", *TILE],
        f"rings {geometry.RINGS}",
    )
    features = runtime.checkpoint(
        geometries.withColumn("feature_id", monotonically_increasing_id())
    )
    bboxes = runtime.checkpoint(
        tile_index.compute_feature_bboxes(
            features.select("feature_id", "first_z", "rings"), scheme
        )
    )
    return tile_cutting.encoded_cuts(
        IndexedLayer(features.drop("first_z"), bboxes, index, scheme)
    )


def _convert_to_degrees(
    geometries: pa.Array, *tile: pa.Array, scheme: TileScheme
) -> Iterator[tuple]:
    rings = mvt.decode_geometry(geometries)
    z, tx, ty = (column.to_numpy()[rings.owner[rings.ring]] for column in tile)
    span = scheme.root_span / 2.0**z
    x = scheme.west + (tx + rings.x / scheme.resolution) * span
    y = scheme.north - (ty + rings.y / scheme.resolution) * span
    geographic_rings = Rings(x, y, rings.sizes, rings.owner)
    yield np.arange(len(geometries)), geographic_rings.to_arrow(
        np.bincount(rings.owner)
    )


def _read_descriptors(
    paths: pa.Array, root: str, scheme: TileScheme
) -> Iterator[tuple]:
    for row_idx, path in enumerate(paths.to_pylist()):
        try:
            metadata = json.loads(files.read_bytes(f"{root}/{path}"))
            if not TileScheme(**metadata["scheme"]).has_tiles_of(scheme):
                yield batches.single_row_batch(
                    row_idx, "other_scheme", None, None, None
                )
                continue
            table_dirs = {f"{root}/{metadata[table]}" for table in ("index", "tiles")}
            data_files = [
                file
                for folder in sorted(table_dirs)
                for file in _list_parquet_files(folder)
            ]
            totals = int(metadata["n_tiles"]), int(metadata["n_tile_features"])
        except (ValueError, KeyError, TypeError, FileNotFoundError):
            yield batches.single_row_batch(row_idx, "incomplete", None, None, None)
        else:
            yield batches.single_row_batch(row_idx, None, *totals, data_files)


def _list_parquet_files(folder: str) -> Iterator[str]:
    for entry in files.list_entries(folder):
        if entry.base_name.startswith("z="):
            yield from _list_parquet_files(f"{folder}/{entry.base_name}")
        elif entry.base_name.endswith(".parquet"):
            yield f"{folder}/{entry.base_name}"


def _read_files(locations: pa.Array) -> Iterator[tuple]:
    """Read package files. Truncated files are skipped, so their package is reported incomplete."""
    column_names = [column.split()[0] for column in _ROW_SCHEMA.split(", ")]
    for row_idx, location in enumerate(locations.to_pylist()):
        key, _, value = posixpath.basename(posixpath.dirname(location)).partition("=")
        with files.open_file(location) as source:
            try:
                parquet_file = pq.ParquetFile(source, **_READ_OPTIONS)
                record_batches = parquet_file.iter_batches(
                    _READ_BATCH_SIZE, use_threads=False
                )
            except pa.ArrowInvalid:
                continue
            for batch in record_batches:
                arrays_by_name = dict(zip(batch.column_names, batch.columns))
                arrays_by_name |= (
                    {"z": np.full(len(batch), int(value))} if key == "z" else {}
                )
                columns = (
                    arrays_by_name.get(name, pa.nulls(len(batch)))
                    for name in column_names
                )
                yield np.full(len(batch), row_idx), *columns
