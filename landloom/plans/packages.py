"""Vector pipeline: build indexed vector tile packages and their manifest from shards or a layer.

A package consists of its tiles and index in Parquet, plus a small JSON descriptor `<name>.vtpk`
with their paths and the tiling scheme. The descriptor is written last and acts as the commit
marker, so an interrupted run never exposes a partial package.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    struct,
    to_json,
    xxhash64,
)

from landloom import batches, runtime
from landloom.model import Extent, ExtentLike, TileScheme
from landloom.operators import (
    layer,
    manifest,
    records,
    tile_cutting,
    tile_index,
    tile_pages,
)
from landloom.operators.tile_cutting import IndexedLayer
from landloom.operators.tile_index import TILE
from landloom.plans import export, shards, stages
from landloom.sources import files, folders, store
from landloom.sources.folders import Folder
from landloom.sources.store import Store

NAME_PREFIX = "vt_"

_TILE = "z int, tx bigint, ty bigint"
_INDEX = f"{_TILE}, weight bigint, n_features bigint, is_leaf boolean"
_TILES = f"{_TILE}, {tile_pages.PAGE_SCHEMA}"
_TOTALS = "n_tiles bigint, deepest_z int, n_tile_features bigint"


@dataclass(frozen=True)
class Package:
    """A fully written vector tile package."""

    name: str
    scheme: TileScheme
    index: DataFrame
    tiles: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, descriptor: str) -> Package:
        location = files.qualify_path(spark, descriptor)
        metadata = json.loads(files.read_bytes(location))
        folder = posixpath.dirname(location)
        index = spark.read.schema(_INDEX).parquet(f"{folder}/{metadata['index']}")
        tiles = spark.read.schema(_TILES).parquet(f"{folder}/{metadata['tiles']}")
        # The index and tiles may share one table, so filter by row type.
        index = index.filter("weight IS NOT NULL")
        tiles = tiles.filter("page IS NOT NULL")
        return cls(metadata["name"], TileScheme(**metadata["scheme"]), index, tiles)

    def inventory(self) -> DataFrame:
        """Return each index tile with its stored n_features and payload_bytes."""
        tile_stats = self.tiles.groupBy(*TILE).agg(
            expr("sum(n_features) AS n_features"),
            expr("sum(length(payload)) AS payload_bytes"),
        )
        return (
            self.index.drop("n_features").join(tile_stats, list(TILE), "left").fillna(0)
        )


def write_package(indexed_layer: IndexedLayer, folder: str, name: str) -> Package:
    """Tile an indexed layer and write it as the package `name`, partitioned by zoom level."""
    tiles = tile_cutting.encode_tiles(indexed_layer)
    return store_package(tiles, indexed_layer.index, indexed_layer.scheme, folder, name)


def store_package(
    tiles: DataFrame, index: DataFrame, scheme: TileScheme, folder: str, name: str
) -> Package:
    """Write encoded tiles and their materialized index as the package `name`, overwriting it."""
    spark = index.sparkSession
    attempt_dir = _new_attempt_dir(name)
    *_, n_tiles = runtime.together(
        spark,
        lambda: _write_partitioned(tiles, f"{folder}/{attempt_dir}/tiles", "z"),
        lambda: index.write.parquet(f"{folder}/{attempt_dir}/index"),
        index.count,
    )
    written_tiles = spark.read.schema(_TILES).parquet(f"{folder}/{attempt_dir}/tiles")
    metadata = {
        "name": name,
        "scheme": vars(scheme),
        "index": f"{attempt_dir}/index",
        "tiles": f"{attempt_dir}/tiles",
        "n_tiles": n_tiles,
        "n_tile_features": written_tiles.selectExpr("nvl(sum(n_features), 0)").first()[
            0
        ],
    }
    descriptor_path = files.qualify_path(spark, f"{folder}/{name}{manifest.EXTENSION}")
    files.write_bytes(descriptor_path, json.dumps(metadata).encode())
    return Package.open(spark, descriptor_path)


def shards_to_package(
    spark: SparkSession,
    shard_folder: Folder,
    output_folder: str,
    scheme: TileScheme = TileScheme(),
    field: str = "DLBM",
) -> Package:
    """Merge a folder of shapefiles and tile the result into one uniquely named package.

    The merged records, the shard audit and the invalid records are saved alongside the package.
    """
    name = NAME_PREFIX + uuid.uuid4().hex
    package_dir = f"{output_folder}/{name}"
    merged = shards.merge_shards(
        spark, shard_folder, output_folder=package_dir, field=field
    )
    store.save(
        f"{package_dir}/report",
        invalid=records.find_invalid_records(merged.read("records")),
    )
    return _package_records(merged, output_folder, name, scheme)


def layer_to_package(
    source: DataFrame,
    staging_folder: str,
    package_folder: str,
    extent: ExtentLike = None,
    field: str = "dlbm",
    scheme: TileScheme = TileScheme(),
) -> Package:
    """Export a layer to shapefile shards, merge them, and build one package and its manifest row.

    Every ring is filled (no holes), as in the shards, and features keep their source IDs. A restart
    with the same input resumes after the last completed stage and reuses the package name.
    """
    spark = source.sparkSession
    write_shards = partial(
        export.export_layer, source, extent=extent, field=field, srid=scheme.srid
    )
    fingerprint = layer.fingerprint(
        source, field, package_folder, Extent.of(extent), scheme
    )
    with stages.resumable(spark, staging_folder, fingerprint) as run_stage:
        exported_shards = export.read_exported_shards(
            spark, run_stage("shards", write_shards)
        )
        merge_shards = partial(
            shards.write_merged, exported_shards, field=field.upper()
        )
        with runtime.configured(spark, batches.SMALL_BATCHES):
            merged = Store(spark, run_stage("merged", merge_shards))

        name = NAME_PREFIX + uuid.uuid5(uuid.NAMESPACE_URL, merged.folder).hex
        build_package = partial(
            _package_records, merged, package_folder, name, scheme, shown_id="stored_id"
        )
        run_stage("package", lambda _: build_package())
        descriptors = folders.list_folder(spark, package_folder)
        write_manifest(spark, descriptors, f"{package_folder}/manifest")
        return Package.open(spark, f"{package_folder}/{name}{manifest.EXTENSION}")


def build_packages_per_source(
    features: DataFrame, folder: str, scheme: TileScheme = TileScheme()
) -> Store:
    """Build one separately indexed package per source_id, all in the same Spark stages.

    A package's name depends only on its source, so a rebuild overwrites it. Its descriptor holds a
    fingerprint of the features and scheme, and the build is skipped if that is unchanged.
    Returns the store containing the `manifest`, which also includes the size of each package.
    """
    spark = features.sparkSession
    features = layer.require_srid(features, scheme.srid)
    fingerprint = xxhash64("feature_id", "label", "rings", lit(repr(scheme)))
    hashed = features.select(
        "source_id", "feature_id", "rings", fingerprint.alias("fingerprint")
    )
    ranges = runtime.checkpoint(tile_index.compute_feature_bboxes(hashed, scheme))

    build_plan = runtime.checkpoint(_plan_source_packages(ranges, folder))
    pending_packages = build_plan.filter("NOT is_present")
    if n_pending := pending_packages.count():
        source_ids = runtime.with_join_hint(
            pending_packages.select("source_id"), n_pending
        )
        features = features.join(source_ids, "source_id", "left_semi")
        ranges = ranges.join(source_ids, "source_id", "left_semi")
        indexed_layer = IndexedLayer.build(
            features, scheme, per=["source_id"], ranges=ranges
        )
        _write_source_packages(indexed_layer, pending_packages, folder)

    listing = build_plan.drop("is_present", "fingerprint")
    descriptors = folders.read_file_contents(
        listing, folder, {"content": "path"}
    ).selectExpr(
        "* EXCEPT (content)",
        "bigint(length(content)) AS size_bytes",
        f"inline(array(from_json(string(content), '{_TOTALS}')))",
    )
    return write_manifest(spark, descriptors, f"{folder}/manifest")


def write_manifest(
    spark: SparkSession, package_folder: Folder, output_folder: str
) -> Store:
    """Write the `manifest` table with the item properties of every package in a folder tree."""
    listing = package_folder
    if not isinstance(listing, DataFrame):
        listing = folders.list_folder(spark, package_folder, recursive=True)
    return store.save(output_folder, manifest=manifest.build_package_items(listing))


def _package_records(
    merged: Store,
    folder: str,
    name: str,
    scheme: TileScheme,
    shown_id: str = "feature_id",
) -> Package:
    records_with_id = records.with_serial_id(
        merged.read("records"), merged.read("audit")
    )
    features = layer.get_valid_features(
        records_with_id.withColumn("shown_id", col(shown_id)), "label"
    )
    return write_package(IndexedLayer.build(features, scheme), folder, name)


def _plan_source_packages(ranges: DataFrame, folder: str) -> DataFrame:
    """Return each source's n_features, fingerprint, name, descriptor path and is_present flag."""
    spark = ranges.sparkSession
    files.make_folder(files.qualify_path(spark, folder))
    paths = manifest.build_package_items(folders.list_folder(spark, folder)).select(
        "path"
    )
    existing_packages = folders.read_file_contents(
        paths, folder, {"content": "path"}
    ).selectExpr(
        "path",
        "get_json_object(string(content), '$.fingerprint') fingerprint",
        "true is_present",
    )
    return (
        ranges.groupBy("source_id")
        .agg(
            expr("count(*) AS n_features"),
            expr("hex(bit_xor(fingerprint)) AS fingerprint"),
        )
        .withColumn("name", format_string(f"{NAME_PREFIX}%d", "source_id"))
        .withColumn("path", concat("name", lit(manifest.EXTENSION)))
        .join(existing_packages, ["path", "fingerprint"], "left")
        .fillna({"is_present": False})
    )


def _new_attempt_dir(parent: str) -> str:
    """Return a unique directory path per attempt, so output from failed attempts is never read."""
    return f"{parent}/build-{uuid.uuid4().hex[:12]}"


def _write_partitioned(rows: DataFrame, location: str, key: str) -> None:
    """Write Parquet partitioned by `key`. Rebalancing splits skewed keys across tasks and files."""
    rows.hint("rebalance", key).write.partitionBy(key).parquet(location)


def _write_source_packages(
    indexed_layer: IndexedLayer, names: DataFrame, folder: str
) -> None:
    """Write the packages of all sources in one stage, then their descriptors from the executors.

    There can be many small packages, so each stores its tiles and index in the same files.
    """
    attempt_dir = _new_attempt_dir("sources")
    package_rows = tile_cutting.encode_tiles(indexed_layer).unionByName(
        indexed_layer.index, allowMissingColumns=True
    )
    _write_partitioned(package_rows, f"{folder}/{attempt_dir}", "source_id")

    written_rows = names.sparkSession.read.schema(package_rows.schema).parquet(
        f"{folder}/{attempt_dir}"
    )
    totals = written_rows.groupBy("source_id").agg(
        expr("count(weight) AS n_tiles"),
        expr("max(z) AS deepest_z"),
        expr("sum(nvl2(page, n_features, 0L)) AS n_tile_features"),
    )
    scheme = struct(
        *(lit(value).alias(key) for key, value in vars(indexed_layer.scheme).items())
    )
    partition_dir = format_string(f"{attempt_dir}/source_id=%d", "source_id")
    table_paths = partition_dir.alias("index"), partition_dir.alias("tiles")
    descriptor_fields = (
        "name",
        "fingerprint",
        scheme.alias("scheme"),
        *table_paths,
        *totals.columns,
    )
    descriptor_json = to_json(struct(*descriptor_fields))
    descriptors = names.join(totals, "source_id").withColumn(
        "content", descriptor_json.cast("binary")
    )
    folders.write_files(descriptors, folder)
