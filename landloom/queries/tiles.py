"""Queries for the vector tile pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.operators import estimates, tile_cutting, tile_pages
from landloom.operators import tile_index as indexing
from landloom.operators.tile_cutting import IndexedLayer
from landloom.operators.tile_index import TILE
from landloom.plans import merged_packages, packages, stored_tiles
from landloom.queries.inputs import SCHEME, read_parcel_features
from landloom.runtime import get_unique_work_dir
from landloom.sources.tables import read_table


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature to every tile its bounding box intersects, at all 20 zoom levels."""
    bboxes = indexing.compute_feature_bboxes(
        read_parcel_features(spark, data_dir), SCHEME
    )
    return indexing.assign_tiles(bboxes, SCHEME).select("feature_id", *TILE, "label")


def approx_tiles_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tile count per zoom level for an unindexed package."""
    return estimates.estimate_tiles_per_level(
        read_parcel_features(spark, data_dir), SCHEME
    )


def tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tile index, subdividing tiles only where the layer is dense."""
    return IndexedLayer.build(read_parcel_features(spark, data_dir), SCHEME).index


def cut_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each feature to its index tiles, with rings as JSON in integer tile coordinates."""
    clipped = tile_cutting.cut_tiles(
        IndexedLayer.build(read_parcel_features(spark, data_dir), SCHEME)
    )
    return clipped.selectExpr(
        *TILE, "feature_id", "label", "double_area", "to_json(rings) AS rings"
    )


def write_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the layer as a named set of vector tiles, and read the tiles back."""
    output_store = stored_tiles.write_tile_set(
        read_parcel_features(spark, data_dir),
        get_unique_work_dir(spark, "tiles"),
        "parcels",
    )
    return tile_pages.concatenate_pages(stored_tiles.read_tiles(output_store))


def refresh_tiles_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the layer's tiles, apply the edits, and return the affected tiles."""
    work_dir = get_unique_work_dir(spark, "tiles")
    stored_tiles.create_from_layer(read_table(spark, data_dir, "parcels"), work_dir)
    return stored_tiles.refresh(read_table(spark, data_dir, "parcel_edits"), work_dir)


def build_tile_package_from_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shapefiles into one indexed package and return its tile inventory."""
    files = read_table(spark, data_dir, "shard_files")
    return packages.shards_to_package(
        spark, files, get_unique_work_dir(spark, "packages")
    ).inventory()


def build_tile_set_from_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full vector pipeline on the layer and summarize the package by zoom level."""
    work_dir = get_unique_work_dir(spark, "tile-set")
    parcels = read_table(spark, data_dir, "parcels")
    package = packages.layer_to_package(
        parcels, f"{work_dir}/draft", f"{work_dir}/packages"
    )
    return (
        package.inventory()
        .groupBy("z")
        .agg(
            expr("count(*) AS n_tiles"),
            expr("count_if(is_leaf) AS n_leaves"),
            expr("count_if(n_features > 0) AS n_filled"),
            expr("sum(n_features) AS n_tile_features"),
            expr("sum(payload_bytes) AS payload_bytes"),
        )
    )


def build_tile_packages_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one indexed package per source in the layer and return each package's size."""
    output_store = packages.build_packages_per_source(
        read_parcel_features(spark, data_dir), get_unique_work_dir(spark, "packages")
    )
    return output_store.read("manifest").selectExpr(
        "source_id",
        "n_features",
        "n_tiles",
        "deepest_z",
        "n_tile_features",
        "name AS package_name",
    )


def merge_tile_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one package per source, merge them, and report feature provenance per tile."""
    work_dir = get_unique_work_dir(spark, "packages")
    packages.build_packages_per_source(read_parcel_features(spark, data_dir), work_dir)
    _, report = merged_packages.merge_packages(spark, work_dir, work_dir)
    metric_columns = (
        "n_features",
        "n_packages",
        "n_inherited",
        "label_sum",
        "payload_bytes",
    )
    return report.read("tiles").select(*TILE, *metric_columns)


def package_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item properties for publishing each tile package in the folder tree."""
    listing = read_table(spark, data_dir, "package_files")
    output_store = packages.write_manifest(
        spark, listing, get_unique_work_dir(spark, "manifest")
    )
    return output_store.read("manifest").select(
        "path", "title", "description", "tags", "size_bytes"
    )
