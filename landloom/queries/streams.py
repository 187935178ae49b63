"""Queries that run a streaming job over all available input and return its stored result."""

from pyspark.sql import DataFrame, SparkSession

from landloom.plans import export
from landloom.runtime import get_unique_work_dir
from landloom.sources.store import Store
from landloom.sources.tables import read_table, stream_table
from landloom.streaming import features, packages, rasters


def stream_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export JSON lines to shapefiles as they arrive and return daily totals."""
    work_dir = get_unique_work_dir(spark, "export")
    lines = stream_table(spark, data_dir, "feature_lines")
    features.export_features(lines, work_dir).awaitTermination()
    return export.summarize_export(Store(spark, work_dir), "received_day").selectExpr(
        "received_day",
        "n_records AS n_exported",
        "n_rejected",
        "n_parts",
        "n_vertices",
        "label_sum",
    )


def stream_layer_class_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the layer's per-class totals from a stream with late and duplicate edits."""
    work_dir = get_unique_work_dir(spark, "layer")
    edits = stream_table(spark, data_dir, "parcel_edits")
    parcels = read_table(spark, data_dir, "parcels")
    features.track_class_areas(parcels, edits, work_dir).awaitTermination()
    return (
        Store(spark, work_dir)
        .read("class_totals")
        .selectExpr("* EXCEPT (area)", "double(area) AS area")
    )


def stream_stale_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per day, the tiles that edited geometry invalidates and that need rebuilding."""
    work_dir = get_unique_work_dir(spark, "stale-tiles")
    edits = stream_table(spark, data_dir, "parcel_edits")
    features.track_stale_tiles(edits, work_dir).awaitTermination()
    return Store(spark, work_dir).read("stale_tiles")


def stream_shards_to_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize each shard once both its files have arrived, and count its cells by class."""
    work_dir = get_unique_work_dir(spark, "images")
    file_stream = stream_table(spark, data_dir, "shard_files")
    rasters.rasterize_shards(file_stream, work_dir).awaitTermination()
    return Store(spark, work_dir).read("class_counts")


def stream_mosaic_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a mosaic incrementally as cells arrive and return its class counts per block."""
    work_dir = get_unique_work_dir(spark, "mosaic")
    rasters.track_mosaic(
        stream_table(spark, data_dir, "raster_cells"), work_dir
    ).awaitTermination()
    return Store(spark, work_dir).read("class_counts")


def stream_package_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a manifest with one publishable item per title as package files arrive."""
    work_dir = get_unique_work_dir(spark, "manifest")
    listing = stream_table(spark, data_dir, "package_files")
    packages.track_manifest(listing, work_dir).awaitTermination()
    return Store(spark, work_dir).read("manifest")
