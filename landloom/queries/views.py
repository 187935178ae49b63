"""Queries over the map request log."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import layer, requests
from landloom.operators.tile_cutting import IndexedLayer
from landloom.queries.inputs import (
    GRID,
    SCHEME,
    read_merged_raster,
    read_parcel_features,
)
from landloom.sources.tables import read_table


def batch_extent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export size for each requested extent."""
    feature_metrics = layer.compute_feature_metrics(
        read_parcel_features(spark, data_dir)
    )
    return requests.compute_export_sizes(
        read_table(spark, data_dir, "map_requests"), feature_metrics
    )


def mosaic_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the merged raster within each requested extent."""
    map_requests = read_table(spark, data_dir, "map_requests")
    return requests.summarize_views(
        map_requests, read_merged_raster(spark, data_dir), GRID
    )


def resolve_request_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the index tile that serves each request, which may be a leaf at a lower zoom level."""
    index = IndexedLayer.build(read_parcel_features(spark, data_dir), SCHEME).index
    return requests.resolve_tiles(
        read_table(spark, data_dir, "map_requests"), index, SCHEME
    )


def identify_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the feature and raster class at each clicked point."""
    map_requests = read_table(spark, data_dir, "map_requests")
    raster = read_merged_raster(spark, data_dir)
    return requests.identify(
        map_requests, read_parcel_features(spark, data_dir), raster, GRID
    )
