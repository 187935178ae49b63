"""Shared query inputs and parameters."""

from pyspark.sql import DataFrame, SparkSession

from landloom.model import Extent, Grid, TileScheme
from landloom.operators import layer, mosaic
from landloom.sources.tables import read_table

GRID = Grid()
SCHEME = TileScheme()

# Area of interest for the extent queries.
STUDY_AREA = Extent(106.25, 33.625, 106.3125, 33.734375)

# Loads before this cutoff are already in the mosaic; the rest form the incoming batch.
IS_EARLIER_LOAD = "loaded_at < TIMESTAMP_NTZ '2024-03-15 00:00:00'"


def read_parcel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feature_id, source_id, label and rings from valid `parcels` rows, keeping duplicates."""
    features = layer.get_valid_features(read_table(spark, data_dir, "parcels"))
    return features.select("feature_id", "source_id", "label", "rings")


def read_merged_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raster_cells` and flatten the mosaic into a single raster of patches."""
    return mosaic.flatten(read_table(spark, data_dir, "raster_cells"))
