"""Queries on the mosaic of decoded rasters."""

from pyspark.sql import DataFrame, SparkSession

from landloom.operators import learning, mosaic, overlay, patches, pyramids, summaries
from landloom.plans import derived, stored_raster
from landloom.queries.inputs import GRID, IS_EARLIER_LOAD, read_merged_raster
from landloom.runtime import get_unique_work_dir
from landloom.sources import store
from landloom.sources.tables import read_table


def exclude_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raster in the incoming batch as an addition to the mosaic or a duplicate."""
    loads = read_table(spark, data_dir, "raster_loads")
    return mosaic.exclude_duplicates(
        loads.filter(f"NOT {IS_EARLIER_LOAD}"), loads.filter(IS_EARLIER_LOAD)
    )


def mosaic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog every raster with its file path, footprint and cell count."""
    raster_stack = mosaic.pack_including_empty_rasters(
        read_table(spark, data_dir, "raster_cells")
    )
    catalog = mosaic.catalog(
        read_table(spark, data_dir, "raster_loads"), raster_stack, GRID
    ).select(
        "raster_id",
        "path",
        "srid",
        "cell_size",
        "n_cells",
        "cx_min",
        "cy_min",
        "cx_max",
        "cy_max",
    )
    return store.save(
        f"{get_unique_work_dir(spark, 'mosaic')}/land", catalog=catalog
    ).read("catalog")


def mosaic_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the raster footprints as disjoint rectangles."""
    raster_stack = patches.pack(
        read_table(spark, data_dir, "raster_cells"), "raster_id"
    )
    return mosaic.boundary(patches.footprints(raster_stack, "raster_id"))


def mosaic_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping rasters into a single raster with one row per cell."""
    return mosaic.flatten_cells(read_table(spark, data_dir, "raster_cells"))


def mosaic_seam_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared and conflicting cells for each pair of overlapping rasters."""
    return overlay.find_seam_conflicts(read_table(spark, data_dir, "raster_cells"))


def append_rasters_to_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mosaic of the earlier loads, append the incoming batch and compare class counts."""
    loads, cells = (
        read_table(spark, data_dir, name) for name in ("raster_loads", "raster_cells")
    )
    folder = get_unique_work_dir(spark, "mosaic")
    old_snapshot = stored_raster.append_rasters(
        loads.filter(IS_EARLIER_LOAD), cells, folder
    )
    new_snapshot = stored_raster.append_rasters(
        loads.filter(f"NOT {IS_EARLIER_LOAD}"), cells, folder
    )
    return summaries.compare_class_counts(
        old_snapshot.read("raster"), new_snapshot.read("raster")
    )


def build_pyramids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three downsampled pyramid levels for each raster."""
    raster_stack = patches.pack(
        read_table(spark, data_dir, "raster_cells"), "raster_id"
    )
    return pyramids.downsample_to_cells(raster_stack, "raster_id")


def build_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three downsampled overview levels for the whole mosaic."""
    return pyramids.downsample_to_cells(read_merged_raster(spark, data_dir))


def raster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell value statistics for each raster."""
    raster_stack = mosaic.pack_including_empty_rasters(
        read_table(spark, data_dir, "raster_cells")
    )
    return summaries.compute_value_statistics(raster_stack, "raster_id")


def estimate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mosaic's cell value statistics by sampling every seventh row and column."""
    sample = summaries.subsample_cells(read_table(spark, data_dir, "raster_cells"))
    return summaries.compute_value_statistics(mosaic.flatten(sample))


def attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged raster's attribute table with each class's share and legend entry."""
    table = summaries.attribute_table(
        read_merged_raster(spark, data_dir), read_table(spark, data_dir, "land_classes")
    )
    return store.save(get_unique_work_dir(spark, "mosaic"), attribute_table=table).read(
        "attribute_table"
    )


def district_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mosaic's attribute table for each district."""
    return overlay.build_district_attribute_table(
        read_table(spark, data_dir, "districts"),
        read_merged_raster(spark, data_dir),
        GRID,
    )


def class_group_hectares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground area in hectares of each class group in the legend."""
    return summaries.compute_group_hectares(
        read_merged_raster(spark, data_dir),
        read_table(spark, data_dir, "land_classes"),
        GRID,
    )


def polygonize_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygonize the merged raster and return a summary of each connected region."""
    folder = get_unique_work_dir(spark, "regions")
    return derived.polygonize(read_merged_raster(spark, data_dir), folder).read(
        "regions"
    )


def sieve_small_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove small regions from the merged raster with a sieve filter and return changed cells."""
    folder = get_unique_work_dir(spark, "sieved")
    return derived.sieve_raster(read_merged_raster(spark, data_dir), folder).read(
        "changed"
    )


def fill_mosaic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill narrow NoData gaps and small holes in the merged raster and return the filled cells."""
    folder = get_unique_work_dir(spark, "filled")
    return derived.fill_raster(read_merged_raster(spark, data_dir), folder).read(
        "filled"
    )


def cluster_landscape_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid squares by class composition into six landscape types for an overview map."""
    return learning.cluster_landscapes(
        read_merged_raster(spark, data_dir), read_table(spark, data_dir, "land_classes")
    )
