"""Queries that read the image directory or export the mosaic as images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landloom.operators import mosaic
from landloom.plans import imagery
from landloom.queries.inputs import GRID, read_merged_raster
from landloom.runtime import checkpoint, get_unique_work_dir
from landloom.sources import images, store
from landloom.sources.tables import read_table


def read_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the georeferenced pixels of readable images and write a report of unreadable ones."""
    files = read_table(spark, data_dir, "raster_files")
    metadata, windows = images.scan(
        images.find_images(spark, files).select("path", "content")
    )
    unreadable = metadata.filter("problem IS NOT NULL").select("path", "problem")
    store.save(get_unique_work_dir(spark, "report"), unreadable=unreadable)
    return images.to_georeferenced_pixels(windows, "path", "srid").selectExpr(
        "* EXCEPT (srid)", "srid"
    )


def cell_size_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell size range served by each valid image and by the whole mosaic."""
    files = read_table(spark, data_dir, "raster_files")
    metadata = images.read_metadata(images.find_images(spark, files))
    valid_images = metadata.filter(
        f"problem IS NULL AND nvl(srid, {GRID.srid}) = {GRID.srid}"
    )
    return mosaic.compute_cell_size_ranges(
        checkpoint(valid_images.select("path", "pixel_size"))
    )


def create_mosaic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the images into a mosaic and return each image's status and statistics."""
    files = read_table(spark, data_dir, "raster_files")
    mosaic_store = imagery.create_mosaic(
        spark, files, get_unique_work_dir(spark, "mosaic"), "land"
    )
    all_images = mosaic_store.read("catalog").unionByName(
        mosaic_store.read("refused"), allowMissingColumns=True
    )
    return all_images.selectExpr(
        "path",
        "status",
        "pixel_size",
        "n_cols",
        "n_rows",
        "n_cells AS n_pixels",
        "min_code",
        "max_code",
        "mean_code",
        "stddev_code",
    )


def merge_raster_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping images into one raster and return its attribute table."""
    files = read_table(spark, data_dir, "raster_files")
    merged_store = imagery.merge_images(
        spark, files, get_unique_work_dir(spark, "merged-image"), "land"
    )
    return merged_store.read("attribute_table")


def write_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged raster as one GeoTIFF per block and return a summary of each file."""
    manifest = images.write_blocks(
        read_merged_raster(spark, data_dir),
        get_unique_work_dir(spark, "blocks"),
        "land",
        GRID,
    )
    return manifest.drop("level")


def stage_image_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the merged raster and its overviews as an image service and return level metadata."""
    staging_store = imagery.stage_service(
        read_merged_raster(spark, data_dir), get_unique_work_dir(spark, "draft"), "land"
    )
    return staging_store.read("levels").withColumn("tags", lit(imagery.SERVICE_TAGS))


def render_image_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the mosaic and its overviews with the legend colours and summarize each tile."""
    legend = read_table(spark, data_dir, "land_classes")
    tile_store = imagery.render_pictures(
        read_merged_raster(spark, data_dir),
        legend,
        get_unique_work_dir(spark, "pictures"),
    )
    return tile_store.read("index")
