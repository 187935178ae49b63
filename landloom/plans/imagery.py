"""Raster pipelines that build mosaics, merge images, render PNG tiles and stage image services."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, sha2, unhex

from landloom import runtime
from landloom.functions import masks
from landloom.functions.geometry import BOX
from landloom.functions.literals import double
from landloom.functions.masks import BLOCK, PATCH
from landloom.model import TOP_LEVEL, Extent, ExtentLike, Grid
from landloom.operators import layer, mosaic, patches, pyramids, rasterize, summaries
from landloom.operators.joins import salted_join
from landloom.plans import export, stages
from landloom.sources import files, folders, images, shapefiles, store
from landloom.sources.folders import Folder
from landloom.sources.store import Transaction, Store

# The tags under which an image service is listed.
SERVICE_TAGS = "lands,image service"


@dataclass(frozen=True)
class ImageBatch:
    """A folder of ingested images, split into accepted (`catalog`) and rejected (`refused`).

    `windows` holds the pixels of the accepted images. `unplaced` lists the accepted images that lie
    outside the world bounds and contribute no cell values.
    """

    catalog: DataFrame
    refused: DataFrame
    unplaced: DataFrame
    windows: DataFrame


def ingest_images(spark: SparkSession, image_folder: Folder, grid: Grid) -> ImageBatch:
    """Scan images and assign each a status: 'unreadable', 'other_srid', 'duplicate' or 'added'.

    Images are ranked by `priority` if the input is a file table with that column, otherwise by
    path. Byte-identical images are deduplicated, keeping the highest-ranked one.
    """
    image_files = images.find_images(spark, image_folder)
    priority_expr = (
        "priority" if "priority" in image_files.columns else "path AS priority"
    )
    image_files = image_files.selectExpr("path", priority_expr, "content")

    hashed = image_files.withColumn("digest", unhex(sha2("content", 256)))
    metadata, windows = images.scan(hashed, grid)
    max_priorities = metadata.groupBy("digest").agg(F.max("priority").alias("highest"))
    status = expr(
        f"""CASE WHEN problem IS NOT NULL THEN 'unreadable'
                             WHEN srid != {grid.srid} THEN 'other_srid'
                             WHEN priority < highest THEN 'duplicate' ELSE 'added' END"""
    )
    validated = salted_join(metadata, max_priorities, ["digest"]).withColumn(
        "status", status
    )
    validated = runtime.checkpoint(validated.drop("digest", "highest"))

    rejected = validated.filter("status != 'added'")
    rejected_paths = runtime.with_join_hint(rejected.select("path"))
    catalog = validated.filter("status = 'added'").drop("problem")
    out_of_bounds = catalog.filter(~expr(images.IS_ON_GLOBE))
    return ImageBatch(
        catalog=catalog,
        refused=rejected.selectExpr("path", "status", "nvl(problem, status) AS reason"),
        unplaced=out_of_bounds.selectExpr("path", "'off_the_globe' AS reason"),
        windows=windows.join(rejected_paths, "path", "left_anti"),
    )


def create_mosaic(
    spark: SparkSession,
    image_folder: Folder,
    output_folder: str,
    name: str,
    grid: Grid = Grid(),
    top_level: int = TOP_LEVEL,
) -> Store:
    """Create or replace the mosaic `name` from a folder of images, in the grid's SRID.

    Writes the tables `catalog` (accepted images with their statistics), `refused`, `unplaced`,
    `cell_sizes`, `boundary` and `pyramids` (per image, in native pixels). Also writes the merged
    `raster`, its `overviews` and its estimated `statistics`, all on the target grid.
    """
    batch = ingest_images(spark, image_folder, grid)
    with store.replace(spark, f"{output_folder}/{name}") as txn:
        txn.notes["grid"] = vars(grid)
        runtime.together(
            spark,
            partial(_write_per_image_tables, txn, batch, top_level),
            partial(_write_merged_tables, txn, batch, grid, top_level),
        )
    return txn


def merge_images(
    spark: SparkSession,
    image_folder: Folder,
    output_folder: str,
    name: str,
    grid: Grid = Grid(),
) -> Store:
    """Merge a folder's valid images onto the grid and publish the result.

    Where images overlap, the path that sorts last takes precedence. Writes `catalog`, `refused`
    and `unplaced` in addition to the outputs of `publish_image`.
    """
    batch = ingest_images(spark, image_folder, grid)
    resampled = images.resample_to_grid_patches(batch.windows, grid, "priority")
    raster = runtime.checkpoint(
        patches.merge_by_class(patches.resolve_overlaps(resampled, "priority"))
    )
    reports = {
        "catalog": batch.catalog,
        "refused": batch.refused,
        "unplaced": batch.unplaced,
    }
    return publish_image(raster, output_folder, name, grid, **reports)


def publish_image(
    raster: DataFrame, folder: str, name: str, grid: Grid, **tables: DataFrame
) -> Store:
    """Atomically publish a materialized raster and any additional `tables` under `name`.

    The folder `image` holds one GeoTIFF per block, `blocks` lists them, and `attribute_table`
    counts the cells of each class.
    """
    with store.replace(raster.sparkSession, f"{folder}/{name}") as txn:
        blocks = images.write_blocks(raster, txn.new_folder("image"), name, grid)
        txn.write(blocks=blocks, attribute_table=patches.class_counts(raster), **tables)
    return txn


def layer_to_image(
    source: DataFrame,
    draft_folder: str,
    publish_folder: str,
    name: str,
    extent: ExtentLike = None,
    field: str = "dlbm",
    grid: Grid = Grid(),
) -> Store:
    """Export a layer to shapefile shards, rasterize and mosaic them, and publish one image.

    Every ring is filled, as in the shards. Overlaps resolve to the highest feature_id within a
    source and the highest source_id across sources. A restart resumes after the last completed
    stage.
    """
    spark = source.sparkSession
    write_shards = partial(
        export.export_layer, source, extent=extent, field=field, srid=grid.srid
    )
    fingerprint = layer.fingerprint(source, field, Extent.of(extent), grid)
    with stages.resumable(spark, f"{draft_folder}/{name}", fingerprint) as run_stage:
        shard_folder = run_stage("shards", write_shards)
        raster_folder = run_stage(
            "rasters",
            partial(_rasterize_sources, spark, shard_folder, field.upper(), grid),
        )
        manifest = Store(spark, raster_folder).read("files").select("path", "priority")
        image_files = folders.read_file_contents(
            manifest, folders.resolve_folder(spark, raster_folder), {"content": "path"}
        )
        mosaic_folder = run_stage(
            "mosaic", partial(create_mosaic, spark, image_files, name=name, grid=grid)
        )
        raster = Store(spark, f"{mosaic_folder}/{name}").read("raster")
        return publish_image(raster, publish_folder, name, grid)


def stage_service(
    raster: DataFrame,
    draft_folder: str,
    name: str,
    grid: Grid = Grid(),
    top_level: int = TOP_LEVEL,
) -> Store:
    """Stage a raster as an image service draft, ready for upload, replacing any existing draft.

    The folder `service` holds the GeoTIFF blocks of every level and the definition `<name>.json`.
    The table `levels` has each level's pixel size, pixel count and extent.
    """
    levels = runtime.checkpoint(pyramids.build_pyramid(raster, top_level))
    with store.replace(raster.sparkSession, f"{draft_folder}/{name}") as txn:
        folder = txn.new_folder("service")
        blocks = images.write_blocks(levels, folder, name, grid)
        txn.write(blocks=blocks, levels=_summarize_levels(levels, grid))
        level_summaries = sorted(txn.read("levels").collect())
        definition = {
            "name": name,
            "tags": SERVICE_TAGS,
            "srid": grid.srid,
            "extent": (
                {bound: level_summaries[0][bound] for bound in BOX}
                if level_summaries
                else None
            ),
            "levels": [level.asDict() for level in level_summaries],
        }
        files.write_bytes(
            f"{folder}/{name}.json", json.dumps(definition, indent=2).encode()
        )
    return txn


def render_pictures(
    raster: DataFrame, legend: DataFrame, folder: str, top_level: int = TOP_LEVEL
) -> Store:
    """Render a raster and its overviews as PNG tiles in legend colours, replacing existing output.

    The folder `pictures` holds `<level>/<block_x>/<block_y>.png`, and the table `index` lists them.
    """
    coloured = summaries.with_colour(pyramids.build_pyramid(raster, top_level), legend)
    with store.replace(raster.sparkSession, folder) as txn:
        txn.write(index=images.write_png_tiles(coloured, txn.new_folder("pictures")))
    return txn


def _write_per_image_tables(
    edition: Transaction, intake: ImageBatch, top_level: int
) -> None:
    native_patches = runtime.checkpoint(
        images.to_native_patches(intake.windows, "path")
    )
    statistics = summaries.compute_value_statistics(native_patches, "path")
    edition.write(
        pyramids=pyramids.downsample_to_patches(
            native_patches, "path", top_level=top_level
        ),
        catalog=intake.catalog.join(statistics, "path", "left").fillna(0, "n_cells"),
        refused=intake.refused,
        unplaced=intake.unplaced,
        cell_sizes=mosaic.compute_cell_size_ranges(intake.catalog, top_level),
    )


def _write_merged_tables(
    edition: Transaction, intake: ImageBatch, grid: Grid, top_level: int
) -> None:
    resampled = runtime.checkpoint(
        images.resample_to_grid_patches(intake.windows, grid, "priority")
    )
    edition.write(
        raster=patches.merge_by_class(patches.resolve_overlaps(resampled, "priority"))
    )
    raster = edition.read("raster")
    edition.write(
        overviews=pyramids.downsample_to_patches(raster, top_level=top_level),
        statistics=summaries.compute_value_statistics(
            summaries.subsample_patches(raster)
        ),
        boundary=mosaic.boundary(patches.footprints(resampled, "priority")),
    )


def _rasterize_sources(
    spark: SparkSession, shard_folder: str, field: str, grid: Grid, image_folder: str
) -> None:
    """Rasterize each exported source to one `<source_id>_<block_x>_<block_y>.tif` per block.

    A source may be scattered across the full extent, so a single file would need pixel rows of
    that width. `stored_id` preserves the feature order across a source's shapefile volumes.
    """
    shards = export.read_exported_shards(spark, shard_folder)
    features = layer.get_valid_features(
        shapefiles.read_records(shards, field, ["source_id"]), "code"
    )
    rasterized = rasterize.burn(
        features, grid, per=["source_id"], rank="stored_id", solid=True
    )
    stem = concat_ws("_", "source_id", *BLOCK).alias("stem")
    rasters = rasterized.withColumns(masks.patch_to_block()).select(
        stem, *PATCH, "class_code", "mask"
    )
    with store.replace(spark, image_folder) as txn:
        folder = txn.new_folder(folders.FILE_SET)
        manifest = images.write_images(runtime.checkpoint(rasters), folder, grid)
        priority_expr = "bigint(substring_index(stem, '_', 1)) AS priority"
        txn.write(files=manifest.selectExpr("*", priority_expr))


def _summarize_levels(levels: DataFrame, grid: Grid) -> DataFrame:
    west = double(grid.west)
    north = double(grid.north)
    return (
        levels.groupBy(
            "level",
            expr(f"{double(grid.cell_size)} * shiftleft(1, level) AS pixel_size"),
        )
        .agg(
            masks.cell_count().alias("n_pixels"),
            expr("sum(class_code * bit_count(mask)) AS code_sum"),
            *masks.cell_bounds(),
        )
        .selectExpr(
            "level",
            "pixel_size",
            "n_pixels",
            "code_sum",
            "cx_max - cx_min + 1 AS n_cols",
            "cy_max - cy_min + 1 AS n_rows",
            f"{west} + cx_min * pixel_size AS xmin",
            f"{north} - (cy_max + 1) * pixel_size AS ymin",
            f"{west} + (cx_max + 1) * pixel_size AS xmax",
            f"{north} - cy_min * pixel_size AS ymax",
        )
    )
