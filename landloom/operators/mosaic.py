"""Mosaic operators for cataloging overlapping rasters and merging them into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from landloom import runtime
from landloom.functions import masks
from landloom.functions.masks import PATCH
from landloom.model import TOP_LEVEL, Grid
from landloom.operators import patches, spans
from landloom.operators.joins import salted_join


def flatten(cells: DataFrame) -> DataFrame:
    """Merge rows (raster_id, cx, cy, class_code) into the patches of one raster.

    Each cell takes its value from the highest raster_id with data there, and that raster_id is kept
    in the output. NoData never overwrites data, and 0 is a valid value.
    """
    return patches.resolve_overlaps(patches.pack(cells, "raster_id"), "raster_id")


def flatten_cells(cells: DataFrame) -> DataFrame:
    """Merge rasters into one row per cell, with class_code, raster_id and n_rasters.

    n_rasters counts the rasters with data in the cell. It is also aggregated at patch level, so
    patches are only exploded into cells after the last shuffle.
    """
    stack = runtime.checkpoint(patches.pack(cells, "raster_id"))
    count_exprs = ", ".join(f"count_if(getbit(mask, {bit}) = 1)" for bit in range(64))
    counts = stack.groupBy(*PATCH).agg(expr(f"array({count_exprs}) AS depths"))
    merged = patches.resolve_overlaps(stack, "raster_id").join(
        counts.hint("merge"), list(PATCH)
    )
    return patches.unpack(merged).selectExpr(
        "cx",
        "cy",
        "class_code",
        "raster_id",
        "depths[int((cy & 7) * 8 + (cx & 7))] AS n_rasters",
    )


def pack_including_empty_rasters(cells: DataFrame) -> DataFrame:
    """Pack each raster into patches, using zero masks for NoData so empty rasters are retained."""
    cell_masks = cells.withColumns(masks.cell_to_patch())
    return patches.merge_by_class(
        cell_masks.withColumn("mask", expr("nvl2(class_code, mask, 0L)")), "raster_id"
    )


def catalog(loads: DataFrame, stack: DataFrame, grid: Grid) -> DataFrame:
    """Return the load metadata, cell count and footprint of each raster in `loads` or `stack`."""
    entries = loads.join(patches.footprints(stack, "raster_id"), "raster_id", "full")
    return entries.withColumns(
        {"cell_size": lit(grid.cell_size), "n_cells": expr("nvl(n_cells, 0L)")}
    )


def boundary(footprints: DataFrame) -> DataFrame:
    """Return the union of the footprints as disjoint rectangles of cells."""
    return spans.union_rectangles(footprints.filter("cx_min IS NOT NULL"))


def compute_cell_size_ranges(
    images: DataFrame, top_level: int = TOP_LEVEL
) -> DataFrame:
    """Compute the pixel size range of each image, and of the whole mosaic under path '*'."""
    sizes = images.selectExpr(
        "path", "pixel_size AS low_size", f"pixel_size * {2**top_level} AS high_size"
    )
    overall = sizes.selectExpr("'*'", "min(low_size)", "max(high_size)", "count(*)")
    return sizes.selectExpr("*", "1L AS n_images").union(overall)


def exclude_duplicates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify incoming rasters as new or duplicate, using path as the deduplication key.

    The verdict is 'in_mosaic' if the path already exists, 'added' for the lowest incoming raster_id
    of a new path, and 'repeat' otherwise. kept_raster_id identifies the raster kept for that path.
    """
    combined = existing.selectExpr("path", "raster_id AS held").unionByName(
        incoming.selectExpr("path", "raster_id AS offered"), allowMissingColumns=True
    )
    min_ids = combined.groupBy("path").agg(
        expr("min(held) AS held"), expr("min(offered) AS offered")
    )
    return salted_join(incoming, min_ids, ["path"]).selectExpr(
        "raster_id",
        "path",
        """CASE WHEN held IS NOT NULL THEN 'in_mosaic'
                WHEN raster_id = offered THEN 'added' ELSE 'repeat' END AS verdict""",
        "coalesce(held, offered) AS kept_raster_id",
    )


def validate_loads(loads: DataFrame, existing: DataFrame, srid: int) -> DataFrame:
    """Return the loads that are not yet in the `existing` catalog, each with a `verdict`.

    The verdict is 'other_srid' for an SRID mismatch, 'added' for the earliest remaining load of a
    new path, and 'duplicate' otherwise.
    """
    new_loads = loads.join(existing.select("raster_id"), "raster_id", "left_anti")
    earliest = (
        new_loads.filter(f"nvl(srid, {srid}) = {srid}")
        .groupBy("path")
        .agg(expr("min(struct(loaded_at, raster_id)).raster_id AS admitted"))
        .join(existing.select("path"), "path", "left_anti")
    )
    verdict = f"""CASE WHEN srid != {srid} THEN 'other_srid'
                       WHEN raster_id = admitted THEN 'added' ELSE 'duplicate' END AS verdict"""
    return salted_join(new_loads, earliest, ["path"], "left").selectExpr(
        *loads.columns, verdict
    )
