"""Persist rasters as tables and merge edits and new batches into them incrementally.

The `raster` table records the block of each patch. An update rewrites only the affected blocks
and applies the resulting count deltas to the `attribute_table`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom import runtime
from landloom.functions import grids, masks
from landloom.functions.masks import BLOCK, BLOCK_LEVEL
from landloom.model import Grid
from landloom.operators import joins, layer, mosaic, patches, pyramids, rasterize
from landloom.plans import stored_layer
from landloom.sources import store
from landloom.sources.store import Transaction, TableWrite, Store


@dataclass(frozen=True)
class RewrittenBlocks:
    """The blocks rewritten by an update, with their patches before and after it."""

    blocks: DataFrame
    before: DataFrame
    after: DataFrame


def partition_by_sector(
    rows: DataFrame, replacing: DataFrame | None = None
) -> TableWrite:
    """Build a write that groups rows by sector (8x8 blocks), overwriting blocks in `replacing`."""
    return TableWrite(rows, replacing, together=("block_x >> 3", "block_y >> 3"))


def create_from_layer(
    source: DataFrame, folder: str, field: str = "dlbm", grid: Grid = Grid()
) -> Store:
    """Write a `layer` together with its `raster` and `attribute_table`."""
    with store.replace(source.sparkSession, folder) as txn:
        raster = patches.merge_by_class(
            rasterize.burn(layer.get_valid_features(source, field), grid)
        )
        runtime.together(
            txn.spark,
            lambda: stored_layer.write_layer(txn, source, field, grid),
            lambda: txn.write(
                raster=partition_by_sector(raster.withColumns(masks.patch_to_block()))
            ),
        )
        txn.write(attribute_table=patches.class_counts(txn.read("raster")))
    return txn


def refresh(changes: DataFrame, folder: str) -> DataFrame:
    """Merge edits into a stored layer and re-rasterize blocks in their old and new extents.

    Returns the changed patches, with old_code and new_code.
    """
    with store.update(changes.sparkSession, folder) as txn:
        merge_result = stored_layer.merge_edits(txn, changes)
        grid = Grid(**txn.notes["grid"])
        versions = stored_layer.filter_valid(
            merge_result.before.unionByName(merge_result.after)
        )
        dirty_blocks = runtime.checkpoint(
            _with_blocks(versions, grid).select(*BLOCK).distinct()
        )
        candidates = stored_layer.read_valid_near_cells(
            txn, dirty_blocks, grid.coarser(BLOCK_LEVEL)
        )
        new_patches = runtime.checkpoint(
            _rasterize_blocks(runtime.with_join_hint(dirty_blocks), candidates, grid)
        )
        old_patches = joins.lookup_rows_by_location(
            txn.read("raster"), dirty_blocks, *BLOCK
        )
        txn.write(
            raster=partition_by_sector(new_patches, dirty_blocks),
            attribute_table=_update_class_counts(txn, old_patches, new_patches),
        )
    return patches.find_changes(old_patches, new_patches)


def append_rasters(
    loads: DataFrame, cells: DataFrame, folder: str, grid: Grid = Grid()
) -> Store:
    """Append a batch of rasters to the mosaic in `folder`, creating it if needed.

    Loads with a mismatched SRID or a duplicate path go to the `refused` table. Loads already in the
    `catalog` are ignored, so appending is idempotent. The `raster`, `overviews`, `boundary` and
    `attribute_table` are updated in the same transaction as the catalog.
    """
    with store.update(loads.sparkSession, folder) as txn:
        validated = runtime.checkpoint(
            mosaic.validate_loads(loads, txn.read_or_empty("catalog", loads), grid.srid)
        )
        accepted = validated.filter("verdict = 'added'")
        rejected = validated.filter("verdict != 'added'")
        accepted_ids = runtime.with_join_hint(accepted.select("raster_id"))
        accepted_cells = cells.join(accepted_ids, "raster_id", "left_semi")
        new_patches = runtime.checkpoint(patches.pack(accepted_cells, "raster_id"))

        def update_catalog() -> None:
            entries = mosaic.catalog(accepted.drop("verdict"), new_patches, grid)
            txn.write(
                catalog=TableWrite(entries),
                refused=TableWrite(rejected, replacing=rejected.select("raster_id")),
            )
            txn.write(boundary=mosaic.boundary(txn.read("catalog")))

        def update_raster() -> None:
            rewritten = merge_stack(txn, new_patches)
            overviews = pyramids.downsample_to_patches(rewritten.after, *BLOCK)
            txn.write(
                overviews=partition_by_sector(overviews, rewritten.blocks),
                attribute_table=_update_class_counts(
                    txn, rewritten.before, rewritten.after
                ),
            )

        runtime.together(txn.spark, update_catalog, update_raster)
    return txn


def merge_stack(txn: Transaction, new_patches: DataFrame) -> RewrittenBlocks:
    """Merge materialized patches into the `raster` table. The highest raster_id wins on overlap."""
    new_patches = new_patches.withColumns(masks.patch_to_block())
    blocks = runtime.checkpoint(new_patches.select(*BLOCK).distinct())
    before = joins.lookup_rows_by_location(
        txn.read_or_empty("raster", new_patches), blocks, *BLOCK
    )
    after = runtime.checkpoint(
        patches.resolve_overlaps(before.unionByName(new_patches), "raster_id")
    )
    txn.write(raster=partition_by_sector(after, blocks))
    return RewrittenBlocks(blocks, before, after)


def _rasterize_blocks(blocks: DataFrame, features: DataFrame, grid: Grid) -> DataFrame:
    """Rasterize `blocks` using only the stored features whose bounding box intersects them."""
    intersecting = _with_blocks(features, grid).join(blocks, list(BLOCK), "left_semi")
    deduplicated = layer.deduplicate_features(
        intersecting.select("feature_id", "label", "geom")
    )
    raster = patches.merge_by_class(
        rasterize.burn(layer.filter_valid_geometries(deduplicated), grid)
    )
    return raster.withColumns(masks.patch_to_block()).join(
        blocks, list(BLOCK), "left_semi"
    )


def _with_blocks(bboxes: DataFrame, grid: Grid) -> DataFrame:
    block_grid = grid.coarser(BLOCK_LEVEL)
    with_block_x = bboxes.selectExpr(
        "*", f"explode({grids.bbox_columns(block_grid)}) AS block_x"
    )
    return with_block_x.selectExpr(
        "*", f"explode({grids.bbox_rows(block_grid)}) AS block_y"
    )


def _update_class_counts(
    raster_store: Store, removed: DataFrame, added: DataFrame
) -> DataFrame:
    increments = patches.class_counts(added)
    decrements = patches.class_counts(removed).selectExpr("class_code", "-cell_count")
    counts = (
        raster_store.read_or_empty("attribute_table", increments)
        .union(increments)
        .union(decrements)
    )
    return (
        counts.groupBy("class_code")
        .agg(F.sum("cell_count").alias("cell_count"))
        .filter("cell_count > 0")
    )
