"""Streaming jobs that rasterize shapefiles and mosaic raster cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landloom import runtime
from landloom.functions.masks import BLOCK
from landloom.model import Grid
from landloom.operators import patches
from landloom.plans import shards, stored_raster
from landloom.sources import images, shapefiles
from landloom.sources.store import Transaction, TableWrite
from landloom.streaming import sink


def rasterize_shards(
    arrivals: DataFrame,
    folder: str,
    field: str = "DLBM",
    grid: Grid = Grid(),
    interval: str | None = None,
) -> StreamingQuery:
    """Write `images/<stem>.tif` once a shard's .shp and .dbf files have arrived, in either order.

    `arrivals` has one row per file: path, modified_at and content. Unpaired files are buffered in
    the `waiting` table, with no timeout, and removed when the shard is complete. `class_counts`
    holds each image's cell count per class, and `unreadable` lists the rejected shards.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        paired = runtime.checkpoint(_pair_with_pending_files(batch_df, txn))
        complete_shards = paired.dropna().selectExpr("*", "stem || '.shp' AS path")
        validated = shards.scan_and_validate(
            complete_shards, field, keep=["path", "ready_at"]
        )
        rasters = shards.burn_shards(validated, grid)

        shard_status = validated.filter("record_no IS NULL").select(
            "path", "status", "ready_at"
        )
        counts = patches.class_counts(rasters, "stem").selectExpr(
            "stem || '.shp' AS path", "class_code", "cell_count"
        )
        runtime.together(
            txn.spark,
            lambda: images.write_images(rasters, f"{folder}/images", grid),
            lambda: txn.write(
                class_counts=TableWrite(
                    counts.join(shard_status.drop("status"), "path")
                ),
                unreadable=TableWrite(shard_status.filter("status != 'ok'")),
                waiting=TableWrite(
                    paired.filter("shp IS NULL OR dbf IS NULL"), paired.select("stem")
                ),
            ),
        )

    shard_files = shapefiles.select_shard_files(arrivals).filter(
        "extension IN ('shp', 'dbf')"
    )
    return sink.start_store_sink(shard_files, folder, process_batch, interval)


def track_mosaic(
    cells: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the merged `raster` and its per-block `class_counts` as cells arrive.

    The raster stores each cell's source raster_id, so the result is independent of arrival order.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        stack = runtime.checkpoint(patches.pack(batch_df, "raster_id"))
        merge_result = stored_raster.merge_stack(txn, stack)
        counts = patches.class_counts(merge_result.after, *BLOCK)
        txn.write(
            class_counts=stored_raster.partition_by_sector(counts, merge_result.blocks)
        )

    return sink.start_store_sink(cells, folder, process_batch, interval)


def _pair_with_pending_files(shard_files: DataFrame, txn: Transaction) -> DataFrame:
    """Pair new and pending files, returning ready_at, shp and dbf for each stem in the batch."""
    files = shard_files.selectExpr(
        "stem",
        "modified_at AS ready_at",
        "if(extension = 'shp', content, NULL) AS shp",
        "if(extension = 'dbf', content, NULL) AS dbf",
    )
    if "waiting" in txn:
        stems = runtime.materialize_lookup(files.select("stem"))
        files = files.union(txn.read("waiting").join(stems, "stem", "left_semi"))
    return files.groupBy("stem").agg(
        *(F.max(c).alias(c) for c in ("ready_at", "shp", "dbf"))
    )
