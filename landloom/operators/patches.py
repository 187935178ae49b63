"""Rasters stored as tables of 8x8 cell patches; see `landloom.functions.masks`.

A *raster* has the columns px, py, class_code and mask. Masks within a patch are disjoint, so a
patch has at most 64 rows. A *stack* holds multiple rasters or features that may overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, desc, expr, spark_partition_id

from landloom.functions import masks
from landloom.functions.grids import explode_range
from landloom.functions.masks import PATCH


def pack(cells: DataFrame, *keys: str) -> DataFrame:
    """Aggregate cell rows (cx, cy, class_code) into patches per key, skipping NoData.

    Duplicate rows are merged, and most of the aggregation happens before the shuffle.
    """
    cell_masks = cells.filter("class_code IS NOT NULL").withColumns(
        masks.cell_to_patch()
    )
    return merge_by_class(cell_masks, *keys)


def merge_by_class(patches: DataFrame, *keys: str) -> DataFrame:
    """Merge masks into one row per patch, key and class code. Other columns are dropped."""
    return patches.groupBy(*keys, *PATCH, "class_code").agg(
        expr("bit_or(mask) AS mask")
    )


def unpack(patches: DataFrame) -> DataFrame:
    """Explode patches into one row per cell (cx, cy), keeping their attribute columns."""
    other_cols = [name for name in patches.columns if name not in (*PATCH, "mask")]
    set_bits = patches.withColumn("bit", explode_range(0, 63)).filter(
        "getbit(mask, bit) = 1"
    )
    return set_bits.selectExpr(
        "px * 8 + (bit & 7) AS cx", "py * 8 + (bit >> 3) AS cy", *other_cols
    )


def subtract_higher_ranked(
    stack: DataFrame, rank: str, group_by: Sequence[str]
) -> DataFrame:
    """Clear the cells in each mask that are covered by a higher-ranked row in the same group."""
    higher_ranked_window = (
        Window.partitionBy(*PATCH, *group_by)
        .orderBy(desc(rank))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_hidden_mask = stack.withColumn(
        "hidden", bit_or("mask").over(higher_ranked_window)
    )
    visible = with_hidden_mask.withColumn("mask", expr("mask & ~coalesce(hidden, 0L)"))
    return visible.filter("mask != 0").drop("hidden")


def resolve_overlaps(
    stack: DataFrame, rank: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Assign each cell to the row with the highest `rank`, dropping rows left with no cells.

    Overlaps are first resolved within each input partition. The final stage therefore receives at
    most 64 rows per patch from each partition, regardless of how many rasters overlap.
    """
    salted = stack.withColumn("lane", spark_partition_id())
    return subtract_higher_ranked(
        subtract_higher_ranked(salted, rank, [*group_by, "lane"]).drop("lane"),
        rank,
        group_by,
    )


def class_counts(raster: DataFrame, *keys: str) -> DataFrame:
    """Count the cells per key and class as `cell_count`."""
    return raster.groupBy(*keys, "class_code").agg(
        masks.cell_count().alias("cell_count")
    )


def footprints(stack: DataFrame, *keys: str) -> DataFrame:
    """Compute n_cells and the inclusive cell bounds for each key."""
    return stack.groupBy(*keys).agg(
        masks.cell_count().alias("n_cells"), *masks.cell_bounds()
    )


def compute_transitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Overlay two rasters, returning a cell mask for each (px, py, old_code, new_code).

    A code is null where its raster has no data. Cells that are NoData in both are excluded.
    """

    def collect_classes(raster: DataFrame, side: str) -> DataFrame:
        return raster.groupBy(*PATCH).agg(
            expr(f"collect_list(struct(class_code AS code, mask)) AS {side}_classes"),
            expr(f"bit_or(mask) AS {side}_data"),
        )

    def explode_classes_with_nodata(side: str) -> str:
        nodata = f"struct(bigint(NULL) AS code, ~coalesce({side}_data, 0L) AS mask)"
        return f"explode(concat(coalesce({side}_classes, array()), array({nodata}))) AS {side}"

    return (
        collect_classes(merge_by_class(old), "old")
        .join(collect_classes(merge_by_class(new), "new"), list(PATCH), "full")
        .selectExpr("*", explode_classes_with_nodata("old"))
        .selectExpr("*", explode_classes_with_nodata("new"))
        .selectExpr(
            *PATCH,
            "old.code AS old_code",
            "new.code AS new_code",
            "old.mask & new.mask AS mask",
        )
        .filter("mask != 0 AND coalesce(old_code, new_code) IS NOT NULL")
    )


def find_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the transitions whose old and new codes differ."""
    return compute_transitions(old, new).filter("NOT old_code <=> new_code")


def build_change_matrix(transitions: DataFrame) -> DataFrame:
    """Count the cells for each (old_code, new_code) transition."""
    return transitions.groupBy("old_code", "new_code").agg(
        masks.cell_count().alias("n_cells")
    )
