"""Operations on spans of consecutive cells: run-length encoding and rectangle unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landloom import runtime
from landloom.functions import masks
from landloom.functions.grids import explode_range
from landloom.functions.masks import CELL_BOUNDS


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge adjacent or overlapping inclusive spans that share the same `keys`.

    Start positions must be unique within a group, so the grid size bounds each window partition.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}"
    prev_max_end = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr("*", f"{start_col} > {prev_max_end} + 1 AS after_gap")
        .selectExpr(
            "*",
            f"count_if(after_gap) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS stretch",
        )
        .groupBy(*keys, "stretch")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col))
        .drop("stretch")
    )


def run_length_encode(raster: DataFrame, *keys: str) -> DataFrame:
    """Encode each raster row as maximal runs of one class: cy, cx_first, cx_last, class_code."""
    # A run starts at a cell with no western neighbour and continues while the next bits are set.
    run_starts = (
        f"mask & ~(shiftleft(mask, 1) & {masks.mask_literal(columns=range(1, 8))})"
    )
    patch_runs = (
        raster.withColumn("bit", explode_range(0, 63))
        .filter(f"getbit({run_starts}, bit) = 1")
        .selectExpr("*", "(mask >> bit) & (255 >> (bit & 7)) AS rest_of_row")
        .selectExpr(
            *keys,
            "class_code",
            "py * 8 + (bit >> 3) AS cy",
            "px * 8 + (bit & 7) AS cx_first",
            "px * 8 + (bit & 7) + bit_count(rest_of_row & ~(rest_of_row + 1)) - 1 AS cx_last",
        )
    )
    merged = merge_spans(patch_runs, [*keys, "cy", "class_code"], "cx_first", "cx_last")
    return merged.select(*keys, "cy", "cx_first", "cx_last", "class_code")


def union_rectangles(rectangles: DataFrame, *keys: str) -> DataFrame:
    """Union rectangles (cx_min, cy_min, cx_max, cy_max) into disjoint rectangles with n_cells.

    The union is split into maximal spans per raster row, and identical spans in consecutive rows
    are merged into one rectangle. Rows are processed in *slabs*: ranges of a 64-row band within
    which no rectangle starts or ends. A tall rectangle thus needs one record per slab, not per row.
    """
    banded = (
        runtime.checkpoint(rectangles.select(*keys, *CELL_BOUNDS).distinct())
        .withColumn("band", explode_range("cy_min >> 6", "cy_max >> 6"))
        .withColumn("top", expr("int(greatest(cy_min - band * 64, 0))"))
        .withColumn("bottom", expr("int(least(cy_max - band * 64, 63))"))
    )
    # Bit i of the `ends` column is set if a slab ends at row i of the band.
    slab_ends = banded.groupBy(*keys, "band").agg(
        expr(
            "bit_or(shiftleft(1L, bottom) | shiftrightunsigned(shiftleft(1L, top), 1)) AS ends"
        )
    )
    # Each slab starts on the row after the previous slab ends.
    slab_start = "if(earlier = 0, 0, length(bin(earlier)))"
    spans = (
        banded.join(runtime.materialize_lookup(slab_ends), [*keys, "band"])
        .withColumn("row", explode_range("top", "bottom"))
        .filter("getbit(ends, row) = 1")
        .groupBy(*keys, "band", "row", "cx_min")
        .agg(
            expr("max(cx_max) AS cx_max"),
            expr("max(ends & ~shiftleft(-1L, row)) AS earlier"),
        )
        .selectExpr(
            "*", f"band * 64 + {slab_start} AS cy_min", "band * 64 + row AS cy_max"
        )
    )
    merged_x = merge_spans(spans, [*keys, "cy_min", "cy_max"], "cx_min", "cx_max")
    merged_xy = merge_spans(merged_x, [*keys, "cx_min", "cx_max"], "cy_min", "cy_max")
    n_cells = "(cx_max - cx_min + 1) * (cy_max - cy_min + 1) AS n_cells"
    return merged_xy.selectExpr(*keys, *CELL_BOUNDS, n_cells)
