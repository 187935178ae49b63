"""Compute a raster's class counts for many rectangular windows at once.

The raster is pre-aggregated into *tiers* of square bins. Tier 0 holds the patches, and each tier's
bins are four times as wide as those below. A window is decomposed into the largest bins that fit
inside it plus masked patches along its border, so its cost scales with perimeter rather than area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from landloom import runtime
from landloom.functions import aggregates, masks
from landloom.functions.grids import column_at, explode_range, row_at
from landloom.functions.literals import double
from landloom.functions.masks import CELL_BOUNDS, PATCH
from landloom.model import Grid
from landloom.operators import patches
from landloom.operators.joins import salted_join


def summarize_windows(extents: DataFrame, raster: DataFrame, grid: Grid) -> DataFrame:
    """Add n_cells, n_classes, top_code and top_cells for the cells centred in each extent."""
    raster = runtime.checkpoint(patches.merge_by_class(raster))
    footprint = patches.footprints(raster).fillna(0).first()
    width_in_patches = (
        max(footprint.cx_max - footprint.cx_min, footprint.cy_max - footprint.cy_min)
        // 8
    )
    top_tier = width_in_patches.bit_length() // 2

    windows = _snap_windows(
        _with_cell_bounds(extents, grid), footprint, side=8 * 4**top_tier
    )
    distinct_windows = windows.select(*CELL_BOUNDS).distinct()
    # Both join sides come directly from a shuffle, so AQE can split partitions skewed by hot bins.
    counts = (
        _decompose_windows(
            runtime.repartition_for_compute(distinct_windows, *CELL_BOUNDS), top_tier
        )
        .join(_build_tiers(raster, top_tier).hint("merge"), ["tier", *PATCH])
        .withColumn("mask", masks.window_mask().bitwiseAND(col("mask")))
        .groupBy(*CELL_BOUNDS, "class_code")
        .agg(expr("sum(nvl(cell_count, bit_count(mask))) AS cell_count"))
        .filter("cell_count > 0")
    )
    summary = counts.groupBy(*CELL_BOUNDS).agg(
        expr("sum(cell_count) AS n_cells"),
        expr("count(*) AS n_classes"),
        aggregates.commonest("cell_count").alias("top_code"),
        expr("max(cell_count) AS top_cells"),
    )
    window_stats = salted_join(windows, summary, CELL_BOUNDS, "left").drop(*CELL_BOUNDS)
    return window_stats.fillna(0, ["n_cells", "n_classes", "top_cells"])


def _with_cell_bounds(extents: DataFrame, grid: Grid) -> DataFrame:
    """Add each extent's cell bounds, excluding border cells whose centre lies outside it."""
    border_cells = {
        "cx_min": column_at("xmin", grid),
        "cy_min": row_at("ymax", grid),
        "cx_max": column_at("xmax", grid),
        "cy_max": row_at("ymin", grid),
    }
    # An extent may be any finite size, so clamp it to prevent BIGINT overflow in later arithmetic.
    clamped = (
        f"least(greatest({cell}, -{2**50}), {2**50}) AS {name}"
        for name, cell in border_cells.items()
    )
    west = double(grid.west)
    north = double(grid.north)
    cell_size = double(grid.cell_size)
    return extents.selectExpr("*", *clamped).selectExpr(
        *extents.columns,
        f"cx_min + int({west} + (cx_min + 0.5D) * {cell_size} < xmin) AS cx_min",
        f"cy_min + int({north} - (cy_min + 0.5D) * {cell_size} > ymax) AS cy_min",
        f"cx_max - int({west} + (cx_max + 0.5D) * {cell_size} > xmax) AS cx_max",
        f"cy_max - int({north} - (cy_max + 0.5D) * {cell_size} < ymin) AS cy_max",
    )


def _snap_windows(windows: DataFrame, footprint: Row, side: int) -> DataFrame:
    """Snap window edges at or beyond the raster's `footprint` to a multiple of `side`.

    All windows that contain the whole raster then share the same bounds, which decompose into a
    few top-tier bins.
    """
    snapped = {}
    for name in ("cx_min", "cy_min"):
        snapped[name] = (
            f"if({name} <= {footprint[name]}, {footprint[name] // side * side}, {name})"
        )
    for name in ("cx_max", "cy_max"):
        snapped[name] = (
            f"if({name} >= {footprint[name]}, {(footprint[name] // side + 1) * side - 1}, {name})"
        )
    return windows.withColumns({name: expr(bound) for name, bound in snapped.items()})


def _build_tiers(raster: DataFrame, top_tier: int) -> DataFrame:
    """Aggregate a cell_count per bin (px, py) and class on each tier. Tier 0 keeps its masks."""
    binned = raster.withColumn("tier", explode_range(1, top_tier)).selectExpr(
        "tier", "px >> (2 * tier) AS px", "py >> (2 * tier) AS py", "class_code", "mask"
    )
    tier_counts = patches.class_counts(binned, "tier", *PATCH)
    return raster.withColumn("tier", lit(0)).unionByName(
        tier_counts, allowMissingColumns=True
    )


def _decompose_windows(windows: DataFrame, top_tier: int) -> DataFrame:
    """Return the bins inside each window per tier, excluding the *core* covered by the next tier.

    Tier 0 also includes partially covered patches.
    """
    bound_exprs = []
    for axis in "xy":
        start, end = f"c{axis}_min", f"(c{axis}_max + 1)"
        bound_exprs += [
            f"if(tier = 0, floor({start} / side), ceil({start} / side)) AS {axis}_first",
            f"if(tier = 0, ceil({end} / side), floor({end} / side)) AS {axis}_end",
            f"ceil({start} / side / 4) * 4 AS {axis}_core_first",
            f"floor({end} / side / 4) * 4 AS {axis}_core_end",
        ]
    intersects_core = f"tier < {top_tier} AND py >= y_core_first AND py < y_core_end"
    core_width = "greatest(x_core_end - x_core_first, 0)"
    return (
        windows.filter("cx_min <= cx_max AND cy_min <= cy_max")
        .withColumn("tier", explode_range(0, top_tier))
        .withColumn("side", expr("shiftleft(8L, 2 * tier)"))
        .selectExpr("*", *bound_exprs)
        .withColumn("py", explode_range("y_first", "y_end - 1"))
        .withColumn("skipped", expr(f"if({intersects_core}, {core_width}, 0)"))
        .withColumn("x", explode_range("x_first", "x_end - skipped - 1"))
        .selectExpr(
            *CELL_BOUNDS, "tier", "if(x < x_core_first, x, x + skipped) AS px", "py"
        )
    )
