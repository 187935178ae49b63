"""Raster statistics, class summary tables and legend lookups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from landloom import runtime
from landloom.functions import aggregates, masks
from landloom.functions.literals import double
from landloom.model import Grid
from landloom.operators import patches

EARTH_RADIUS_METRES = 6371008.8
SAMPLE_STRIDE = 7
DEFAULT_GROUP = "other"
DEFAULT_COLOUR = 0x808080


def compute_value_statistics(raster: DataFrame, *keys: str) -> DataFrame:
    """Compute n_cells and the min, max, mean and population stddev of class codes per key."""
    # Centre the codes first, as a raw sum of squares causes catastrophic cancellation on large codes.
    window_spec = Window.partitionBy(*keys or [lit(0)])
    mean = try_divide(
        expr("sum(double(class_code) * n)").over(window_spec),
        F.sum("n").over(window_spec),
    )
    class_counts = patches.class_counts(raster, *keys).withColumnRenamed(
        "cell_count", "n"
    )
    with_mean = class_counts.withColumns(
        {"mean": mean, "code": expr("if(n > 0, class_code, NULL)")}
    )
    stddev = "sqrt(try_divide(sum(n * (code - mean) * (code - mean)), sum(n)))"
    return with_mean.groupBy(*keys).agg(
        expr("nvl(sum(n), 0L) AS n_cells"),
        expr("min(code) AS min_code"),
        expr("max(code) AS max_code"),
        expr("max(mean) AS mean_code"),
        expr(f"if(min(code) = max(code), 0D, {stddev}) AS stddev_code"),
    )


def subsample_cells(cells: DataFrame, stride: int = SAMPLE_STRIDE) -> DataFrame:
    """Sample cells deterministically by keeping every `stride`-th row and column."""
    return cells.filter(f"cx % {stride} = 0 AND cy % {stride} = 0")


def subsample_patches(raster: DataFrame, stride: int = SAMPLE_STRIDE) -> DataFrame:
    """Apply the same sampling as `subsample_cells` to a raster packed into patches."""
    return raster.withColumn("mask", masks.lattice_mask(stride).bitwiseAND(col("mask")))


def compute_class_shares(raster: DataFrame) -> DataFrame:
    """Compute each class's cell_count and its `share` of all cells."""
    counts = runtime.checkpoint(patches.class_counts(raster))
    total = counts.agg(F.sum("cell_count")).scalar()
    return counts.withColumn("share", col("cell_count") / total)


def attribute_table(raster: DataFrame, legend: DataFrame) -> DataFrame:
    """Return each class's cell_count and share, with class_name and colour from the legend."""
    legend_entries = legend.select("class_code", "class_name", "colour")
    return compute_class_shares(raster).join(legend_entries, "class_code", "left")


def compare_class_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return cells_before, cells_after and cells_gained (newly assigned cells) for each class."""
    unpivoted = patches.build_change_matrix(
        patches.compute_transitions(old, new)
    ).selectExpr(
        """stack(2, old_code, n_cells, 0L, 0L,
                    new_code, 0L, n_cells, if(old_code = new_code, 0L, n_cells))
           AS (class_code, cells_before, cells_after, cells_gained)"""
    )
    sums = aggregates.sum_columns("cells_before", "cells_after", "cells_gained")
    return unpivoted.filter("class_code IS NOT NULL").groupBy("class_code").agg(*sums)


def with_class_group(classes: DataFrame, legend: DataFrame) -> DataFrame:
    """Add `class_group` from the legend, defaulting to 'other' for codes without a group."""
    groups = runtime.with_join_hint(legend.select("class_code", "class_group"))
    return classes.join(groups, "class_code", "left").fillna(
        {"class_group": DEFAULT_GROUP}
    )


def with_colour(classes: DataFrame, legend: DataFrame) -> DataFrame:
    """Add `rgb`, the legend's '#rrggbb' as an integer, defaulting to grey if missing or invalid."""
    colours = legend.filter(col("colour").rlike(r"\A#[0-9a-fA-F]{6}\z")).selectExpr(
        "class_code", "int(conv(substr(colour, 2), 16, 10)) AS rgb"
    )
    coloured = classes.join(runtime.with_join_hint(colours), "class_code", "left")
    return coloured.fillna({"rgb": DEFAULT_COLOUR})


def compute_group_hectares(
    raster: DataFrame, legend: DataFrame, grid: Grid
) -> DataFrame:
    """Compute n_classes, cell_count and hectares per class group, assuming a spherical Earth."""
    hectares_at_equator = (
        EARTH_RADIUS_METRES * math.radians(grid.cell_size)
    ) ** 2 / 10_000
    latitude_weighted_cells = " + ".join(
        f"""bit_count(mask & {masks.mask_literal(rows=[row])})
            * cos(radians({double(grid.north)} - (py * 8 + {row}.5D) * {double(grid.cell_size)}))"""
        for row in range(8)
    )
    class_areas = raster.groupBy("class_code").agg(
        masks.cell_count().alias("cell_count"),
        expr(
            f"sum({latitude_weighted_cells}) * {double(hectares_at_equator)} AS hectares"
        ),
    )
    return (
        with_class_group(class_areas, legend)
        .groupBy("class_group")
        .agg(
            expr("count(*) AS n_classes"),
            *aggregates.sum_columns("cell_count", "hectares"),
        )
    )
