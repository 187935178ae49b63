"""Cheap approximate layer statistics for choosing parameters before a full run."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx

from landloom import runtime
from landloom.functions import grids, masks
from landloom.model import Grid, TileScheme
from landloom.operators import layer, rasterize, spans, summaries, tile_index

# Target sample size in cells. Even at half this size, a share's standard error is at most 0.0023.
SAMPLE_CELLS = 100_000

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_class_cover(
    features: DataFrame, grid: Grid, sample_cells: int = SAMPLE_CELLS
) -> DataFrame:
    """Estimate each class's share and cell_count in the layer's raster from a sample of cells.

    The grid is divided into square strata, sized so that `sample_cells` of them cover the area of
    the distinct features, and one cell per stratum is selected by hash. The estimate is therefore
    deterministic and takes one pass, whose shuffle does not grow with the layer. If overlap makes
    up more than half of that area, the sample is too small and is redrawn for the observed area.
    """
    areas = layer.compute_feature_metrics(features.select("feature_id", "rings"), grid)
    (covered_area,) = areas.selectExpr("bigint(nvl(sum(area), 0))").first()
    while True:
        side = max(math.isqrt(covered_area // sample_cells), 1)
        counts = summaries.compute_class_shares(
            _sample_grid_cells(features, grid, side)
        )
        (n_sampled,) = counts.selectExpr("nvl(sum(cell_count), 0)").first()
        if side == 1 or 2 * n_sampled >= sample_cells:
            return counts.selectExpr(
                "class_code", "share", f"cell_count * {side**2} AS cell_count"
            )
        covered_area = (n_sampled + 1) * side**2


def _sample_grid_cells(features: DataFrame, grid: Grid, side: int) -> DataFrame:
    """Sample one cell per square stratum and return a patch row for each sampled cell with data."""

    def sampled_cell_sql(stratum: str, seed: int) -> str:
        return f"({stratum} * {side} + pmod(xxhash64(sx, sy, {seed}), {side}))"

    def strata_sql(first_cell: str, last_cell: str) -> str:
        return (
            f"sequence(floor(({first_cell}) / {side}), floor(({last_cell}) / {side}))"
        )

    cx = sampled_cell_sql("sx", 0)
    cy = sampled_cell_sql("sy", 1)
    left = grids.column_at("xmin", grid)
    right = grids.column_at("xmax", grid)
    top = grids.row_at("ymax", grid)
    bottom = grids.row_at("ymin", grid)
    contains_sample = f"""exists({strata_sql(left, right)}, sx -> exists({strata_sql(top, bottom)}, sy ->
        {cx} >= {left} AND {cx} <= {right} AND {cy} >= {top} AND {cy} <= {bottom}))"""
    candidates = layer.with_bbox(features).filter(contains_sample)
    return (
        rasterize.compute_patch_runs(
            candidates, grid, ["feature_id", "label"], solid=False
        )
        .selectExpr("*", f"explode({strata_sql('py * 8', 'py * 8 + 7')}) AS sy")
        .selectExpr(
            "*", f"explode({strata_sql('px_first * 8', 'px_last * 8 + 7')}) AS sx"
        )
        .selectExpr("*", f"{cx} AS cx", f"{cy} AS cy")
        .filter("cy >> 3 = py AND cx >> 3 BETWEEN px_first AND px_last")
        .filter("getbit(mask, int((cy & 7) * 8 + (cx & 7))) = 1")
        .groupBy("cx", "cy")
        .agg(expr("max_by(label, feature_id) AS class_code"))
        .withColumns(masks.cell_to_patch())
    )


def estimate_tiles_per_level(features: DataFrame, scheme: TileScheme) -> DataFrame:
    """Count feature-tile pairs (n_pairs) and estimate distinct tiles (approx_tiles) per level z.

    Tiles are added to a HyperLogLog sketch without being shuffled. Levels with too many pairs to
    enumerate use the area of the union of the tile ranges instead.
    """
    ranges = runtime.checkpoint(
        tile_index.compute_feature_bboxes(
            features.select("feature_id", "rings"), scheme
        )
    )
    levels = runtime.checkpoint(tile_index.count_pairs_per_level(ranges, scheme))
    oversized_levels = [
        level.z for level in levels.filter("NOT is_affordable").collect()
    ]
    cutoff_level = min(oversized_levels, default=scheme.last_level + 1)

    sketch = f"hll_sketch_agg(shiftleft(tx, 24) | ty, {SKETCH_BITS})"
    tile_counts = (
        tile_index.explode_tiles(ranges, scheme, scheme.first_level, scheme.last_level)
        .filter(f"z < {cutoff_level}")
        .groupBy("z")
        .agg(expr(f"hll_sketch_estimate({sketch}) AS approx_tiles"))
    )
    if oversized_levels:
        rectangles = tile_index.explode_levels(
            ranges, scheme, cutoff_level, scheme.last_level
        ).selectExpr(
            "z",
            "tx_min AS cx_min",
            "ty_min AS cy_min",
            "tx_max AS cx_max",
            "ty_max AS cy_max",
        )
        tile_counts = tile_counts.union(
            spans.union_rectangles(rectangles, "z").groupBy("z").sum("n_cells")
        )
    return levels.join(tile_counts, "z").selectExpr(
        "z", "n_pairs", "least(approx_tiles, n_pairs) AS approx_tiles"
    )


def estimate_size_quantiles(
    features: DataFrame, grid: Grid, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return n_features and approximate area and n_vertices for each label and percentile `p`.

    Each percentile is an observed value for the label, with a relative rank error of at most 0.001.
    """
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        layer.compute_feature_metrics(features, grid)
        .groupBy("label")
        .agg(
            count("*").alias("n_features"),
            lit(list(percents)).alias("p"),
            percentile_approx("area", fractions, accuracy=1000).alias("area"),
            percentile_approx("n_vertices", fractions, accuracy=1000).alias(
                "n_vertices"
            ),
        )
    )
    exploded = quantiles.selectExpr(
        "label", "n_features", "inline(arrays_zip(p, area, n_vertices))"
    )
    return exploded.select("label", "p", "n_features", "area", "n_vertices")
