"""Pyramid (overview) levels for categorical rasters."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom import runtime
from landloom.functions import aggregates, masks
from landloom.functions.grids import explode_range
from landloom.functions.masks import PATCH, PATCH_LEVEL
from landloom.model import TOP_LEVEL
from landloom.operators import patches


def downsample_to_cells(
    raster: DataFrame, *keys: str, top_level: int = TOP_LEVEL
) -> DataFrame:
    """Downsample each key's raster to levels 1 through `top_level` using majority resampling.

    Returns level, cx, cy, class_code and n_cells per key. A level-k cell takes the most frequent
    code among its 2^k by 2^k source cells, breaking ties by lowest code. Codes are categorical, so
    they are never averaged. Every level is computed from the source cells, not the previous level.
    """
    if top_level < 1:
        raise ValueError(f"top_level must be at least 1, got {top_level}")
    merged = patches.merge_by_class(raster.repartition(*keys, *PATCH), *keys)
    cells = _downsample_within_patches(merged, keys, min(top_level, PATCH_LEVEL))
    if top_level > PATCH_LEVEL:
        cells = cells.unionByName(_downsample_across_patches(merged, keys, top_level))
    return cells


def downsample_to_patches(
    raster: DataFrame, *keys: str, top_level: int = TOP_LEVEL
) -> DataFrame:
    """Pack the output of `downsample_to_cells` into patches with a `level` column."""
    return patches.pack(
        downsample_to_cells(raster, *keys, top_level=top_level), *keys, "level"
    )


def build_pyramid(raster: DataFrame, top_level: int = TOP_LEVEL) -> DataFrame:
    """Union the source raster (level 0) with its downsampled levels."""
    raster = runtime.checkpoint(patches.merge_by_class(raster))
    base_level = raster.selectExpr("0 AS level", *PATCH, "class_code", "mask")
    return base_level.unionByName(downsample_to_patches(raster, top_level=top_level))


def _downsample_within_patches(
    raster: DataFrame, keys: tuple[str, ...], top_level: int
) -> DataFrame:
    """Compute levels whose cells fit in a patch, counting each code's cells with a square mask."""
    squares = []
    for level in range(1, top_level + 1):
        size = 2**level
        for x, y in itertools.product(range(0, 8, size), repeat=2):
            square_mask = masks.mask_literal(range(x, x + size), range(y, y + size))
            squares.append((level, x // size, y // size, square_mask))
    patch_window = f"PARTITION BY {', '.join((*keys, *PATCH))}"
    # A patch has at most 64 codes, so a code's rank fits in the score's low bits as a tiebreaker.
    scores = [
        f"bit_count(mask & {square_mask}) * 128 - place" for *_, square_mask in squares
    ]
    # Bit n of `wins` is set if the row's code occurs in square n and has the highest score there.
    majority_bits = " | ".join(
        f"if({score} = greatest(max({score}) OVER ({patch_window}), 0), {1 << index}, 0)"
        for index, score in enumerate(scores)
    )
    square_literals = ", ".join(
        f"({index}, {level}, {dx}, {dy}, {square_mask})"
        for index, (level, dx, dy, square_mask) in enumerate(squares)
    )
    return (
        raster.selectExpr(
            "*", f"row_number() OVER ({patch_window} ORDER BY class_code) AS place"
        )
        .selectExpr(
            "*",
            f"{majority_bits} AS wins",
            f"bit_or(mask) OVER ({patch_window}) AS data",
        )
        .selectExpr(
            "*", f"inline(array({square_literals})) AS (number, level, dx, dy, square)"
        )
        .filter("getbit(wins, number) = 1")
        .selectExpr(
            *keys,
            "level",
            f"shiftleft(px, {PATCH_LEVEL} - level) + dx AS cx",
            f"shiftleft(py, {PATCH_LEVEL} - level) + dy AS cy",
            "class_code",
            "bigint(bit_count(data & square)) AS n_cells",
        )
    )


def _downsample_across_patches(
    raster: DataFrame, keys: tuple[str, ...], top_level: int
) -> DataFrame:
    exploded = raster.withColumn(
        "level", explode_range(PATCH_LEVEL + 1, top_level)
    ).selectExpr(
        "*",
        f"px >> (level - {PATCH_LEVEL}) AS cx",
        f"py >> (level - {PATCH_LEVEL}) AS cy",
    )
    cell_keys = (*keys, "level", "cx", "cy")
    return (
        patches.class_counts(exploded, *cell_keys)
        .groupBy(*cell_keys)
        .agg(
            aggregates.commonest("cell_count").alias("class_code"),
            F.sum("cell_count").alias("n_cells"),
        )
    )
