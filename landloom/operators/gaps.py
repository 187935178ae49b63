"""Fill thin gaps and small holes in a raster using the classes of neighbouring cells."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from landloom import batches
from landloom.functions.grids import explode_range
from landloom.functions.masks import BLOCK, BLOCK_CELLS
from landloom.kernels import neighbourhoods, pixels


def fill_gaps(raster: DataFrame, passes: int = 5, quorum: int = 5) -> DataFrame:
    """Return the filled cells: cx, cy, class_code and fill_round (the pass that filled the cell).

    In each pass, a nodata cell with data in at least `quorum` of its eight neighbours takes their
    most frequent class code, or the lowest on a tie. Each pass extends the reach by one cell, so
    padding each block with a margin of `passes` cells lets all passes run after a single shuffle.
    """
    margin = math.ceil(passes / 8)
    exploded = raster.withColumn(
        "block_x", explode_range(f"(px - {margin}) >> 5", f"(px + {margin}) >> 5")
    )
    exploded = exploded.withColumn(
        "block_y", explode_range(f"(py - {margin}) >> 5", f"(py + {margin}) >> 5")
    )
    return batches.map_groups(
        exploded,
        partial(_fill_block, margin=8 * margin, passes=passes, quorum=quorum),
        BLOCK,
        ["px", "py", "mask", "class_code"],
        "cx bigint, cy bigint, class_code bigint, fill_round int",
    ).drop(*BLOCK)


def _fill_block(
    block_x: int, block_y: int, *block, margin: int, passes: int, quorum: int
) -> Iterator[tuple]:
    left = block_x * BLOCK_CELLS - margin
    top = block_y * BLOCK_CELLS - margin
    classes, canvas = pixels.rasterize_classes(
        (left, top), BLOCK_CELLS + 2 * margin, *block
    )
    for fill_round, rows, columns, class_indices in neighbourhoods.fill_gaps(
        canvas, passes, quorum
    ):
        cx, cy = columns + left, rows + top
        in_block = (cx // BLOCK_CELLS == block_x) & (cy // BLOCK_CELLS == block_y)
        yield cx[in_block], cy[in_block], classes[class_indices[in_block]], np.full(
            in_block.sum(), fill_round
        )
