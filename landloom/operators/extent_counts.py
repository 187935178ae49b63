"""Count the bounding boxes that intersect each query extent, without a spatial join.

An extent may cover the world, and thousands may query the same dense area, so a spatial join could
be quadratic. On one axis, however, the boxes that intersect an extent are those that start at or
before its end, minus those that end before its start. By inclusion-exclusion over both axes, the
count is a signed sum of four dominance sums, each the total weight of the box corners south-west
of a query point.

Each axis is range-partitioned into slabs with equal row counts. Each term then has three parts:

    +-----+-----+-----+      W  whole slabs before the query point, from non-empty cell totals
    |  R  |  R  | C * |      C  the query point's column of slabs, compared exactly in one task
    +-----+-----+-----+      R  its row west of that column, also compared exactly in one task
    |  W  |  W  | C   |
    +-----+-----+-----+

A very frequent coordinate becomes a split point, and every split point gets its own odd-numbered
slab. Such a slab is either fully included or fully excluded, so only the even-numbered slabs, which
are bounded in size, need a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, get, lit, split, struct, when

from landloom import batches, runtime
from landloom.functions import aggregates
from landloom.functions.geometry import BOX
from landloom.functions.grids import explode_range
from landloom.kernels.dominance import dominated_sums
from landloom.operators import joins

SLAB_ROWS = 2_000_000
# Limits the split points embedded in the query plan. Beyond 130 billion rows, slabs grow instead.
MAX_SLABS = 1 << 16
# Fan-out between tiers: 2^4 column ranges in one tier form a single range in the next.
TIER_BITS = 4

_WEIGHT_COLUMNS = ("n_features", "n_vertices")
# Identify a row's inclusion-exclusion term. A strict axis compares with < and is subtracted.
_TERM_COLUMNS = ("x_strict", "y_strict")


def count_intersecting(
    extents: DataFrame, boxes: DataFrame, slab_rows: int = SLAB_ROWS
) -> DataFrame:
    """Return n_features and total n_vertices of the boxes intersecting each distinct extent."""
    # A box's start is compared with an extent's end (1), and its end with the extent's start (2).
    points = boxes.selectExpr(
        "xmin AS x1",
        "ymin AS y1",
        "xmax AS x2",
        "ymax AS y2",
        "1L AS n_features",
        "n_vertices",
    )
    queries = (
        extents.select(struct(*BOX).alias("extent"))
        .distinct()
        .selectExpr(
            "extent.xmax AS x1",
            "extent.ymax AS y1",
            "extent.xmin AS x2",
            "extent.ymin AS y2",
            "extent",
        )
    )
    combined = points.unionByName(queries, allowMissingColumns=True).fillna(
        0, list(_WEIGHT_COLUMNS)
    )
    combined = runtime.checkpoint(combined)

    n_slabs = min(max(math.ceil(combined.count() / slab_rows), 4), MAX_SLABS)
    corners = _explode_corners(combined, n_slabs)
    partial_sums = _sum_preceding_slabs(corners, 2 * n_slabs).unionByName(
        _sum_partial_slabs(corners)
    )
    signed = (
        f"if(x_strict = y_strict, {name}, -{name}) AS {name}"
        for name in _WEIGHT_COLUMNS
    )
    return (
        partial_sums.selectExpr("extent.*", *signed)
        .groupBy(*BOX)
        .agg(*aggregates.sum_columns(*_WEIGHT_COLUMNS))
    )


def _explode_corners(rectangles: DataFrame, n_slabs: int) -> DataFrame:
    """Explode each rectangle into four rows, one per term, with the corner (x, y) and its slabs."""
    coord_cols = ["x1", "y1", "x2", "y2"]
    probabilities = [i / n_slabs for i in range(1, n_slabs)]
    quantiles = rectangles.approxQuantile(
        coord_cols, probabilities, relativeError=0.2 / n_slabs
    )
    slabs = {
        f"{name}_slab": _find_slab_index(name, sorted(set(splits)))
        for name, splits in zip(coord_cols, quantiles)
    }
    terms = """stack(4, false, false, x1, y1, x1_slab, y1_slab,
                        true,  false, x2, y1, x2_slab, y1_slab,
                        false, true,  x1, y2, x1_slab, y2_slab,
                        true,  true,  x2, y2, x2_slab, y2_slab)
               AS (x_strict, y_strict, x, y, col, row)"""
    return (
        rectangles.withColumns(slabs)
        .selectExpr("extent", *_WEIGHT_COLUMNS, terms)
        .withColumn("cols_before", expr("col + if(x_strict, 0, col % 2)"))
        .withColumn("rows_before", expr("row + if(y_strict, 0, row % 2)"))
    )


def _find_slab_index(column: str, splits: Sequence[float]) -> Column:
    """Binary search for the slab index: 2i between splits i - 1 and i, or 2i + 1 at split i."""
    split_array = split(lit(",".join(map(repr, [*splits, math.nan]))), ",").cast(
        "array<double>"
    )
    return aggregate(
        lit([1 << bit for bit in reversed(range(len(splits).bit_length() + 1))]),
        lit(0),
        lambda i, step: when(
            get(split_array, i + step - 1) < col(column), i + step
        ).otherwise(i),
        lambda i: 2 * i + (get(split_array, i) == col(column)).cast("int"),
    )


def _sum_preceding_slabs(corners: DataFrame, slabs_per_axis: int) -> DataFrame:
    """Sum the weights in the slabs that precede each query point on both axes, tier by tier.

    The preceding columns are decomposed by the digits of their count: each digit covers the columns
    with the same higher digits and a lower digit in that position. Each task therefore sums only
    the non-empty cells of a few columns, and each corner produces at most one row per tier.
    """
    group_keys = [*_TERM_COLUMNS, "tier", "stretch"]

    def explode_tiers(df: DataFrame, column: str, row: str) -> DataFrame:
        digits = f"shiftright({column}, {TIER_BITS} * tier)"
        return df.withColumn(
            "tier", explode_range(0, (slabs_per_axis.bit_length() - 1) // TIER_BITS)
        ).selectExpr(
            "*",
            f"{digits} >> {TIER_BITS} AS stretch",
            f"struct({digits} % {2**TIER_BITS} AS x, {row} AS y) AS cell",
        )

    cells = explode_tiers(corners.filter("extent IS NULL"), "col", "row")
    queries = explode_tiers(
        corners.filter("extent IS NOT NULL"), "cols_before", "rows_before"
    )
    totals = cells.groupBy(*group_keys, "cell.x", "cell.y").agg(
        *aggregates.sum_columns(*_WEIGHT_COLUMNS)
    )
    query_cells = queries.selectExpr(
        *group_keys, "cell.x - 0.5D AS x", "cell.y - 0.5D AS y", "cell"
    ).distinct()
    sums = batches.map_groups(
        totals.unionByName(query_cells, allowMissingColumns=True).fillna(
            0, list(_WEIGHT_COLUMNS)
        ),
        _compute_slab_sums,
        group_keys,
        ["x", "y", "cell", *_WEIGHT_COLUMNS],
        "cell struct<x: int, y: int>, n_features bigint, n_vertices bigint",
    )
    query_extents = queries.select(*group_keys, "cell", "extent")
    joined = joins.lookup_join(query_extents, sums, [*group_keys, "cell"], "inner")
    return joined.select(*_TERM_COLUMNS, "extent", *_WEIGHT_COLUMNS)


def _sum_partial_slabs(corners: DataFrame) -> DataFrame:
    """Sum the dominated weights in each query point's column and in its row west of that column."""
    # Within a row only whole columns count, so the column index is used in place of x.
    stack_expr = """stack(2, 'column', col, x,
                        'row',    row, if(extent IS NULL, col, cols_before - 0.5D))
               AS (line, slab, position)"""
    slab_corners = corners.selectExpr("*", stack_expr).filter("slab % 2 = 0")
    sums = batches.map_groups(
        slab_corners,
        _compute_slab_sums,
        [*_TERM_COLUMNS, "line", "slab"],
        ["position", "y", "extent", *_WEIGHT_COLUMNS],
        f"extent {slab_corners.schema['extent'].dataType.simpleString()}, "
        "n_features bigint, n_vertices bigint",
    )
    return sums.drop("line", "slab")


def _compute_slab_sums(
    x_strict: bool, y_strict: bool, _line: str, _slab: int, *columns: pa.Array
) -> Iterator[tuple]:
    x, y, extents, *weights = columns
    is_query = extents.is_valid().to_numpy(zero_copy_only=False)
    if not is_query.any():
        return
    x = x.to_numpy()
    y = y.to_numpy()
    weights = np.column_stack(weights)
    query_x = np.nextafter(x[is_query], -np.inf) if x_strict else x[is_query]
    query_y = np.nextafter(y[is_query], -np.inf) if y_strict else y[is_query]
    sums = dominated_sums(
        x[~is_query], y[~is_query], weights[~is_query], query_x, query_y
    )
    yield extents.drop_null(), *sums.T
