"""Map feature bounding boxes to tiles and build a quadtree index that splits only dense tiles.

A tile's *weight* is the total vertex count of the features whose bounding box intersects it. The
index contains the tiles with positive weight on the scheme's first level, plus the children of
every index tile that exceeds the scheme's maximum weight.

For a parcel layer, exploding every bounding box to its tiles on all levels takes one pass and one
shuffle. A simple province outline, however, spans billions of tiles, few of which are in the index.
The (bbox, tile) pairs are therefore counted arithmetically first. If there are too many, the levels
are processed in several passes, each restricted to the tiles split by the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from landloom import runtime
from landloom.functions.grids import column_at, explode_range, row_at
from landloom.model import TileScheme
from landloom.operators import layer
from landloom.operators.joins import salted_join

TILE = ("z", "tx", "ty")

# The number of tiles that a range spans on the last level.
RANGE_TILES = "(x1 - x0 + 1) * (y1 - y0 + 1)"

# A pass ends at the deepest level that averages at most MEAN_FAN_OUT tiles per bbox (or totals at
# most ROWS_PER_TASK) and where no single bbox spans more than ROWS_PER_TASK tiles.
MEAN_FAN_OUT = 64
ROWS_PER_TASK = 1 << 20


def compute_feature_bboxes(features: DataFrame, scheme: TileScheme) -> DataFrame:
    """Return one row per feature_id with its bbox, n_vertices and tile range, dropping `rings`."""
    bboxes = layer.with_bbox(layer.require_srid(features, scheme.srid)).drop("rings")
    return with_tile_range(layer.deduplicate_features(bboxes), scheme)


def with_tile_range(bboxes: DataFrame, scheme: TileScheme) -> DataFrame:
    """Add x0, y0, x1 and y1: the inclusive tile range of each bounding box on the last level.

    Coarser levels are derived by bit shifting. Bounding boxes outside the root tile are dropped.
    """
    finest_grid = scheme.grid(scheme.last_level)
    max_index = 2**scheme.last_level - 1
    return bboxes.selectExpr(
        "*",
        f"greatest({column_at('xmin', finest_grid)}, 0) AS x0",
        f"greatest({row_at('ymax', finest_grid)}, 0) AS y0",
        f"least({column_at('xmax', finest_grid)}, {max_index}) AS x1",
        f"least({row_at('ymin', finest_grid)}, {max_index}) AS y1",
    ).filter("x0 <= x1 AND y0 <= y1")


def explode_levels(
    ranges: DataFrame, scheme: TileScheme, min_z: int, max_z: int
) -> DataFrame:
    """Explode each range to one row per level z, with its tx_min, ty_min, tx_max and ty_max."""
    shift = f"({scheme.last_level} - z)"
    return ranges.withColumn("z", explode_range(min_z, max_z)).selectExpr(
        "*",
        f"x0 >> {shift} AS tx_min",
        f"y0 >> {shift} AS ty_min",
        f"x1 >> {shift} AS tx_max",
        f"y1 >> {shift} AS ty_max",
    )


def explode_tiles(
    ranges: DataFrame, scheme: TileScheme, min_z: int, max_z: int
) -> DataFrame:
    """Explode each range to one row per intersecting tile (z, tx, ty), without a shuffle."""
    return (
        explode_levels(ranges, scheme, min_z, max_z)
        .withColumn("tx", explode_range("tx_min", "tx_max"))
        .withColumn("ty", explode_range("ty_min", "ty_max"))
        .select(*ranges.columns, *TILE)
    )


def assign_tiles(
    ranges: DataFrame, scheme: TileScheme, level: int | None = None
) -> DataFrame:
    """Return every tile that each range intersects, on one `level` or all levels of the scheme.

    Very large ranges are salted by tx so that they are exploded in parallel tasks.
    """
    min_z, max_z = (
        (scheme.first_level, scheme.last_level) if level is None else (level, level)
    )
    tiles_per_bucket = ROWS_PER_TASK * 4 ** (scheme.last_level - max_z)
    with_bucket_count = ranges.withColumn(
        "lanes", F.expr(f"ceil({RANGE_TILES} / {tiles_per_bucket})")
    )
    salted = with_bucket_count.withColumn("lane", explode_range(0, "lanes - 1"))
    return (
        explode_levels(
            runtime.repartition_for_compute(salted, *salted.columns),
            scheme,
            min_z,
            max_z,
        )
        .withColumn("tx", explode_range("tx_min + lane", "tx_max", step="lanes"))
        .withColumn("ty", explode_range("ty_min", "ty_max"))
        .select(*ranges.columns, *TILE)
    )


def count_pairs_per_level(ranges: DataFrame, scheme: TileScheme) -> DataFrame:
    """Count the (range, tile) pairs per level z arithmetically and check the fan-out limits."""
    pair_count = "(tx_max - tx_min + 1) * (ty_max - ty_min + 1)"
    within_limits = f"""max({pair_count}) <= {ROWS_PER_TASK}
        AND sum({pair_count}) <= greatest(count(*) * {MEAN_FAN_OUT}, {ROWS_PER_TASK})"""
    return (
        explode_levels(ranges, scheme, scheme.first_level, scheme.last_level)
        .groupBy("z")
        .agg(
            F.expr(f"sum({pair_count}) AS n_pairs"),
            F.expr(f"{within_limits} AS is_affordable"),
        )
    )


def is_leaf(scheme: TileScheme) -> Column:
    """Return a predicate on `weight` and `z` that is true for index tiles that are not split."""
    return F.expr(f"weight <= {scheme.max_weight} OR z = {scheme.last_level}")


def explode_children(tiles: DataFrame) -> DataFrame:
    """Explode each row into four, one per child tile."""
    child_exprs = {
        "z": "z + 1",
        "tx": "tx * 2 + (_child & 1)",
        "ty": "ty * 2 + (_child >> 1)",
    }
    child_cols = {name: F.expr(expr) for name, expr in child_exprs.items()}
    return (
        tiles.withColumn("_child", explode_range(0, 3))
        .withColumns(child_cols)
        .drop("_child")
    )


def explode_intersecting_children(pairs: DataFrame, scheme: TileScheme) -> DataFrame:
    """Explode each (range, tile) pair to the child tiles that the range intersects."""
    shift = f"({scheme.last_level} - z)"
    return explode_children(pairs).filter(
        f"tx BETWEEN x0 >> {shift} AND x1 >> {shift} AND ty BETWEEN y0 >> {shift} AND y1 >> {shift}"
    )


def build_index(
    ranges: DataFrame, scheme: TileScheme, per: Sequence[str] = ()
) -> tuple[DataFrame, list[int]]:
    """Return the tile index, optionally grouped by `per`, and the last level of each build pass.

    The index is checkpointed and has z, tx, ty, weight, n_features and is_leaf. `ranges` is read
    more than once, so it should be materialized too.
    """
    ranges = ranges.select(*per, "n_vertices", "x0", "y0", "x1", "y1")
    min_z = scheme.first_level
    index_parts = []
    passes = []
    while min_z <= scheme.last_level:
        if index_parts:
            ranges = _clip_to_split_tiles(
                ranges, index_parts[-1], scheme, per, min_z - 1
            )
        passes.append(_find_pass_end_level(ranges, scheme, min_z))
        index_parts.append(
            runtime.checkpoint(
                _compute_tile_weights(ranges, scheme, per, min_z, passes[-1])
            )
        )
        min_z = passes[-1] + 1
    return reduce(DataFrame.union, index_parts), passes


def find_intersecting_tiles(
    ranges: DataFrame,
    index: DataFrame,
    scheme: TileScheme,
    per: Sequence[str] = (),
    among: DataFrame | None = None,
    passes: Sequence[int] = (),
) -> DataFrame:
    """Return one row per range and intersecting index tile, optionally limited to `among`.

    If the index was built from these same ranges, supply its `passes` to skip recounting the pairs.
    """
    columns = ranges.columns
    min_z = scheme.first_level
    candidates = []
    while min_z <= scheme.last_level:
        if candidates:
            ranges = _clip_to_split_tiles(ranges, index, scheme, per, min_z - 1)
        max_z = (
            passes[len(candidates)]
            if passes
            else _find_pass_end_level(ranges, scheme, min_z)
        )
        candidates.append(explode_tiles(ranges, scheme, min_z, max_z))
        min_z = max_z + 1
    pairs = reduce(DataFrame.unionByName, candidates)

    # Every feature intersects the root, skewing the join. The index counts identify the hot keys.
    counts = index.withColumnRenamed("n_features", "count")
    return filter_by_tiles(
        pairs, index if among is None else among, per, counts
    ).select(*columns, *TILE)


def filter_by_tiles(
    rows: DataFrame,
    tiles: DataFrame,
    per: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Semi-join `rows` to the materialized `tiles`. See `salted_join` for `counts`.

    If there are too many tiles to broadcast, they are packed into 8x8 bitmasks. If the bitmasks
    still exceed the broadcast limit, only rows on the levels with the most bitmasks are shuffled.
    """
    keys = [*per, *TILE]
    tiles = tiles.select(keys)
    if tiles.count() <= runtime.MAX_BROADCAST_ROWS:
        return rows.join(broadcast(tiles), keys, "left_semi")

    mask_coords = {"_column": F.expr("tx >> 3"), "_row": F.expr("ty >> 3")}
    tile_bit = "shiftleft(1L, int((ty & 7) * 8 + (tx & 7)))"
    mask_keys = [*per, "z", *mask_coords]
    masks = runtime.checkpoint(
        tiles.withColumns(mask_coords)
        .groupBy(mask_keys)
        .agg(F.expr(f"bit_or({tile_bit}) AS _mask"))
    )
    level_counts = sorted(
        masks.groupBy("z").count().collect(), key=lambda level: level[::-1]
    )
    running_totals = accumulate(level["count"] for level in level_counts)
    shuffled_levels = [
        level.z
        for level, n in zip(level_counts, running_totals)
        if n > runtime.MAX_BROADCAST_ROWS
    ]
    is_shuffled = col("z").isin(shuffled_levels)
    broadcast_matches = (
        rows.withColumns(mask_coords)
        .join(broadcast(masks.filter(~is_shuffled)), mask_keys)
        .filter(f"_mask & {tile_bit} != 0")
        .select(rows.columns)
    )
    if not shuffled_levels:
        return broadcast_matches
    shuffle_matches = salted_join(
        rows.filter(is_shuffled), tiles.filter(is_shuffled), keys, "left_semi", counts
    )
    return broadcast_matches.unionByName(shuffle_matches)


def _find_pass_end_level(ranges: DataFrame, scheme: TileScheme, min_z: int) -> int:
    # The last level has the most pairs, so checking it alone is usually enough.
    finest_scheme = replace(scheme, min_scale=scheme.max_scale)
    if all(
        level.is_affordable
        for level in count_pairs_per_level(ranges, finest_scheme).collect()
    ):
        return scheme.last_level
    levels_over_limit = [
        row.z
        for row in count_pairs_per_level(ranges, scheme)
        .filter("NOT is_affordable")
        .collect()
    ]
    return (
        max(min_z, min(levels_over_limit) - 1)
        if levels_over_limit
        else scheme.last_level
    )


def _compute_tile_weights(
    ranges: DataFrame, scheme: TileScheme, per: Sequence[str], min_z: int, max_z: int
) -> DataFrame:
    """Compute index rows for the given levels, summing child weights per parent to avoid a join."""
    shift = f"{scheme.last_level - 1} - z"
    x_conditions = (
        f"shiftright(x0, {shift}) <= tx * 2",
        f"shiftright(x1, {shift}) > tx * 2",
    )
    y_conditions = (
        f"shiftright(y0, {shift}) <= ty * 2",
        f"shiftright(y1, {shift}) > ty * 2",
    )
    children = ", ".join(
        f"""struct(z + 1 AS z, tx * 2 + {dx} AS tx, ty * 2 + {dy} AS ty,
            sum(if({overlaps_x} AND {overlaps_y}, n_vertices, 0)) AS weight,
            count_if({overlaps_x} AND {overlaps_y}) AS n_features)"""
        for dx, overlaps_x in enumerate(x_conditions)
        for dy, overlaps_y in enumerate(y_conditions)
    )
    return (
        explode_tiles(ranges, scheme, min_z - 1, max_z - 1)
        .groupBy(*per, *TILE)
        .agg(
            F.expr("sum(n_vertices) AS weight"),
            F.expr(f"array({children}) AS children"),
        )
        .filter(f"weight > {scheme.max_weight} OR z < {scheme.first_level}")
        .selectExpr(*per, "inline(children)")
        .filter("weight > 0")
        .withColumn("is_leaf", is_leaf(scheme))
    )


def _clip_to_split_tiles(
    ranges: DataFrame,
    index: DataFrame,
    scheme: TileScheme,
    per: Sequence[str],
    level: int,
) -> DataFrame:
    """Clip each range to the non-leaf index tiles that it intersects on `level`."""
    tile_span = 2 ** (scheme.last_level - level)
    split_tiles = index.filter(f"z = {level} AND NOT is_leaf").hint("merge")
    matched = explode_tiles(ranges, scheme, level, level).join(
        split_tiles, [*per, *TILE], "left_semi"
    )
    clipped = matched.withColumns(
        {
            "x0": F.expr(f"greatest(x0, tx * {tile_span})"),
            "y0": F.expr(f"greatest(y0, ty * {tile_span})"),
            "x1": F.expr(f"least(x1, (tx + 1) * {tile_span} - 1)"),
            "y1": F.expr(f"least(y1, (ty + 1) * {tile_span} - 1)"),
        }
    )
    return runtime.checkpoint(
        runtime.repartition_for_compute(clipped.select(*ranges.columns))
    )
