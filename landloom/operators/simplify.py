"""Geometry simplification to screen resolution for coarse tile levels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, shiftright

from landloom import batches, runtime
from landloom.functions import geometry
from landloom.functions.grids import explode_range
from landloom.functions.literals import double
from landloom.kernels import arcs, thinning
from landloom.model import TileScheme
from landloom.operators import joins, layer

LEVELS = (10, 12, 14, 16)
SCREEN_PIXELS_PER_TILE = 512

# A vertex within this many degrees (about 0.2 mm) of a border is treated as lying on it.
BORDER_TOLERANCE = 2e-9

# Buckets with more vertices than this are subdivided by BUCKET_SPLIT_FACTOR along each axis.
# This reduces the number of comparisons and does not affect the result.
MAX_BUCKET_SIZE = 1024
BUCKET_SPLIT_FACTOR = 8

_SIMPLIFIED_SCHEMA = f"z int, rings {geometry.RINGS}"

# A shortcut is shuffled once per zone (2^4 by 2^4 buckets) that it may intersect.
_ZONE_LEVELS = 4
_ZONE_KEYS = ["zone_x", "zone_y"]
# Checkpoints preserve their partitioning only when adaptive query execution (AQE) is disabled.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
# Allows data partitioned by zone to be joined on zone and bucket without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def compute_tolerances(scheme: TileScheme, levels: Sequence[int]) -> dict[int, float]:
    """Return the size of one screen pixel at each level, in degrees."""
    return {z: scheme.grid(z).cell_size / SCREEN_PIXELS_PER_TILE for z in levels}


def simplify_rings(
    features: DataFrame, scheme: TileScheme, levels: Sequence[int] = LEVELS
) -> DataFrame:
    """Simplify rings independently, giving one row per feature and level z. Rings may be dropped."""
    kernel = partial(thinning.thin_rings, tolerances=compute_tolerances(scheme, levels))
    return batches.flat_map_rows(
        layer.deduplicate_features(features), kernel, ["rings"], _SIMPLIFIED_SCHEMA
    )


def simplify_shared_borders(
    features: DataFrame,
    scheme: TileScheme,
    levels: Sequence[int] = LEVELS,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Simplify a layer while preserving its topology. Returns one row per feature and level z.

    1. Group vertices by location. A vertex is *free* (removable) if it lies on a single ring or
       along a border shared by two rings. All others are fixed, as are three vertices of each ring.
    2. Derive Douglas-Peucker shortcuts between fixed vertices. Both neighbours get the same ones.
    3. Block any shortcut whose swept area contains another vertex of the layer (based on
       Saalfeld, 1999). Shortcuts that sweep no vertex cannot introduce an intersection.

    As a result, neighbours keep their shared border, no ring is dropped, no border moves by more
    than a screen pixel, and no new gaps, overlaps or crossings appear.
    """
    tolerances = compute_tolerances(scheme, levels)
    spark = features.sparkSession
    max_tolerance = max(tolerances.values())
    with runtime.configured(spark, _DISABLE_AQE_CONF):
        features = runtime.checkpoint(layer.deduplicate_features(features))
    vertices = runtime.checkpoint(_get_distinct_vertices(features))

    free_vertices = vertices.filter("is_free").selectExpr("first_use.*", "last_use")
    occurrences = free_vertices.selectExpr(
        "feature_id AS tester", "inline(array(struct(feature_id, position), last_use))"
    )
    # Neighbours derive the same shortcuts, so only test those of the feature with the lower id.
    annotated = _with_positions(
        features, occurrences, free="true", tested="feature_id = tester"
    )
    with runtime.configured(spark, _COPARTITIONED_JOIN_CONF):
        shortcuts = _find_shortcuts(annotated, max_tolerance)
        blocked = runtime.checkpoint(
            _find_blocked_apexes(shortcuts, vertices, max_tolerance, crowd).distinct()
        )
    shared_vertices = free_vertices.filter("feature_id != last_use.feature_id")
    blocked = blocked.union(
        joins.semi_join(shared_vertices, blocked).select("last_use.*")
    )
    return batches.flat_map_rows(
        _with_positions(annotated.drop("tested"), blocked, blocked="true"),
        partial(arcs.thin_arcs, tolerances=tolerances),
        ["rings", "free", "blocked"],
        _SIMPLIFIED_SCHEMA,
    )


def _with_positions(
    features: DataFrame, vertices: DataFrame, **predicates: str
) -> DataFrame:
    """Add one array column per predicate with the positions of each feature's matching `vertices`.

    The arrays are co-partitioned with the features, so the join does not shuffle any geometry.
    """
    agg_exprs = (
        f"collect_list(if({predicate}, position, NULL)) AS {name}"
        for name, predicate in predicates.items()
    )
    with runtime.configured(features.sparkSession, _DISABLE_AQE_CONF):
        positions = runtime.checkpoint(
            vertices.groupBy("feature_id").agg(*map(expr, agg_exprs))
        )
    joined = features.join(positions.hint("merge"), "feature_id", "left")
    return joined.withColumns(
        {name: expr(f"nvl({name}, array())") for name in predicates}
    )


def _get_distinct_vertices(features: DataFrame) -> DataFrame:
    """Return distinct vertices. A free vertex occurs at most twice, at first_use and last_use."""
    schema = """position int, x double, y double,
        x1 double, y1 double, x2 double, y2 double, is_anchor boolean"""
    vertices = batches.flat_map_rows(
        features, arcs.corners, ["rings"], schema, keep=["feature_id"]
    )
    # The hash is independent of ring direction, and is 0 at the tip of a spike.
    neighbour_hash = "xxhash64(x1, y1) ^ xxhash64(x2, y2)"
    first_position = "min_by(position, feature_id)"
    other_position = f"min(position) + max(position) - {first_position}"
    return vertices.groupBy("x", "y").agg(
        expr(f"""count(*) <= 2 AND NOT any(is_anchor) AND min({neighbour_hash}) != 0
                   AND min({neighbour_hash}) = max({neighbour_hash}) AS is_free"""),
        expr(
            f"struct(min(feature_id) AS feature_id, {first_position} AS position) AS first_use"
        ),
        expr(
            f"struct(max(feature_id) AS feature_id, {other_position} AS position) AS last_use"
        ),
    )


def _find_shortcuts(features: DataFrame, coarsest: float) -> DataFrame:
    schema = """apex int, leaves int, rejoins int, ring_first int, ring_last int,
        x1 double, y1 double, x2 double, y2 double,
        along_min double, along_max double, across_min double, across_max double"""
    kernel = partial(arcs.candidate_shortcuts, coarsest=coarsest)
    return batches.flat_map_rows(
        features, kernel, ["rings", "tested"], schema, keep=["feature_id"]
    )


def _find_blocked_apexes(
    shortcuts: DataFrame, vertices: DataFrame, side: float, crowd: int
) -> DataFrame:
    """Return the apex of each shortcut whose bounding rectangle contains an unrelated vertex.

    Shortcuts and vertices are joined on square buckets. Buckets are subdivided until they hold at
    most `crowd` vertices or are smaller than BORDER_TOLERANCE, within which vertices coincide.
    """
    vertex_keys = ["bucket_x", "bucket_y"]
    candidate_keys = ["near_x", "near_y"]
    candidates, results = None, []
    while True:
        vertices = vertices.withColumns(
            {f"bucket_{axis}": floor(col(axis) / side) for axis in "xy"}
        )
        dense_buckets = runtime.checkpoint(
            vertices.groupBy(vertex_keys)
            .count()
            .filter(f"count > {crowd}")
            .select(vertex_keys)
        )
        n_dense_buckets = 0 if side < BORDER_TOLERANCE else dense_buckets.count()
        dense_buckets = runtime.with_join_hint(dense_buckets, n_dense_buckets)
        sparse_vertices = vertices.join(dense_buckets, vertex_keys, "left_anti")
        if candidates is None:
            results.append(_find_obstructed_by_zone(shortcuts, sparse_vertices, side))
            candidates = _assign_buckets(shortcuts, side)
        else:
            results.append(_find_obstructed(candidates, sparse_vertices))
        if not n_dense_buckets:
            return reduce(DataFrame.union, results)
        vertices, side = (
            runtime.checkpoint(vertices.join(dense_buckets, vertex_keys, "left_semi")),
            side / BUCKET_SPLIT_FACTOR,
        )
        candidates = runtime.checkpoint(
            candidates.join(
                dense_buckets.toDF(*candidate_keys), candidate_keys, "left_semi"
            )
        )
        candidates = _refine_buckets(candidates, side)


def _find_obstructed_by_zone(
    shortcuts: DataFrame, vertices: DataFrame, side: float
) -> DataFrame:
    """Like `_find_obstructed`, but shuffle shortcuts by zone before exploding them into buckets."""
    zoned = _assign_buckets(shortcuts, side * 2**_ZONE_LEVELS).selectExpr(
        *shortcuts.columns, "near_x AS zone_x", "near_y AS zone_y"
    )
    candidates = _assign_buckets(
        runtime.repartition_for_compute(zoned, *_ZONE_KEYS), side, in_zone=True
    )
    zone_columns = {
        f"home_{axis}": shiftright(f"bucket_{axis}", _ZONE_LEVELS) for axis in "xy"
    }
    vertices = runtime.repartition_for_compute(
        vertices.withColumns(zone_columns), *zone_columns
    )
    return _find_obstructed(candidates, vertices, "zone_x = home_x AND zone_y = home_y")


def _find_obstructed(
    candidates: DataFrame, vertices: DataFrame, zone_condition: str = "true"
) -> DataFrame:
    """Find shortcuts blocked by a vertex in their bucket. The semi join stops at the first match."""
    tolerance = double(BORDER_TOLERANCE)
    is_inside = f"""
            (y - y1) * ux - (x - x1) * uy BETWEEN across_min - {tolerance} AND across_max + {tolerance}
        AND (x - x1) * ux + (y - y1) * uy BETWEEN along_min - {tolerance} AND along_max + {tolerance}"""
    is_own_vertex = f"""x = x1 AND y = y1 OR x = x2 AND y = y2
        OR {_is_skipped("first_use")} OR {_is_skipped("last_use")}"""
    join_condition = expr(
        f"""{zone_condition} AND near_x = bucket_x AND near_y = bucket_y
        AND {is_inside} AND NOT ({is_own_vertex})"""
    )
    obstructed = candidates.join(vertices.hint("merge"), join_condition, "left_semi")
    return obstructed.selectExpr("feature_id", "apex AS position")


def _is_skipped(occurrence: str) -> str:
    """Build a SQL predicate that checks whether the shortcut itself removes a vertex occurrence."""
    return f"""{occurrence}.feature_id = feature_id AND {occurrence}.position BETWEEN ring_first AND ring_last
        AND if(leaves < rejoins, {occurrence}.position > leaves AND {occurrence}.position < rejoins,
                                 {occurrence}.position > leaves OR {occurrence}.position < rejoins)"""


def _assign_buckets(
    shortcuts: DataFrame, side: float, in_zone: bool = False
) -> DataFrame:
    """Explode each shortcut into the buckets its rectangle may intersect, adding direction (ux, uy).

    Buckets are enumerated one grid column at a time, so the cost of a long diagonal shortcut scales
    with its length rather than its bounding box area.
    """
    bucket_size = double(side)

    def explode_buckets(axis: str, start: str, end: str) -> Column:
        offsets = f"{start} * u{axis}, {end} * u{axis}"
        first = f"floor(({axis}1 + least({offsets}) - reach) / {bucket_size})"
        last = f"floor(({axis}1 + greatest({offsets}) + reach) / {bucket_size})"
        if in_zone:
            zone_min = f"zone_{axis} * {2**_ZONE_LEVELS}"
            zone_max = f"{zone_min} + {2**_ZONE_LEVELS - 1}"
            first, last = (
                f"least(greatest({bound}, {zone_min}), {zone_max})"
                for bound in (first, last)
            )
        return explode_range(first, last)

    west_offset = f"try_divide(near_x * {bucket_size} - reach - x1, ux)"
    east_offset = f"try_divide((near_x + 1) * {bucket_size} + reach - x1, ux)"
    return (
        shortcuts.selectExpr(
            "*",
            "nvl(try_divide(x2 - x1, hypot(x2 - x1, y2 - y1)), 1D) AS ux",
            "nvl(try_divide(y2 - y1, hypot(x2 - x1, y2 - y1)), 0D) AS uy",
            f"greatest(across_max, -across_min) + {double(BORDER_TOLERANCE)} AS reach",
        )
        .withColumn("near_x", explode_buckets("x", "along_min", "along_max"))
        .selectExpr(
            "*",
            f"greatest(along_min, least({west_offset}, {east_offset})) AS enters",
            f"least(along_max, greatest({west_offset}, {east_offset})) AS exits",
        )
        .withColumn("near_y", explode_buckets("y", "enters", "exits"))
    )


def _refine_buckets(candidates: DataFrame, side: float) -> DataFrame:
    """Replace each row's bucket with the sub-buckets of size `side` its rectangle may intersect."""
    bucket_size = double(side)
    margin = double(0.75 * side + 2 * BORDER_TOLERANCE)
    dx = f"((near_x + 0.5D) * {bucket_size} - x1)"
    dy = f"((near_y + 0.5D) * {bucket_size} - y1)"
    for name in ("near_x", "near_y"):
        candidates = candidates.withColumn(
            name,
            explode_range(
                f"{name} * {BUCKET_SPLIT_FACTOR}",
                f"({name} + 1) * {BUCKET_SPLIT_FACTOR} - 1",
            ),
        )
    return candidates.filter(
        f"""
            {dy} * ux - {dx} * uy BETWEEN across_min - {margin} AND across_max + {margin}
        AND {dx} * ux + {dy} * uy BETWEEN along_min - {margin} AND along_max + {margin}"""
    )
