"""Raster regions: maximal sets of 4-connected cells with the same class code.

Each block is labelled independently, producing *fragments*. Only fragments that touch across a
block border go through distributed connected components, so an arbitrarily large feature, such as
a river, becomes one region without collecting its cells in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from landloom import batches, runtime
from landloom.functions import aggregates, masks
from landloom.functions.grids import explode_range
from landloom.functions.masks import BLOCK, BLOCK_CELLS, BLOCK_LEVEL, CELL_BOUNDS
from landloom.kernels import neighbourhoods, outlines, pixels
from landloom.kernels.neighbourhoods import CELL_LIMIT
from landloom.model import Grid
from landloom.operators import components, joins, patches

_FRAGMENT_SCHEMA = """fragment bigint, class_code bigint, n_cells bigint, perimeter bigint,
    cx_min bigint, cy_min bigint, cx_max bigint, cy_max bigint,
    runs array<struct<cy: bigint, cx_first: bigint, cx_last: bigint>>,
    seams array<bigint>, neighbours array<bigint>"""


@dataclass(frozen=True)
class Regions:
    """Fragments labelled with their `region`, and their adjacencies across block borders."""

    fragments: DataFrame
    contacts: DataFrame


def find_regions(raster: DataFrame, small: int = 0) -> Regions:
    """Label connected regions. Fragments with fewer than `small` cells also list their neighbours."""
    fragments = runtime.checkpoint(
        batches.map_groups(
            raster.withColumns(masks.patch_to_block()),
            partial(_label_block, small=small),
            BLOCK,
            ["px", "py", "mask", "class_code"],
            _FRAGMENT_SCHEMA,
        )
    )
    contacts = runtime.checkpoint(
        fragments.selectExpr("fragment", "class_code", "explode(seams) AS seam")
        .groupBy("seam")
        .agg(
            expr("min(fragment) AS a"),
            expr("max(fragment) AS b"),
            expr("min(class_code) = max(class_code) AS is_inner"),
        )
        .filter("a != b")
    )
    # An edge between cells of the same class is interior, but both blocks counted it as perimeter.
    inner_edges = contacts.filter("is_inner").select("a", "b")
    perimeter_corrections = inner_edges.groupBy(expr("a AS fragment")).agg(
        expr("2 * count(*) AS closed_sides")
    )
    region_ids = components.connected_components(inner_edges).toDF("fragment", "region")
    region_lookup = runtime.materialize_lookup(
        region_ids.join(perimeter_corrections.hint("merge"), "fragment", "left")
    )
    labelled = fragments.join(region_lookup, "fragment", "left")
    region_columns = {
        "is_whole": expr("region IS NULL"),
        "region": expr("nvl(region, fragment)"),
        "perimeter": expr("perimeter - nvl(closed_sides, 0)"),
    }
    return Regions(
        labelled.withColumns(region_columns).drop("closed_sides", "seams"), contacts
    )


def summarize_regions(regions: Regions) -> DataFrame:
    """Return one row per region with its first cell, class_code, n_cells, perimeter and bounds."""
    totals = regions.fragments.groupBy("region", "class_code").agg(
        *aggregates.sum_columns("n_cells", "perimeter"),
        *aggregates.union_bounds(*CELL_BOUNDS),
    )
    return _decode_region_id(totals)


def trace_ring_segments(regions: Regions, grid: Grid) -> DataFrame:
    """Trace the exact boundary of each region, including its holes, as ring segments.

    Each row has the region's first cell and label, followed by ring, is_hole, position and points.
    When ordered by `position`, each segment of a ring starts where the previous one ends. Shells
    are oriented clockwise.

    Each block is traced with a one-cell halo from its neighbours, so block borders add no edges
    and neither row size nor task size grows with the region.
    """
    runs = regions.fragments.selectExpr("region", "class_code", "inline(runs)")
    for name, low, high in (
        ("block_x", "cx_first", "cx_last"),
        ("block_y", "cy", "cy"),
    ):
        block_index = explode_range(
            f"(({low} - 1) >> {BLOCK_LEVEL})", f"(({high} + 1) >> {BLOCK_LEVEL})"
        )
        runs = runs.withColumn(name, block_index)
    segments = runtime.checkpoint(
        batches.map_groups(
            runs,
            partial(outlines.trace_block, grid=grid),
            BLOCK,
            ["region", "class_code", "cy", "cx_first", "cx_last"],
            """region bigint, label bigint, entry bigint, exit bigint, is_shell boolean,
               points array<array<double>>""",
        )
    )
    closed_rings = segments.filter("entry = exit").selectExpr(
        "*", "entry AS ring", "0L AS steps"
    )
    open_segments = segments.filter("entry != exit")
    ranked = open_segments.drop("is_shell").join(
        _rank_ring_segments(open_segments).hint("merge"), "entry"
    )
    columns = (
        "region",
        "label",
        "ring",
        "NOT is_shell AS is_hole",
        "-steps AS position",
        "points",
    )
    return _decode_region_id(closed_rings.unionByName(ranked).selectExpr(*columns))


def assemble_polygons(segments: DataFrame) -> DataFrame:
    """Assemble one `geom` per region, shell first. Each region's outline must fit in one row."""
    region_keys = ["first_cx", "first_cy", "label"]
    sorted_segments = "sort_array(collect_list(struct(position, slice(points, 2, size(points)) AS rest)))"
    rings = segments.groupBy(*region_keys, "is_hole", "ring").agg(
        expr(f"flatten({sorted_segments}.rest) AS points")
    )
    closed_ring = "struct(is_hole, ring, array_append(points, points[0]) AS closed)"
    return rings.groupBy(region_keys).agg(
        expr(f"struct(sort_array(collect_list({closed_ring})).closed AS rings) AS geom")
    )


def sieve(raster: DataFrame, min_cells: int = 8) -> tuple[DataFrame, DataFrame]:
    """Merge each region smaller than `min_cells` into its largest neighbour of at least that size.

    Ties go to the lowest class code, and sizes are measured before any merge. Returns the cleaned
    raster and the changed cells: cx, cy, old_code, new_code, region_cells and neighbour_cells.
    """
    regions = find_regions(raster, small=min_cells)
    fragments = _with_region_cells(regions.fragments)
    replacements = runtime.materialize_lookup(
        _find_largest_neighbours(fragments, regions.contacts, min_cells)
    )
    # Large regions have no replacement to match, so key them by fragment to avoid join skew.
    join_key = expr(f"if(region_cells < {min_cells}, region, fragment)")
    cells = (
        fragments.withColumn("region", join_key)
        .join(replacements, "region", "left")
        .selectExpr("*", "inline(runs)")
        .withColumn("cx", explode_range("cx_first", "cx_last"))
    )
    cleaned = patches.pack(
        cells.selectExpr("cx", "cy", "nvl(new_code, class_code) AS class_code")
    )
    changed = cells.filter("new_code IS NOT NULL").selectExpr(
        "cx",
        "cy",
        "class_code AS old_code",
        "new_code",
        "region_cells",
        "neighbour_cells",
    )
    return cleaned, changed


def _rank_ring_segments(segments: DataFrame) -> DataFrame:
    """Return each `entry` with its `ring` (the ring's lowest entry), `steps` to it and is_shell.

    Uses pointer jumping: each iteration doubles the span a segment covers by joining it to the next
    span. A segment is done when both spans share a lowest entry, as they then cover the whole ring.
    """
    active = segments.selectExpr(
        "entry", "exit AS beyond", "entry AS ring", "0L AS steps", "is_shell"
    )
    converged, span = [], 1
    while not converged or not active.isEmpty():
        successors = active.select(
            col("entry").alias("beyond"), struct("*").alias("far")
        )
        updated = runtime.checkpoint(
            active.join(successors.hint("merge"), "beyond", "left").selectExpr(
                "entry",
                "far.beyond",
                "least(ring, far.ring) AS ring",
                f"if(far.ring < ring, {span} + far.steps, steps) AS steps",
                "is_shell OR far.is_shell IS true AS is_shell",
                "far IS NULL OR far.ring = ring AS is_done",
            )
        )
        converged.append(updated.filter("is_done").drop("beyond", "is_done"))
        active = updated.filter("NOT is_done").drop("is_done")
        span = 2 * span
    return reduce(DataFrame.union, converged)


def _with_region_cells(fragments: DataFrame) -> DataFrame:
    multi_block = fragments.filter("NOT is_whole")
    region_sizes = multi_block.groupBy("region").agg(
        F.sum("n_cells").alias("region_cells")
    )
    single_block = fragments.filter("is_whole").withColumn(
        "region_cells", col("n_cells")
    )
    return single_block.unionByName(
        joins.lookup_join(multi_block, region_sizes, ["region"], "inner")
    )


def _find_largest_neighbours(
    fragments: DataFrame, contacts: DataFrame, min_cells: int
) -> DataFrame:
    """Return new_code and neighbour_cells for each small region adjacent to a large one."""
    small_fragments = fragments.filter(f"region_cells < {min_cells}")
    merge_targets = fragments.filter(f"region_cells >= {min_cells}").selectExpr(
        "fragment AS neighbour", "class_code", "region_cells"
    )
    symmetric_edges = contacts.selectExpr(
        "stack(2, a, b, b, a) AS (fragment, neighbour)"
    )
    within_blocks = small_fragments.selectExpr(
        "region", "explode(neighbours) AS neighbour"
    )
    across_blocks = small_fragments.join(
        symmetric_edges.hint("merge"), "fragment"
    ).select("region", "neighbour")
    return (
        within_blocks.union(across_blocks)
        .join(merge_targets.hint("merge"), "neighbour")
        .groupBy("region")
        .agg(
            aggregates.commonest("region_cells").alias("new_code"),
            F.max("region_cells").alias("neighbour_cells"),
        )
    )


def _decode_region_id(df: DataFrame) -> DataFrame:
    first_cell = (
        f"pmod(region, {2 * CELL_LIMIT}) - {CELL_LIMIT} AS first_cx",
        f"region >> {CELL_LIMIT.bit_length()} AS first_cy",
    )
    return df.selectExpr(*first_cell, "* EXCEPT (region)")


def _label_block(block_x: int, block_y: int, *block, small: int) -> Iterator[tuple]:
    origin = block_x * BLOCK_CELLS, block_y * BLOCK_CELLS
    classes, canvas = pixels.rasterize_classes(origin, BLOCK_CELLS, *block)
    yield neighbourhoods.fragments(canvas, classes, origin, small)
