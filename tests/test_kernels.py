"""Test vectorized kernels against pure-Python references on generated grid-aligned polygons."""

from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landloom import Grid
from landloom.kernels import clipping, crossings, nesting, outlines, scanline
from landloom.kernels.dominance import dominated_sums
from landloom.kernels.linking import label_components
from tests.support import shapes

half_step_coordinates = st.integers(-40, 40).map(lambda n: n / 2)
points = st.tuples(half_step_coordinates, half_step_coordinates)
rings = (
    st.lists(points, min_size=3, max_size=9)
    .filter(lambda r: len(set(r)) >= 3)
    .map(lambda r: [*r, r[0]])
)
polygons = st.lists(st.lists(rings, min_size=1, max_size=4), min_size=1, max_size=4)

UNIT_GRID = Grid(cell_size=1.0)


def column(rows):
    return pa.array(
        [[dict(zip(("xs", "ys"), zip(*ring))) for ring in row] for row in rows]
    )


def as_points(ring_structs):
    return [list(zip(ring["xs"], ring["ys"])) for ring in ring_structs]


def batches_to_rows(batches):
    return [
        row
        for arrays in batches
        for row in zip(*(values.tolist() for values in arrays))
    ]


def rasterize_cells(rows, solid=False):
    cells = [
        (row_idx, px * 8 + bit % 8, py * 8 + bit // 8)
        for row_idx, py, first_px, last_px, mask in batches_to_rows(
            scanline.patch_runs(column(rows), UNIT_GRID, solid)
        )
        for px in range(first_px, last_px + 1)
        for bit in range(64)
        if mask >> bit & 1
    ]
    assert len(cells) == len(set(cells))
    return set(cells)


@given(polygons, st.sampled_from([1, 10**6]))
def test_rasterization_selects_cells_with_centres_inside_polygon(rows, batch_size):
    with patch.object(scanline, "CROSSINGS_AT_ONCE", batch_size):
        assert rasterize_cells(rows) == {
            (i, *cell)
            for i, row in enumerate(rows)
            for cell in shapes.covered_cells(row, 1)
        }


@given(polygons)
def test_solid_mode_fills_each_ring_independently(rows):
    assert rasterize_cells(rows, solid=True) == {
        (i, *cell)
        for i, row in enumerate(rows)
        for ring in row
        for cell in shapes.covered_cells([ring], 1)
    }


@given(polygons)
def test_clipping_to_squares_conserves_area(rows):
    root_indices = pa.array([0] * len(rows))
    fragments = batches_to_rows(
        clipping.cut_panes(
            column(rows),
            root_indices,
            root_indices,
            corner=(-32.0, 32.0),
            side=4.0,
            levels=4,
        )
    )
    for row, cx, cy, clipped in fragments:
        expected_rings = (
            shapes.clip([(x + 32 - 4 * cx, y - 28 + 4 * cy) for x, y in ring], 4)
            for ring in rows[row]
        )
        assert sum(map(shapes.double_area, as_points(clipped))) == pytest.approx(
            sum(shapes.double_area(ring) for ring in expected_rings if ring), abs=1e-9
        )
    total = sum(
        shapes.double_area(ring)
        for *_, clipped in fragments
        for ring in as_points(clipped)
    )
    assert total == pytest.approx(
        sum(shapes.double_area(ring) for row in rows for ring in row), abs=1e-9
    )


@given(polygons)
def test_hole_is_assigned_to_smallest_shell_containing_its_first_vertex(rows):
    for row, layout in zip(rows, nesting.polygon_layout(column(rows)).to_pylist()):
        areas = list(map(shapes.double_area, row))
        shell_by_ring = {ring: polygon[0] for polygon in layout for ring in polygon}
        for i, ring in enumerate(row):
            enclosing_shells = [
                (-a, j)
                for j, a in enumerate(areas)
                if a < 0 < areas[i] and shapes.holds([row[j]], *ring[0])
            ]
            assert shell_by_ring[i] == min(enclosing_shells, default=(0, i))[1]


@given(
    st.lists(rings.map(lambda ring: [ring]), min_size=1), st.sampled_from([2, 10**6])
)
def test_self_intersection_check_matches_brute_force(rows, batch_size):
    with patch.object(crossings, "PAIRS_AT_ONCE", batch_size):
        actual = crossings.crosses_itself(column(rows)).to_pylist()
    assert actual == [
        any(shapes.edges_cross(*pair) for pair in combinations(pairwise(ring), 2))
        for (ring,) in rows
    ]


def test_detects_self_intersection_below_float_precision():
    epsilon = 2.0**-26
    ring = [
        (0.0, 0.0),
        (8 + epsilon, 8.0),
        (0.0, 9.0),
        (8.0, 8 - epsilon),
        (-1.0, 5.0),
        (0.0, 0.0),
    ]
    assert (8 + epsilon) * (8 - epsilon) == 64
    assert crossings.crosses_itself(column([[ring]])).to_pylist() == [True]


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 5), st.integers(0, 5)), st.integers(0, 2), min_size=1
    )
)
def test_outlines_enclose_exactly_their_cells(region_by_cell):
    runs = zip(
        *((region, region, y, x, x) for (x, y), region in region_by_cell.items())
    )
    ((regions, *_, points),) = outlines.trace_block(
        0, 0, *map(pa.array, runs), grid=UNIT_GRID
    )
    for region in set(region_by_cell.values()):
        cells = {cell for cell in region_by_cell if region_by_cell[cell] == region}
        traced_rings = points.filter(regions == region).to_pylist()
        assert shapes.covered_cells(traced_rings, 1) == cells
        assert sum(map(shapes.double_area, traced_rings)) == -2 * len(cells)


@given(
    st.lists(
        st.tuples(half_step_coordinates, half_step_coordinates, st.integers(0, 9))
    ),
    st.lists(points, min_size=1),
)
def test_dominated_sums_use_inclusive_bounds(weighted_points, query_points):
    x, y, weights = np.array(weighted_points).reshape(-1, 3).T
    sums = dominated_sums(
        x, y, weights.astype(np.int64)[:, None], *np.array(query_points).T
    )
    assert sums[:, 0].tolist() == [
        sum(w for a, b, w in weighted_points if a <= px and b <= py)
        for px, py in query_points
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_connected_components_are_labelled_with_min_node_id(edges):
    roots = label_components(30, *np.array(edges, np.int64).reshape(-1, 2).T)
    for component in shapes.find_connected_components(
        range(30), lambda node: [a + b - node for a, b in edges if node in (a, b)]
    ):
        assert set(roots[component]) == {min(component)}
