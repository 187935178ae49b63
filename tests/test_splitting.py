"""Tests for splitting a layer by district, using slab decomposition for reference areas."""

import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.kernels import intersection
from landloom.queries import layers
from tests.support import made_up, shapes
from tests.support.shapes import CELL_SIZE

# A small lattice makes shared vertices, shared edges and self-intersections common.
corners = st.tuples(st.integers(0, 6), st.integers(0, 6))
geometries = st.lists(
    st.lists(corners, min_size=3, max_size=7, unique=True), min_size=1, max_size=3
)


def column(geometries):
    return pa.array(
        [
            [dict(zip(("xs", "ys"), zip(*ring))) for ring in rings]
            for rings in geometries
        ]
    )


def signed_area(rings):
    return -sum(map(shapes.double_area, rings)) / 2 / CELL_SIZE**2


def approx_area(area):
    return pytest.approx(area, rel=1e-7, abs=1e-7)


@settings(max_examples=300)
@given(st.lists(st.tuples(geometries, geometries), min_size=1, max_size=3))
def test_intersection_rings_enclose_exactly_the_overlap(lattice_pairs):
    pairs = [
        [[made_up.ring(*ring) for ring in rings] for rings in pair]
        for pair in lattice_pairs
    ]
    ((_, overlap_areas, subject_areas, intersections),) = intersection.intersect(
        *map(column, zip(*pairs))
    )
    for (subject, clip), area, subject_area, geometry in zip(
        pairs, overlap_areas, subject_areas, intersections.to_pylist()
    ):
        rings, expected_area = [
            list(zip(*ring.values())) for ring in geometry
        ], shapes.intersection_area(subject, clip)
        assert subject_area / CELL_SIZE**2 == approx_area(
            shapes.intersection_area(subject)
        )
        assert area / CELL_SIZE**2 == approx_area(expected_area) and signed_area(
            rings
        ) == approx_area(expected_area)
        assert not rings or shapes.intersection_area(
            rings, subject, clip
        ) == approx_area(expected_area)


@pytest.mark.parametrize("data_set", ["sample", "odd", "empty"])
def test_split_areas_match_reference(spark, data_folders, expected, data_set):
    rows = layers.split_layer_by_district(spark, data_folders[data_set]).collect()
    areas_by_key = {row[:3]: row[3:] for row in rows}
    assert len(areas_by_key) == len(rows)
    for district in expected[data_set].rows("districts"):
        border = shapes.get_valid_rings((district["geom"] or {}).get("rings"))
        west, south, east, north = shapes.box(border)
        for feature_id, label, rings in expected[data_set].features if border else ():
            xs, ys = zip(*(point for ring in rings for point in ring))
            if (
                min(xs) < east
                and max(xs) > west
                and min(ys) < north
                and max(ys) > south
            ):
                area, feature_area = areas_by_key.pop(
                    (district["district_id"], feature_id, label), (0, None)
                )
                assert area == approx_area(shapes.intersection_area(rings, border))
                assert feature_area is None or feature_area == approx_area(
                    shapes.intersection_area(rings)
                )
    assert not areas_by_key
