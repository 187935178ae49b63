"""Tests that shared-border simplification introduces no gaps, overlaps or crossings."""

import json
import math
from itertools import combinations, pairwise

import pytest

from landloom import TileScheme
from landloom.operators import layer, simplify
from landloom.queries import layers
from tests.support import shapes
from tests.support.brute_force import group_by_key
from tests.support.made_up import cell_to_point, make_parcel, ring, square


@pytest.fixture(scope="module", params=["sample", "odd"])
def versions(request, spark, data_folders, expected):
    """Return the original and per-level simplified rings, keyed by (feature_id, ring index)."""
    original = {
        (feature[0], i): outline
        for feature in expected[request.param].features
        for i, outline in enumerate(feature[2])
    }
    rows = layers.generalize_shared_borders(
        spark, data_folders[request.param]
    ).collect()
    rings_by_level = group_by_key(
        (row.z, ((row.feature_id, i), list(map(tuple, outline))))
        for row in rows
        for i, outline in enumerate(json.loads(row.rings))
    )
    return original, {z: dict(rings) for z, rings in rings_by_level.items()}


def near(bounds):
    left, bottom, right, top = (
        math.floor(value / (2 * shapes.CELL_SIZE)) for value in bounds
    )
    return [(x, y) for x in range(left, right + 1) for y in range(bottom, top + 1)]


def find_crossing_rings(rings):
    ring_ids_by_edge = group_by_key(
        (tuple(sorted(edge)), ring_id)
        for ring_id, outline in rings.items()
        for edge in pairwise(outline)
    )
    buckets = group_by_key(
        (bucket, edge)
        for edge in ring_ids_by_edge
        for bucket in near(shapes.box([edge]))
    )
    return {
        frozenset((a, b))
        for edges in buckets.values()
        for edge_a, edge_b in combinations(edges, 2)
        if edge_a[0] not in edge_b
        and edge_a[1] not in edge_b
        and shapes.edges_cross(edge_a, edge_b)
        for a in ring_ids_by_edge[edge_a]
        for b in ring_ids_by_edge[edge_b]
    }


def test_all_rings_stay_within_one_pixel_and_keep_orientation(versions):
    original, rings_by_level = versions
    for z, rings in rings_by_level.items():
        assert rings.keys() == original.keys()
        for ring_id, outline in rings.items():
            assert len(set(outline)) >= 3 and set(outline) <= set(original[ring_id])
            for point in set(original[ring_id]) - set(outline):
                assert any(
                    shapes.distance(point, *edge) <= 360 / 2**z / 512 * 1.000001
                    for edge in pairwise(outline)
                )
            if shapes.double_area(outline) * shapes.double_area(original[ring_id]) < 0:
                assert find_crossing_rings({ring_id: original[ring_id]})


def test_coarser_levels_have_fewer_vertices(versions):
    original, rings_by_level = versions
    counts = [
        shapes.vertex_count(list(rings.values()))
        for rings in (*map(rings_by_level.get, (10, 12, 14, 16)), original)
    ]
    assert counts == sorted(counts) and counts[0] < 0.75 * counts[-1]


def test_shared_vertex_is_retained_by_all_rings_or_none(versions):
    original, rings_by_level = versions
    for rings in rings_by_level.values():
        retained_vertices = {point for outline in rings.values() for point in outline}
        assert all(
            set(rings[ring_id]) == retained_vertices.intersection(original[ring_id])
            for ring_id in rings
        )


def test_simplification_adds_no_ring_crossings(versions):
    original, rings_by_level = versions
    original_crossings = find_crossing_rings(original)
    assert (
        find_crossing_rings(rings_by_level[10]) <= original_crossings
        and find_crossing_rings(rings_by_level[14]) <= original_crossings
    )


def test_simplification_preserves_vertex_containment(versions):
    original, rings_by_level = versions
    points_by_bucket = group_by_key(
        (near(p * 2)[0], p)
        for p in {p for outline in rings_by_level[10].values() for p in outline}
    )
    for ring_id, outline in rings_by_level[10].items():
        for point in (
            p
            for bucket in near(shapes.box([original[ring_id]]))
            for p in points_by_bucket.get(bucket, ())
        ):
            assert point in outline or shapes.holds([outline], *point) == shapes.holds(
                [original[ring_id]], *point
            )


@pytest.mark.parametrize(("with_islet", "crowd"), [(False, 99), (True, 99), (True, 2)])
def test_concavity_is_removed_only_if_it_contains_no_feature(table, with_islet, crowd):
    border = [(0, 20), (14, 20), (15, 22), (16, 20), (30, 20)]
    rows = [
        make_parcel(1, "1", [ring((0, 0), (30, 0), *border[::-1])]),
        make_parcel(2, "2", [ring(*border, (30, 40), (0, 40))]),
        *[make_parcel(3, "3", [square(14.8, 20.4, 0.4)])] * with_islet,
    ]
    simplified_df = simplify.simplify_shared_borders(
        layer.get_valid_features(table("parcels", rows)), TileScheme(), [10], crowd
    )
    for row in simplified_df.filter("feature_id < 3").collect():
        assert (tuple(cell_to_point(15, 22)) in zip(*row.rings[0])) == with_islet


def test_dense_ring_simplification_is_independent_of_bucket_size(table):
    angles = [2 * math.pi * i / 4200 for i in range(4200)]
    dense_ring = ring(*((2 + math.cos(angle), 2 + math.sin(angle)) for angle in angles))
    rows = [
        make_parcel(1, "1", [dense_ring]),
        make_parcel(2, "2", [square(2.62, 2.62, 0.03)]),
    ]
    features_df = layer.get_valid_features(table("parcels", rows))
    large_bucket_rows, small_bucket_rows = (
        sorted(
            simplify.simplify_shared_borders(
                features_df, TileScheme(), crowd=bucket_size
            ).collect()
        )
        for bucket_size in (10**6, 50)
    )
    assert large_bucket_rows == small_bucket_rows and all(
        len(row.rings[0].xs) < 40 for row in small_bucket_rows
    )
