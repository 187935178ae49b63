"""Brute-force reference implementations of polygon geometry operations."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

CELL_SIZE = 0.00017166


def label(code: str | None) -> int | None:
    text = (code or "").strip(" \t\r\n")
    digits = text[1:] if text[:1] in ("+", "-") else text
    return (
        int(text)
        if 1 <= len(digits) <= 9 and set(digits) <= set("0123456789")
        else None
    )


def get_valid_rings(raw_rings: object) -> list | None:
    """Return the geometry's closed, non-degenerate rings, or None if it is invalid."""

    def is_valid_point(p: object) -> bool:
        is_pair = (
            isinstance(p, list | tuple)
            and len(p) > 1
            and all(type(c) in (int, float) for c in p[:2])
        )
        return is_pair and -180 <= p[0] < 180 and -90 < p[1] <= 90

    if not isinstance(raw_rings, list) or not all(
        isinstance(r, list) and all(map(is_valid_point, r)) for r in raw_rings
    ):
        return None
    rings = [[(float(p[0]), float(p[1])) for p in ring] for ring in raw_rings]
    return [
        r if r[0] == r[-1] else [*r, r[0]] for r in rings if len(set(r)) >= 3
    ] or None


def double_area(ring: list) -> float:
    x0, y0 = ring[0]
    return sum(
        (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in pairwise(ring)
    )


def area(rings: list | None) -> float | None:
    return (
        None if rings is None else abs(sum(map(double_area, rings))) / 2 / CELL_SIZE**2
    )


def vertex_count(rings: list | None) -> int | None:
    return None if rings is None else sum(map(len, rings))


def box(rings: list | None) -> tuple:
    points = [point for ring in rings or [] for point in ring]
    return tuple(
        agg((p[axis] for p in points), default=None)
        for agg in (min, max)
        for axis in (0, 1)
    )


def orient_clockwise(rings: list) -> list:
    return [ring[::-1] if double_area(ring) > 0 else ring for ring in rings]


def _crossings(rings: list, y: float) -> list[tuple[float, int]]:
    crossings = []
    for ring in rings:
        for a, b in pairwise(ring):
            top, bottom, direction = (a, b, 1) if a[1] > b[1] else (b, a, -1)
            if top[1] >= y > bottom[1]:
                crossings.append(
                    (
                        top[0]
                        + (y - top[1]) * (bottom[0] - top[0]) / (bottom[1] - top[1]),
                        direction,
                    )
                )
    return crossings


def holds(rings: list, x: float, y: float) -> bool:
    return (
        sum(direction for edge_x, direction in _crossings(rings, y) if edge_x <= x) != 0
    )


def covered_cells(rings: list, cell_size: float = CELL_SIZE) -> set[tuple[int, int]]:
    xmin, ymin, xmax, ymax = box(rings)
    cells = set()
    for cy in range(
        math.floor((90 - ymax) / cell_size), math.floor((90 - ymin) / cell_size) + 1
    ):
        crossings = _crossings(rings, 90 - (cy + 0.5) * cell_size)
        for cx in range(
            math.floor((xmin + 180) / cell_size),
            math.floor((xmax + 180) / cell_size) + 1,
        ):
            if sum(
                direction
                for edge_x, direction in crossings
                if edge_x <= -180 + (cx + 0.5) * cell_size
            ):
                cells.add((cx, cy))
    return cells


def intersection_area(*polygons: list) -> float:
    """Return the intersection area in cells, summed over vertex-free horizontal strips."""
    boxes = [box(rings) for rings in polygons]
    (west, south), (east, north) = (
        [agg(bounds[i] for bounds in boxes) for i in indices]
        for agg, indices in ((max, (0, 1)), (min, (2, 3)))
    )
    if west >= east or south >= north:
        return 0.0
    edges = [
        (
            *sorted((y - south, x - west) for x, y in (a, b)),
            polygon_idx,
            1 if a[1] < b[1] else -1,
        )
        for polygon_idx, rings in enumerate(polygons)
        for ring in rings
        for a, b in pairwise(ring)
        if a[1] != b[1] and min(a[1], b[1]) < north and max(a[1], b[1]) > south
    ]

    def interpolate_x(edge: tuple, y: float) -> float:
        (y1, x1), (y2, x2) = edge[:2]
        return x1 + (y - y1) * (x2 - x1) / (y2 - y1)

    total = 0.0
    vertex_ys = {min(max(y, 0), north - south) for edge in edges for y, _ in edge[:2]}
    for low, high in pairwise(sorted(vertex_ys)):
        active_edges, split_ys = [
            e for e in edges if e[0][0] <= low and e[1][0] >= high
        ], {low, high}
        for (a, b), (c, d) in combinations(
            [(interpolate_x(e, low), interpolate_x(e, high)) for e in active_edges], 2
        ):
            if (a - c) * (b - d) < 0:
                split_ys.add(low + (high - low) * (a - c) / (a - c - (b - d)))
        for start, end in pairwise(sorted(split_ys)):
            winding = [0] * len(polygons)
            crossings = sorted(
                (interpolate_x(e, (start + end) / 2), *e[2:]) for e in active_edges
            )
            for (x, polygon_idx, direction), (next_x, *_) in pairwise(crossings):
                winding[polygon_idx] += direction
                total += all(winding) * (next_x - x) * (end - start)
    return total / CELL_SIZE**2


def clip(ring: list, side: float) -> list:
    """Clip a closed ring to the square from 0 to `side`; return a closed ring or an empty list."""
    for axis, boundary, sign in ((0, 0, 1), (0, side, -1), (1, 0, 1), (1, side, -1)):
        clipped = []
        for a, b in pairwise(ring):
            a_inside = sign * (a[axis] - boundary) >= 0
            b_inside = sign * (b[axis] - boundary) >= 0
            if a_inside:
                clipped.append(a)
            if a_inside != b_inside:
                intercept = a[1 - axis] + (boundary - a[axis]) * (
                    b[1 - axis] - a[1 - axis]
                ) / (b[axis] - a[axis])
                clipped.append((intercept, boundary) if axis else (boundary, intercept))
        ring = clipped + clipped[:1]
    return ring


def get_tile_ranges(bounds: tuple, z: int) -> tuple[range, range]:
    span, (xmin, ymin, xmax, ymax) = 360 / 2**z, bounds
    return (
        range(math.floor((xmin + 180) / span), math.floor((xmax + 180) / span) + 1),
        range(math.floor((90 - ymax) / span), math.floor((90 - ymin) / span) + 1),
    )


def clip_to_tile(rings: list, z: int, tx: int, ty: int) -> list:
    span = 360 / 2**z
    west, north = -180 + tx * span, 90 - ty * span
    clipped = (clip([(x - west, north - y) for x, y in ring], span) for ring in rings)
    return [
        [tuple(math.floor(c / span * 4096 + 0.5) for c in p) for p in ring]
        for ring in clipped
        if ring
    ]


def squared_distance(p, a, b):
    dx = b[0] - a[0]
    dy = b[1] - a[1]
    px = p[0] - a[0]
    py = p[1] - a[1]
    t = 0 if a == b else min(max((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1)
    return (px - t * dx) ** 2 + (py - t * dy) ** 2


def distance(p: tuple, a: tuple, b: tuple) -> float:
    return math.sqrt(squared_distance(p, a, b))


def thinned(line: list, tolerance: float) -> list:
    """Simplify with Douglas-Peucker, resolving farthest-point near-ties in exact arithmetic."""

    def exact_squared_distance(i: int) -> Fraction:
        return squared_distance(
            *([*map(Fraction, p)] for p in (line[i], line[0], line[-1]))
        )

    distances = [distance(point, line[0], line[-1]) for point in line]
    if (max_distance := max(distances)) <= tolerance:
        return [line[0], line[-1]]
    candidates = [i for i, d in enumerate(distances) if math.isclose(d, max_distance)]
    split_idx = (
        max(candidates, key=exact_squared_distance)
        if len(candidates) > 1
        else candidates[0]
    )
    return thinned(line[: split_idx + 1], tolerance)[:-1] + thinned(
        line[split_idx:], tolerance
    )


def edges_cross(e: tuple, f: tuple) -> bool:
    """Return whether two edges cross at a point interior to both, using exact arithmetic."""

    def orientation(edge: tuple, point: tuple) -> Fraction:
        (ax, ay), (bx, by), (px, py) = (map(Fraction, p) for p in (*edge, point))
        return (bx - ax) * (py - ay) - (by - ay) * (px - ax)

    boxes_disjoint = any(
        max(a[0][i], a[1][i]) < min(b[0][i], b[1][i])
        for a, b in ((e, f), (f, e))
        for i in (0, 1)
    )
    return (
        not boxes_disjoint
        and orientation(e, f[0]) * orientation(e, f[1]) < 0
        and orientation(f, e[0]) * orientation(f, e[1]) < 0
    )


def find_connected_components(nodes, get_neighbours) -> list[list]:
    """Find the connected components of a graph using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component += discovered
        components.append(component)
    return components
