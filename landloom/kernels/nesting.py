"""Assign polygon holes to their enclosing shells."""

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.ragged import Rings

CROSSINGS_AT_ONCE = 1 << 20


def assign_shells(rings: Rings) -> np.ndarray:
    """Return the index of each ring's shell. A shell maps to its own index.

    A counter-clockwise ring is a hole of the smallest clockwise ring with the same owner that
    contains its first point, with ties broken by lowest index. All other rings are shells.
    """
    areas = rings.double_areas()
    shell_idx = np.arange(len(rings))
    holes = np.flatnonzero(areas > 0)
    candidates = np.flatnonzero((areas < 0) & np.isin(rings.owner, rings.owner[holes]))
    if len(candidates):
        hole_starts = rings.starts[holes]
        point_idx, container_idx = _find_containing_rings(
            rings.take(candidates),
            rings.x[hole_starts],
            rings.y[hole_starts],
            rings.owner[holes],
        )
        container_idx = candidates[container_idx]
        order = np.lexsort((container_idx, -areas[container_idx], point_idx))
        smallest = order[ragged.groups(point_idx[order])[0]]
        shell_idx[holes[point_idx[smallest]]] = container_idx[smallest]
    return shell_idx


def polygon_layout(column: pa.Array) -> pa.Array:
    """Group each row's rings into polygons, as lists of ring indices: the shell, then its holes."""
    rings = Rings.from_arrow(column)
    shell_idx = assign_shells(rings)
    is_hole = shell_idx != np.arange(len(rings))
    order = ragged.order_by(shell_idx, is_hole)
    positions = ragged.ranges(0, ragged.list_sizes(column)).astype(np.int32)
    polygons = ragged.to_list_array(
        ragged.groups(shell_idx[order])[1], positions[order]
    )
    return ragged.to_list_array(
        np.bincount(rings.owner[~is_hole], minlength=len(column)), polygons
    )


def _find_containing_rings(rings: Rings, x, y, owner) -> tuple[np.ndarray, np.ndarray]:
    """Return the (point, ring) index pairs with the same owner and a nonzero winding number.

    Points are sorted by y so that each edge is tested only against the points in its y range.
    This avoids testing every hole against every shell in a multipolygon with many parts.
    """
    unique_y = np.unique(y)
    point_keys = owner * (len(unique_y) + 1) + np.searchsorted(unique_y, y)
    point_order = np.argsort(point_keys)
    vertex_keys = rings.owner[rings.ring] * (len(unique_y) + 1)
    vertex_keys += np.searchsorted(unique_y, rings.y, "right")
    vertex_rank = np.searchsorted(point_keys[point_order], vertex_keys)
    rank_delta = vertex_rank[rings.following] - vertex_rank
    starts = vertex_rank + np.minimum(rank_delta, 0)
    counts = np.abs(rank_delta)

    matches = []
    for chunk in ragged.chunk_slices(rings.per_ring(np.add, counts), CROSSINGS_AT_ONCE):
        edges = ragged.ranges(rings.starts[chunk], rings.sizes[chunk])
        edge_idx = np.repeat(edges, counts[edges])
        point_idx = point_order[ragged.ranges(starts[edges], counts[edges])]
        top = np.where(rank_delta[edge_idx] < 0, edge_idx, rings.following[edge_idx])
        bottom = np.where(rank_delta[edge_idx] < 0, rings.following[edge_idx], edge_idx)
        dx = rings.x[bottom] - rings.x[top]
        dy = rings.y[bottom] - rings.y[top]
        is_west = rings.x[top] + (y[point_idx] - rings.y[top]) * dx / dy <= x[point_idx]
        pairs, pair_idx = np.unique(
            point_idx * len(rings) + rings.ring[edge_idx], return_inverse=True
        )
        matches.append(
            pairs[
                np.bincount(
                    pair_idx, np.sign(rank_delta[edge_idx]) * is_west, len(pairs)
                )
                != 0
            ]
        )
    return np.divmod(np.concatenate(matches), len(rings))
