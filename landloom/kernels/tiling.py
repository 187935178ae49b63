"""Clip polygons to their requested tiles and quantize them to integer tile coordinates."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from landloom.kernels import ragged
from landloom.kernels.clipping import VERTICES_PER_CHUNK, ClippedRings
from landloom.kernels.nesting import assign_shells
from landloom.kernels.ragged import Rings
from landloom.model import TileScheme


@dataclass(frozen=True)
class TilePolygons:
    """Clipped polygons, one per (feature, tile) pair, with their rings stored contiguously.

    `sizes` is the ring count of each shape and `areas` is twice each ring's signed area. Rings
    clipped from the same shell or its holes share a `shell` value.
    """

    rings: Rings
    sizes: np.ndarray
    areas: np.ndarray
    shell: np.ndarray


def cut_to_tiles(
    column: pa.Array,
    tiles: pa.Array,
    scheme: TileScheme,
    encode: Callable[[TilePolygons], pa.Array],
) -> Iterator[tuple]:
    """Yield (row, z, tx, ty, double_area, encoded shape) per requested tile where a row is visible.

    Tile ids in `tiles` are packed as z << 48 | tx << 24 | ty.
    """
    rings = Rings.from_arrow(column)
    costs = np.bincount(rings.owner, rings.sizes).astype(
        np.int64
    ) + 4 * ragged.list_sizes(tiles)
    for chunk in ragged.chunk_slices(costs, VERTICES_PER_CHUNK):
        for row, *fields in _traverse_pyramid(
            Rings.from_arrow(column[chunk]), tiles[chunk], scheme, encode
        ):
            yield row + chunk.start, *fields


def point_lists(shapes: TilePolygons) -> pa.Array:
    """Encode shapes as closed rings of [x, y] points."""
    return shapes.rings.to_point_lists(shapes.sizes)


def _pack_tile_key(row: np.ndarray, tx: np.ndarray, ty: np.ndarray) -> np.ndarray:
    return row << 46 | tx << 23 | ty


def _traverse_pyramid(
    rings: Rings, tiles: pa.Array, scheme: TileScheme, encode: Callable
) -> Iterator[tuple]:
    tile_ids, row = tiles.flatten().to_numpy(), ragged.parent_indices(
        ragged.list_sizes(tiles)
    )
    zoom, tx, ty = tile_ids >> 48, tile_ids >> 24 & 0xFFFFFF, tile_ids & 0xFFFFFF
    shell_idx = assign_shells(rings)

    # Use coordinates relative to each ring's first vertex so repeated clipping keeps precision.
    x0 = rings.x[rings.starts]
    y0 = rings.y[rings.starts]
    local_rings = Rings(
        rings.x - x0[rings.ring], y0[rings.ring] - rings.y, rings.sizes, rings.owner
    )
    origin = np.array([scheme.west - x0, y0 - scheme.north])
    clipped = ClippedRings.within(
        local_rings, np.zeros((2, len(rings)), np.int64), origin, scheme.root_span
    )

    for z in range(zoom.max() + 1):
        if z:
            clipped = clipped.quartered()
        # Prune branches that contain no requested tile, and emit only the requested tiles.
        ancestor_keys = _pack_tile_key(row, tx >> (zoom - z), ty >> (zoom - z))
        keys = _pack_tile_key(rings.owner[clipped.rings.owner], *clipped.square)
        is_needed = _isin_sorted(keys, ancestor_keys)
        clipped = clipped.take(is_needed)
        requested = clipped.take(
            _isin_sorted(keys[is_needed], ancestor_keys[zoom == z])
        )
        row, zoom, tx, ty = (values[zoom > z] for values in (row, zoom, tx, ty))

        (owner, x, y), double_area, shapes = _build_tile_polygons(
            requested, rings.owner, shell_idx, scheme.resolution
        )
        if len(owner):
            yield owner, np.full(len(owner), z), x, y, double_area, encode(shapes)


def _build_tile_polygons(
    clipped: ClippedRings, row: np.ndarray, shell_idx: np.ndarray, resolution: int
) -> tuple:
    """Quantize clipped rings and group them by row and tile.

    `row` and `shell_idx` describe the original, unclipped rings. Returns the (row, tx, ty) key,
    doubled area and rings of each shape with nonzero area.
    """
    quantized = _quantize(clipped, resolution)
    source_ring = clipped.rings.owner[quantized.owner]
    areas = quantized.double_areas()
    group_keys = np.vstack((row[source_ring], clipped.square[:, quantized.owner]))
    order = ragged.order_by(*group_keys, source_ring)
    order = order[areas[order] != 0]

    starts, sizes = ragged.groups(*group_keys[:, order])
    total_areas = np.add.reduceat(areas[order], starts)
    is_visible = total_areas != 0
    ring_idx = order[np.repeat(is_visible, sizes)]
    shapes = TilePolygons(
        quantized.take(ring_idx),
        sizes[is_visible],
        areas[ring_idx],
        shell_idx[source_ring[ring_idx]],
    )
    return (
        group_keys[:, order[starts[is_visible]]],
        np.abs(total_areas[is_visible]),
        shapes,
    )


def _isin_sorted(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    lookup_keys = np.append(np.sort(lookup_keys), np.iinfo(np.int64).max)
    return lookup_keys[np.searchsorted(lookup_keys, keys)] == keys


def _quantize(clipped: ClippedRings, resolution: int) -> Rings:
    """Round rings to integer tile coordinates and drop consecutive duplicate vertices.

    Each output ring's `owner` is its index in `clipped`.
    """
    rings = clipped.rings
    corners = clipped.origin[:, rings.owner] + clipped.square * clipped.side
    x, y = (
        np.floor(
            (values - np.repeat(corner, rings.sizes)) / clipped.side * resolution + 0.5
        )
        for values, corner in zip((rings.x, rings.y), corners)
    )
    differs_from_next = (x != x[rings.following]) | (y != y[rings.following])
    quantized = Rings(
        x.astype(np.int64), y.astype(np.int64), rings.sizes, np.arange(len(rings))
    )
    return quantized.thinned(differs_from_next)
