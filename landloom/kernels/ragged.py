"""Ragged arrays: variable-length lists stored as flat arrays for vectorized batch processing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts[i]` and have length `sizes[i]`."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def order_by(*keys: np.ndarray) -> np.ndarray:
    """Return the stable sort indices for several integer keys, most significant key first."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    key_mins = [int(key.min()) for key in keys]
    widths = [int(key.max()) - key_min + 1 for key, key_min in zip(keys, key_mins)]
    if math.prod(widths) >= 2**63:
        return np.lexsort(keys[::-1])
    packed = np.zeros(len(keys[0]), np.int64)
    for key, key_min, width in zip(keys, key_mins, widths):
        packed = packed * width + (key.astype(np.int64, copy=False) - key_min)
    return np.argsort(packed, kind="stable")


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each run of consecutive equal keys."""
    is_first = np.zeros(len(keys[0]), bool)
    is_first[:1] = True
    for key in keys:
        is_first[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def chunk_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each exceed `budget` by at most their last item's cost."""
    for start, size in zip(*groups(offsets(costs)[:-1] // budget)):
        yield slice(int(start), int(start + size))


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of `flat` between consecutive `bounds` into one binary value."""
    buffers = [
        bounds.astype(np.int64) * flat.itemsize,
        np.ascontiguousarray(flat).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack(
    values: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack string or binary values into a flat array of `dtype` and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Rings:
    """A batch of rings, stored without their closing vertices. `owner` has one entry per ring."""

    x: np.ndarray
    y: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Rings:
        """Read a column of closed rings, setting each ring's `owner` to its row index."""
        xs, ys = column.flatten().flatten()
        sizes = list_sizes(xs)
        x = xs.flatten().to_numpy()
        y = ys.flatten().to_numpy()
        vertices = ranges(offsets(sizes)[:-1], sizes - 1)
        return cls(
            x[vertices], y[vertices], sizes - 1, parent_indices(list_sizes(column))
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Rings]) -> Rings:
        columns = zip(*((part.x, part.y, part.sizes, part.owner) for part in parts))
        return cls(*map(np.concatenate, columns))

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each ring's first vertex."""
        return offsets(self.sizes)[:-1]

    @cached_property
    def ring(self) -> np.ndarray:
        """The ring index of each vertex."""
        return parent_indices(self.sizes)

    @cached_property
    def following(self) -> np.ndarray:
        """The index of each vertex's successor, wrapping around at the end of its ring."""
        next_idx = np.arange(1, len(self.x) + 1)
        next_idx[self.starts + self.sizes - 1] = self.starts
        return next_idx

    @cached_property
    def closed(self) -> np.ndarray:
        """The vertex indices of all rings, each closed by repeating its first vertex."""
        vertices = ranges(self.starts, self.sizes + 1)
        vertices[offsets(self.sizes + 1)[1:] - 1] = self.starts
        return vertices

    def per_ring(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-vertex values to one per ring."""
        return ufunc.reduceat(values, self.starts)

    def double_areas(self) -> np.ndarray:
        """Return twice each ring's signed area, positive if counter-clockwise with y pointing up."""
        x = self.x - np.repeat(self.x[self.starts], self.sizes)
        y = self.y - np.repeat(self.y[self.starts], self.sizes)
        return self.per_ring(np.add, x * y[self.following] - y * x[self.following])

    def take(self, selection: np.ndarray) -> Rings:
        """Select rings by index array or boolean mask."""
        vertices = ranges(self.starts[selection], self.sizes[selection])
        return Rings(
            self.x[vertices],
            self.y[vertices],
            self.sizes[selection],
            self.owner[selection],
        )

    def thinned(self, vertex_mask: np.ndarray) -> Rings:
        """Filter vertices by `vertex_mask`, dropping rings left with fewer than three."""
        sizes = self.per_ring(np.add, vertex_mask.astype(np.int64))
        is_valid = sizes >= 3
        vertex_mask = vertex_mask & np.repeat(is_valid, self.sizes)
        return Rings(
            self.x[vertex_mask],
            self.y[vertex_mask],
            sizes[is_valid],
            self.owner[is_valid],
        )

    def turned(self, selection: np.ndarray) -> Rings:
        """Return a copy with the selected rings reversed, each keeping its first vertex."""
        vertices = np.arange(len(self.x))
        starts = self.starts[selection]
        tail_sizes = self.sizes[selection] - 1
        tail_idx = ranges(starts + 1, tail_sizes)
        vertices[tail_idx] = (
            np.repeat(2 * starts + tail_sizes + 1, tail_sizes) - tail_idx
        )
        return Rings(self.x[vertices], self.y[vertices], self.sizes, self.owner)

    def to_arrow(self, rings_per_row: np.ndarray) -> pa.Array:
        """Convert to a column of closed rings, stored as coordinate arrays."""
        axes = [
            to_list_array(self.sizes + 1, values[self.closed])
            for values in (self.x, self.y)
        ]
        return to_list_array(
            rings_per_row, pa.StructArray.from_arrays(axes, ["xs", "ys"])
        )

    def to_point_lists(self, rings_per_row: np.ndarray) -> pa.Array:
        """Convert to a column of closed rings, stored as lists of [x, y] points."""
        coordinates = np.column_stack(
            (self.x[self.closed], self.y[self.closed])
        ).ravel()
        points = to_list_array(np.full(len(self.closed), 2), coordinates)
        return to_list_array(rings_per_row, to_list_array(self.sizes + 1, points))
