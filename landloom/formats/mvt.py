"""Batch encoding and decoding of polygon tiles in the Mapbox Vector Tile (MVT) 2.1 format.

Each feature's geometry is encoded in the task that clips it, so only compact bytes are shuffled
to the task that assembles its tile.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.kernels import ragged
from landloom.kernels.ragged import Rings
from landloom.kernels.tiling import TilePolygons

LAYER = "features"

FIELDS_PER_CHUNK = 1 << 12
_LARGE_TILE_BYTES = 1 << 20

# Geometry commands, the polygon geometry type, and the protobuf field numbers of each message.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON = 3
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_ID = 1
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_SIGNED = 6


def encode_geometry(shapes: TilePolygons) -> pa.Array:
    """Encode shapes as MVT geometry commands. Shells have positive area and precede their holes."""
    shape_indices = ragged.parent_indices(shapes.sizes)
    ring_offsets = ragged.offsets(shapes.sizes)
    is_reversed = (np.add.reduceat(shapes.areas, ring_offsets[:-1]) < 0)[shape_indices]
    is_hole = (shapes.areas < 0) != is_reversed
    order = ragged.order_by(shape_indices, shapes.shell, is_hole)
    # If rounding collapsed a shell or reversed its winding order, sort its remaining rings last.
    starts, sizes = ragged.groups(shape_indices, shapes.shell[order])
    order = order[
        ragged.order_by(shape_indices, np.repeat(is_hole[order[starts]], sizes))
    ]
    rings = shapes.rings.turned(is_reversed).take(order)

    command_offsets = ragged.offsets(2 * rings.sizes + 3)
    commands = np.empty(command_offsets[-1], np.int64)
    commands[command_offsets[:-1]] = 1 << 3 | _MOVE_TO
    commands[command_offsets[:-1] + 3] = (rings.sizes - 1) << 3 | _LINE_TO
    commands[command_offsets[1:] - 1] = 1 << 3 | _CLOSE_PATH
    coord_indices = 2 * np.arange(len(rings.x)) + 3 * rings.ring + 2
    coord_indices[rings.starts] -= 1
    commands[coord_indices] = _zigzag_encode(
        _delta_encode(rings.x, rings.starts[ring_offsets[:-1]])
    )
    commands[coord_indices + 1] = _zigzag_encode(
        _delta_encode(rings.y, rings.starts[ring_offsets[:-1]])
    )
    return _encode_varints(commands, command_offsets[ring_offsets])


def encode_tiles(parts: list[pa.Array], resolution: int) -> tuple:
    """Encode sorted lists of (feature_id, label, geometry) as (n_features, label_sum, tile).

    `parts` holds consecutive chunks of the same per-tile lists. It is consumed in place, one
    part at a time.
    """
    labels = _distinct_labels(parts)
    *totals, bodies = _encode_parts(parts, labels)
    sizes = pa.array(
        sum(pc.binary_length(body).to_numpy().astype(np.int64) for body in bodies)
    )
    ((_, headers, trailers),) = frame_layers(labels, sizes, resolution)
    bodies[:] = headers, *bodies, trailers
    return *totals, _concat_and_release(bodies)


def encode_features(parts: list[pa.Array]) -> tuple:
    """Like `encode_tiles`, but without the layer header and trailer.

    A row with null geometry only contributes its label to the layer's value table.
    """
    *totals, bodies = _encode_parts(parts, _distinct_labels(parts))
    return *totals, _concat_and_release(bodies)


def _distinct_labels(parts: list[pa.Array]) -> pa.Array:
    """Return the sorted, distinct labels of each feature list."""

    def deduplicate(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs[:, ragged.order_by(*pairs)]
        return pairs[:, ragged.groups(*pairs)[0]]

    tile_label_pairs = (
        np.array(
            [
                ragged.parent_indices(ragged.list_sizes(part)),
                part.flatten().field("label").to_numpy(),
            ]
        )
        for part in parts
    )
    tile_indices, values = deduplicate(
        np.hstack([deduplicate(pairs) for pairs in tile_label_pairs])
    )
    return ragged.to_list_array(np.bincount(tile_indices), values)


def _encode_parts(parts: list[pa.Array], labels: pa.Array) -> tuple:
    counts, sums, bodies = zip(
        *(_encode_part(parts.pop(0), labels) for _ in range(len(parts)))
    )
    return sum(counts), sum(sums), list(bodies)


def _encode_part(features: pa.Array, labels: pa.Array) -> tuple:
    flat_features = features.flatten()
    has_geometry = (
        flat_features.field("geometry").is_valid().to_numpy(zero_copy_only=False)
    )
    tile_indices = ragged.parent_indices(ragged.list_sizes(features))[has_geometry]
    sizes = np.bincount(tile_indices, minlength=len(features))
    ids, values, geometries = flat_features.filter(has_geometry).flatten()

    unique_labels, ranks = np.unique(labels.flatten(), return_inverse=True)
    n_labels = ragged.list_sizes(labels)
    values = values.to_numpy()
    label_indices = np.searchsorted(
        ragged.parent_indices(n_labels) * len(unique_labels) + ranks,
        tile_indices * len(unique_labels) + unique_labels.searchsorted(values),
    )
    messages = _concat_binary(
        _encode_varint_field(_FEATURE_ID, ids.to_numpy()),
        _encode_bytes_field(
            _FEATURE_TAGS,
            _concat_binary(
                b"\0",
                _encode_varints(label_indices - ragged.offsets(n_labels)[tile_indices]),
            ),
        ),
        _encode_varint_field(_FEATURE_TYPE, np.array([_POLYGON]))[0],
        _encode_bytes_field(_FEATURE_GEOMETRY, geometries),
    )
    bodies = pc.binary_join(
        ragged.to_list_array(sizes, _encode_bytes_field(_LAYER_FEATURE, messages)), b""
    )
    return sizes, np.diff(ragged.offsets(values)[ragged.offsets(sizes)]), bodies


def frame_layers(labels: pa.Array, sizes: pa.Array, resolution: int) -> Iterator[tuple]:
    """Yield (row, header, trailer) to wrap `sizes` bytes of features as single-layer tiles."""
    values = _encode_varint_field(
        _VALUE_SIGNED, _zigzag_encode(labels.flatten().to_numpy())
    )
    trailers = _concat_binary(
        _encode_bytes_field(_LAYER_KEY, pa.array(["label"]))[0],
        pc.binary_join(
            ragged.to_list_array(
                ragged.list_sizes(labels), _encode_bytes_field(_LAYER_VALUE, values)
            ),
            b"",
        ),
        _encode_varint_field(_LAYER_EXTENT, np.array([resolution]))[0],
    )
    (layer_prefix,) = _concat_binary(
        _encode_varint_field(_LAYER_VERSION, np.array([2])),
        _encode_bytes_field(_LAYER_NAME, pa.array([LAYER])),
    ).to_pylist()
    layer_sizes = (
        sizes.to_numpy().astype(np.int64)
        + pc.binary_length(trailers).to_numpy()
        + len(layer_prefix)
    )
    headers = _concat_binary(
        bytes([_TILE_LAYER << 3 | 2]), _encode_varints(layer_sizes), layer_prefix
    )
    yield np.arange(len(trailers)), headers, trailers


def decode_features(
    pages: pa.Array, payloads: pa.Array, labels: pa.Array
) -> Iterator[tuple]:
    """Yield (row, id, label, geometry) from whole tiles or from byte ranges of tiles.

    For byte ranges, `labels` supplies the layer's value table.
    """
    for row, (page, payload, tile_labels) in enumerate(zip(pages, payloads, labels)):
        content = payload.as_py()
        fields = _iter_fields(
            content, 0 if page.as_py() else _read_varint(content, 1)[1]
        )
        # The value table follows the features, so buffer them as compact arrays until it is read.
        values, pending = [], []
        for chunk in itertools.batched(fields, FIELDS_PER_CHUNK):
            values += [
                _zigzag_decode(dict(_iter_fields(value))[_VALUE_SIGNED])
                for field, value in chunk
                if field == _LAYER_VALUE
            ]
            features = [
                dict(_iter_fields(value))
                for field, value in chunk
                if field == _LAYER_FEATURE
            ]
            ids = np.array([feature[_FEATURE_ID] for feature in features], np.uint64)
            tags = np.array(
                [_read_varint(feature[_FEATURE_TAGS], 1)[0] for feature in features],
                int,
            )
            geometries = pa.array(
                [feature[_FEATURE_GEOMETRY] for feature in features], pa.binary()
            )
            pending.append((ids.view(np.int64), tags, geometries))
        values = np.array(tile_labels.as_py() or values, np.int64)
        for ids, tags, geometries in pending:
            yield np.full(len(ids), row), ids, values[tags], geometries


def decode_geometry(geometries: pa.Array) -> Rings:
    """Decode the output of `encode_geometry` into rings in integer tile coordinates."""
    encoded = np.frombuffer(b"".join(geometries.to_pylist()), np.uint8).astype(np.int64)
    varint_ends = np.flatnonzero(encoded < 128) + 1
    widths = np.diff(varint_ends, prepend=0)
    commands = np.add.reduceat(
        (encoded & 127) << 7 * ragged.ranges(0, widths), varint_ends - widths
    )
    geometry_offsets = np.searchsorted(
        varint_ends, ragged.offsets(pc.binary_length(geometries).to_numpy()), "right"
    )

    ring_starts, offset = [], 0
    while offset < len(commands):
        ring_starts.append(offset)
        offset += 2 * (int(commands[offset + 3]) >> 3) + 5
    ring_starts = np.array(ring_starts, np.int64)
    sizes = (commands[ring_starts + 3] >> 3) + 1
    geometry_indices = np.searchsorted(geometry_offsets, ring_starts, "right") - 1
    vertex_indices = ragged.ranges(0, sizes)
    coord_indices = (
        np.repeat(ring_starts, sizes) + 2 * vertex_indices + 1 + (vertex_indices > 0)
    )
    vertex_starts, vertex_counts = ragged.groups(np.repeat(geometry_indices, sizes))

    def delta_decode(deltas: np.ndarray) -> np.ndarray:
        prefix_sums = ragged.offsets(deltas)
        return prefix_sums[1:] - np.repeat(prefix_sums[vertex_starts], vertex_counts)

    return Rings(
        *(
            delta_decode(_zigzag_decode(commands[coord_indices + axis]))
            for axis in (0, 1)
        ),
        sizes,
        geometry_indices,
    )


def _iter_fields(message: bytes, offset: int = 0) -> Iterator[tuple[int, int | bytes]]:
    while offset < len(message):
        key = message[offset]
        value, offset = _read_varint(message, offset + 1)
        if key & 7:
            value, offset = message[offset : offset + value], offset + value
        yield key >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _zigzag_decode(values: int | np.ndarray) -> int | np.ndarray:
    return values >> 1 ^ -(values & 1)


def _delta_encode(values: np.ndarray, feature_starts: np.ndarray) -> np.ndarray:
    """Delta-encode coordinates, resetting the cursor to 0 at the start of each feature."""
    deltas = np.diff(values, prepend=0)
    deltas[feature_starts] = values[feature_starts]
    return deltas


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    return values << 1 ^ values >> 63


def _encode_varints(
    values: np.ndarray, group_offsets: np.ndarray | slice = slice(None)
) -> pa.Array:
    """Encode base-128 varints, one element per value or per group delimited by `group_offsets`."""
    unsigned = values.astype(np.uint64)
    max_value = int(unsigned.max(initial=1))
    remaining = unsigned.astype(np.min_scalar_type(max_value))
    digits = np.empty((len(remaining), (max_value.bit_length() + 6) // 7), np.uint8)
    is_used = np.empty(digits.shape, bool)
    sizes = np.zeros(len(remaining), np.uint8)
    has_more = np.ones(len(remaining), bool)
    for byte_index in range(digits.shape[1]):
        is_used[:, byte_index], sizes, has_more = (
            has_more,
            sizes + has_more,
            remaining > 127,
        )
        digits[:, byte_index], remaining = (
            remaining.astype(np.uint8) | has_more.view(np.uint8) << 7,
            remaining >> 7,
        )
    encoded = digits.ravel().compress(is_used.ravel())
    byte_offsets = ragged.offsets(sizes)[group_offsets].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)],
    )


def _concat_binary(*parts) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _concat_and_release(parts: list[pa.Array]) -> pa.Array:
    """Like `_concat_binary`, but consume a large tile's `parts` to avoid two copies in memory."""
    if len(parts[0]) > 1 or sum(part.nbytes for part in parts) < _LARGE_TILE_BYTES:
        return _concat_binary(*parts)
    tile_buffer = bytearray()
    while parts:
        tile_buffer += memoryview(parts.pop(0)[0].as_buffer())
        pa.default_memory_pool().release_unused()
    buffers = np.array([0, len(tile_buffer)], np.int32), tile_buffer
    return pa.Array.from_buffers(pa.binary(), 1, [None, *map(pa.py_buffer, buffers)])


def _encode_varint_field(field: int, values: np.ndarray) -> pa.Array:
    return _concat_binary(bytes([field << 3]), _encode_varints(values))


def _encode_bytes_field(field: int, contents: pa.Array) -> pa.Array:
    sizes = pc.binary_length(contents).to_numpy()
    return _concat_binary(
        bytes([field << 3 | 2]), _encode_varints(sizes), contents.cast(pa.binary())
    )
