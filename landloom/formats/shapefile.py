"""Read and write polygon shapefiles: geometry (.shp), index (.shx) and attributes (.dbf)."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.formats.errors import DecodeError
from landloom.kernels import ragged
from landloom.kernels.ragged import Rings

# Format constants: file code, version, header length, and the two supported shape types.
FILE_CODE = 9994
VERSION = 1000
HEADER_BYTES = 100
NULL_SHAPE = 0
POLYGON = 5

# Record header: number and length. Polygon header: shape type, bbox, ring count and point count.
_RECORD_HEADER = struct.Struct(">ii")
_POLYGON_HEADER = np.dtype(
    [("type", "<i4"), ("box", "<f8", 4), ("rings", "<i4"), ("points", "<i4")]
)
_DBF_HEADER = struct.Struct("<4BIHH20x")
_FIELD_DESCRIPTOR = struct.Struct("<11sc4xBB14x")
_INTEGER_WIDTH = len(str(-(2**63)))


@dataclass(frozen=True)
class ShpReader:
    """A .shp reader that indexes each record's ring sizes and the byte offset of its points."""

    content: bytes
    ring_sizes: pa.ListArray
    points_at: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> ShpReader:
        _require(len(content) >= HEADER_BYTES)
        file_code, n_words = struct.unpack_from(">i20xi", content)
        version, shape_type = struct.unpack_from("<ii", content, 28)
        _require(
            (file_code, version) == (FILE_CODE, VERSION),
            HEADER_BYTES <= 2 * n_words <= len(content),
        )
        starts, ends = _record_bounds(content, 2 * n_words)
        if shape_type != POLYGON:
            raise DecodeError("not_polygon")

        int_view = _unaligned_view(content, "<i4")
        has_shape = int_view[starts] != NULL_SHAPE
        header_ends = starts + _POLYGON_HEADER.itemsize
        _require(
            (int_view[starts] == POLYGON)[has_shape], (header_ends <= ends)[has_shape]
        )
        n_rings, n_points = np.zeros((2, len(starts)), np.int64)
        n_rings[has_shape] = int_view[header_ends[has_shape] - 8]
        n_points[has_shape] = int_view[header_ends[has_shape] - 4]
        point_offsets = header_ends + 4 * n_rings
        _require(
            n_rings >= 0,
            n_points >= 0,
            (point_offsets + 16 * n_points <= ends)[has_shape],
        )

        # Only start indices are stored. A ring ends at the next ring or at the end of the record.
        ring_starts = int_view[
            np.repeat(header_ends, n_rings) + 4 * ragged.ranges(0, n_rings)
        ]
        ring_ends = np.roll(ring_starts, -1).astype(np.int64)
        ring_ends[np.cumsum(n_rings)[n_rings > 0] - 1] = n_points[n_rings > 0]
        sizes = ring_ends - ring_starts
        _require(
            sizes >= 0,
            np.bincount(ragged.parent_indices(n_rings), sizes, len(starts)) == n_points,
        )
        return cls(content, ragged.to_list_array(n_rings, sizes), point_offsets)

    def __len__(self) -> int:
        return len(self.points_at)

    def geometries(self, records: slice) -> pa.Array:
        """Return the selected records' geometries exactly as stored. Null shapes become nulls."""
        n_rings = ragged.list_sizes(self.ring_sizes[records])
        sizes = self.ring_sizes[records].flatten().to_numpy()
        n_coords = 2 * np.diff(ragged.offsets(sizes)[ragged.offsets(n_rings)])
        byte_offsets = np.repeat(self.points_at[records], n_coords) + 8 * ragged.ranges(
            0, n_coords
        )
        points = ragged.to_list_array(
            np.full(sizes.sum(), 2), _unaligned_view(self.content, "<f8")[byte_offsets]
        )
        rings = ragged.to_list_array(n_rings, ragged.to_list_array(sizes, points))
        return pa.StructArray.from_arrays(
            [rings], ["rings"], mask=pa.array(n_rings == 0)
        )


def _require(*conditions: bool | np.ndarray) -> None:
    if not all(map(np.all, conditions)):
        raise DecodeError("bad_shp")


def _unaligned_view(content: bytes, dtype: str) -> np.ndarray:
    """Return a view whose element i is the `dtype` value at byte offset i."""
    return np.ndarray(
        len(content) - np.dtype(dtype).itemsize + 1, dtype, content, strides=(1,)
    )


def _record_bounds(content: bytes, file_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Scan the length-prefixed records and return each payload's start and end offsets."""
    bounds = array("q", [HEADER_BYTES])
    while bounds[-1] + _RECORD_HEADER.size <= file_size:
        _, n_words = _RECORD_HEADER.unpack_from(content, bounds[-1])
        if n_words < 2:
            break
        bounds.append(bounds[-1] + _RECORD_HEADER.size + 2 * n_words)
    _require(bounds[-1] == file_size)
    offsets = np.array(bounds)
    return offsets[:-1] + _RECORD_HEADER.size, offsets[1:]


@dataclass(frozen=True)
class DbfReader:
    """A .dbf reader that holds records as rows of bytes, along with each field's byte range.

    If field names are duplicated, the first occurrence is used.
    """

    rows: np.ndarray
    fields: dict[str, slice]
    is_number: dict[str, bool]

    @classmethod
    def parse(cls, content: bytes, encoding: str = "utf-8") -> DbfReader:
        try:
            *_, n_records, header_bytes, row_bytes = _DBF_HEADER.unpack_from(content)
            # Each row starts with a deletion flag byte. A carriage return ends the field list.
            fields, is_number, field_start, offset = {}, {}, 1, _DBF_HEADER.size
            while offset < header_bytes and content[offset : offset + 1] != b"\r":
                raw_name, field_type, width, _ = _FIELD_DESCRIPTOR.unpack_from(
                    content, offset
                )
                name = (
                    raw_name.partition(b"\0")[0].strip(b" ").decode(encoding, "replace")
                )
                fields.setdefault(name, slice(field_start, field_start + width))
                is_number.setdefault(name, field_type in (b"N", b"F"))
                field_start, offset = (
                    field_start + width,
                    offset + _FIELD_DESCRIPTOR.size,
                )
        except struct.error:
            raise DecodeError("bad_dbf") from None
        if (
            offset >= header_bytes
            or field_start > row_bytes
            or header_bytes + n_records * row_bytes > len(content)
        ):
            raise DecodeError("bad_dbf")
        rows = np.frombuffer(content, np.uint8, n_records * row_bytes, header_bytes)
        return cls(rows.reshape(n_records, row_bytes), fields, is_number)

    def __len__(self) -> int:
        return len(self.rows)

    def texts(
        self, field: str, records: slice, encoding: str | None = None
    ) -> list[str | None]:
        """Return a field's trimmed text for the selected records, or None where blank or missing.

        Values that are invalid in `encoding` are also None. Without an encoding, values are
        decoded as UTF-8 and invalid bytes are replaced.
        """

        def decode_value(raw: bytes) -> str | None:
            try:
                return (
                    raw.decode(encoding) if encoding else raw.decode(errors="replace")
                ) or None
            except UnicodeError:
                return None

        values = self.rows[records, self.fields.get(field, slice(0))]
        buffer, width = values.tobytes(), values.shape[1]
        return [
            decode_value(buffer[i * width : (i + 1) * width].strip(b" "))
            for i in range(len(values))
        ]


def parse_cpg_encoding(cpg: bytes | None) -> str:
    """Resolve the encoding name or code page in a .cpg file, falling back to UTF-8."""
    name = (cpg or b"").decode("ascii", "ignore").strip()
    name = re.sub(r"(?i)^(?:iso\W*)?8859\W*", "iso8859-", name)
    name = re.sub(r"(?i)^(?:ansi|oem|windows)?\W*(?=\d+$)", "cp", name)
    try:
        b"a".decode(name, "replace")
    except (LookupError, ValueError):
        return "utf-8"
    return name


def parse(
    shp: bytes, dbf: bytes | None, field: str | None, encoding: str = "utf-8"
) -> tuple[ShpReader, DbfReader]:
    """Parse a shapefile, raising DecodeError if it is invalid or lacks `field` (when given)."""
    if dbf is None:
        raise DecodeError("no_dbf")
    shapes = ShpReader.parse(shp)
    attributes = DbfReader.parse(dbf, encoding)
    if field and field not in attributes.fields:
        raise DecodeError("no_field")
    if len(shapes) != len(attributes):
        raise DecodeError("count_mismatch")
    return shapes, attributes


def encode_records(rings: Rings) -> pa.Array:
    """Encode one polygon record payload for each `rings.owner` group."""
    points = np.column_stack((rings.x[rings.closed], rings.y[rings.closed])).astype(
        "<f8"
    )
    first_ring, n_rings = ragged.groups(rings.owner)
    offsets = ragged.offsets(rings.sizes + 1)
    first_point = offsets[first_ring]

    headers = np.zeros(len(first_ring), _POLYGON_HEADER)
    headers["type"], headers["rings"] = POLYGON, n_rings
    headers["points"] = offsets[first_ring + n_rings] - first_point
    headers["box"] = np.hstack(
        [ufunc.reduceat(points, first_point) for ufunc in (np.minimum, np.maximum)]
    )
    ring_starts = (offsets[:-1] - np.repeat(first_point, n_rings)).astype("<i4")
    return _concat_binary(
        ragged.pack(headers, np.arange(len(headers) + 1)),
        ragged.pack(ring_starts, ragged.offsets(n_rings)),
        ragged.pack(points.ravel(), 2 * ragged.offsets(headers["points"])),
    )


def shp_file_size(n_records, content_bytes):
    """Return the size of a .shp file in bytes, including headers. Accepts numbers or columns."""
    return HEADER_BYTES + _RECORD_HEADER.size * n_records + content_bytes


class ShapefileWriter:
    """A streaming writer for shapefiles with integer fields. Totals must be known up front."""

    def __init__(self, shp: BinaryIO, shx: BinaryIO, dbf: BinaryIO) -> None:
        self._shp, self._shx, self._dbf = shp, shx, dbf
        self.n_records = self.n_rings = self.n_points = self._content_bytes = 0

    def start(
        self,
        fields: Sequence[str],
        n_records: int,
        content_bytes: int,
        bbox: Sequence[float],
    ) -> None:
        """Write the file headers. The date is fixed to keep the output deterministic."""
        for stream, n_bytes in ((self._shp, content_bytes), (self._shx, 0)):
            stream.write(
                struct.pack(">i20xi", FILE_CODE, shp_file_size(n_records, n_bytes) // 2)
            )
            stream.write(struct.pack("<ii4d32x", VERSION, POLYGON, *bbox))
        descriptors = b"".join(
            _FIELD_DESCRIPTOR.pack(name.encode(), b"N", _INTEGER_WIDTH, 0)
            for name in fields
        )
        sizes = (
            n_records,
            _DBF_HEADER.size + len(descriptors) + 1,
            1 + _INTEGER_WIDTH * len(fields),
        )
        self._dbf.write(_DBF_HEADER.pack(3, 100, 1, 1, *sizes) + descriptors + b"\r")

    def add(self, records: pa.Array, *values: np.ndarray) -> None:
        """Append the results of `encode_records`, with an array of values for each field."""
        content, offsets = ragged.unpack(records)
        record_indices = self.n_records + np.arange(len(records))
        n_words = np.diff(offsets) // 2
        word_offsets = (
            shp_file_size(record_indices, self._content_bytes + offsets[:-1]) // 2
        )
        record_headers = (
            np.column_stack((record_indices + 1, n_words)).astype(">i4").ravel()
        )
        with_headers = _concat_binary(
            ragged.pack(record_headers, 2 * np.arange(len(offsets))), records
        )
        self._shp.write(ragged.unpack(with_headers)[0])
        self._shx.write(
            np.column_stack((word_offsets, n_words)).astype(">i4").tobytes()
        )

        encoded_values = np.column_stack(values).astype(f"S{_INTEGER_WIDTH}")
        rows = np.strings.rjust(encoded_values, _INTEGER_WIDTH).view(np.uint8)
        self._dbf.write(np.insert(rows, 0, ord(" "), axis=1).tobytes())

        polygon_headers = content[
            offsets[:-1, None] + np.arange(_POLYGON_HEADER.itemsize)
        ].view(_POLYGON_HEADER)
        self.n_records += len(records)
        self.n_rings += int(polygon_headers["rings"].sum())
        self.n_points += int(polygon_headers["points"].sum())
        self._content_bytes += len(content)

    def finish(self) -> None:
        self._dbf.write(b"\x1a")


def _concat_binary(*parts: pa.Array) -> pa.Array:
    separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join_element_wise(
        *(part.cast(separator.type) for part in parts), separator
    )
