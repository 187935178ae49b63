"""Read and write uncompressed, strip-based, single-band integer GeoTIFFs with square pixels."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from enum import IntEnum
from typing import BinaryIO

import numpy as np

from landloom.formats.errors import DecodeError


class Tag(IntEnum):
    """Tag IDs defined by TIFF 6.0 and GeoTIFF."""

    WIDTH = 256
    HEIGHT = 257
    BITS = 258
    COMPRESSION = 259
    PHOTOMETRIC = 262
    STRIP_OFFSETS = 273
    BANDS = 277
    ROWS_PER_STRIP = 278
    STRIP_BYTES = 279
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIEPOINT = 33922
    GEO_KEYS = 34735
    NODATA = 42113


# TIFF field types mapped to struct format characters.
_TYPE_CODES = {1: "B", 2: "s", 3: "H", 4: "I", 11: "f", 12: "d"}
# GeoKey IDs for the model type, raster type (area or point) and geographic coordinate system.
_MODEL_KEY = 1024
_PIXEL_KEY = 1025
_SRID_KEY = 2048
_STRIP_TARGET_BYTES = 1 << 16


@dataclass(frozen=True)
class Image:
    """A raster's pixel rows and georeferencing.

    If `row_at` is set, image row i is `rows[row_at[i]]`. This keeps memory usage within the file
    size when empty rows share a single strip.
    """

    rows: np.ndarray
    west: float
    north: float
    pixel_size: float
    nodata: int | None
    srid: int | None
    row_at: np.ndarray | None = None

    @property
    def shape(self) -> tuple[int, int]:
        return (
            len(self.rows if self.row_at is None else self.row_at),
            self.rows.shape[1],
        )

    @property
    def pixels(self) -> np.ndarray:
        """The dense pixel array, indexed by row and column."""
        return self.rows if self.row_at is None else self.rows[self.row_at]

    def has_data(self, values: np.ndarray) -> np.ndarray:
        return (
            np.ones(values.shape, bool)
            if self.nodata is None
            else values != self.nodata
        )


def choose_pixel_type(codes: np.ndarray) -> tuple[type, int]:
    """Return the smallest pixel dtype that fits `codes`, and a NoData value not among them."""
    used_codes = set(np.unique(codes).tolist())
    for dtype in (np.uint8, np.uint16, np.int32, np.int64):
        low = np.iinfo(dtype).min
        high = np.iinfo(dtype).max
        if (
            low <= min(used_codes)
            and max(used_codes) <= high
            and len(used_codes) <= high - low
        ):
            candidates = range(low, high + 1) if low else range(high, -1, -1)
            return dtype, next(value for value in candidates if value not in used_codes)
    raise ValueError("class codes must fit in 64 bits")


def decode(content: bytes) -> Image:
    """Decode a GeoTIFF, raising `DecodeError` if it is invalid or unsupported."""
    byte_order = {b"II*\0": "<", b"MM\0*": ">"}.get(content[:4])
    if byte_order is None:
        raise DecodeError("not_tiff")
    try:
        tags = _read_tags(content, byte_order)
    except struct.error:
        raise DecodeError("cut_off") from None
    rows, row_offsets = _locate_rows(content, byte_order, tags)

    scale = tags.get(Tag.PIXEL_SCALE, ())
    tiepoint = tags.get(Tag.TIEPOINT, ())
    if (
        len(scale) < 2
        or len(tiepoint) < 6
        or not all(map(math.isfinite, (*scale[:2], *tiepoint[:5])))
    ):
        raise DecodeError("not_located")
    if not 0 < scale[0] == scale[1]:
        raise DecodeError("pixels_not_square")
    geo_keys = tags.get(Tag.GEO_KEYS, ())[4:]
    inline_keys = {
        key: value
        for key, location, value in zip(geo_keys[::4], geo_keys[1::4], geo_keys[3::4])
        if not location
    }
    west = tiepoint[3] - tiepoint[0] * scale[0]
    north = tiepoint[4] + tiepoint[1] * scale[0]
    return Image(
        rows,
        west,
        north,
        scale[0],
        _parse_nodata(tags),
        inline_keys.get(_SRID_KEY),
        row_offsets,
    )


def _read_tags(content: bytes, byte_order: str) -> dict[int, tuple]:
    (ifd_offset,) = struct.unpack_from(byte_order + "I", content, 4)
    (n_tags,) = struct.unpack_from(byte_order + "H", content, ifd_offset)
    if ifd_offset + 6 + 12 * n_tags > len(content):
        raise DecodeError("cut_off")
    tags = {}
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_tags, 12):
        tag, field_type, count, value_offset = struct.unpack_from(
            byte_order + "HHII", content, entry_offset
        )
        type_code = _TYPE_CODES.get(field_type)
        is_type_mismatch = (
            (type_code == "s") != (tag == Tag.NODATA)
            or tag == Tag.GEO_KEYS
            and type_code != "H"
        )
        if type_code and count and not is_type_mismatch:
            layout = struct.Struct(f"{byte_order}{count}{type_code}")
            tags[tag] = layout.unpack_from(
                content, value_offset if layout.size > 4 else entry_offset + 8
            )
    return tags


def _locate_rows(
    content: bytes, byte_order: str, tags: dict[int, tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a strided view whose item i is the row starting at byte i, and each row's offset."""

    def get_int_tag(tag: Tag, default: int) -> int:
        return int(tags.get(tag, (default,))[0])

    width = get_int_tag(Tag.WIDTH, 0)
    height = get_int_tag(Tag.HEIGHT, 0)
    bits = get_int_tag(Tag.BITS, 1)
    dtype_kind = {1: "u", 2: "i"}.get(get_int_tag(Tag.SAMPLE_FORMAT, 1))
    rows_per_strip = get_int_tag(Tag.ROWS_PER_STRIP, height)
    is_supported_layout = (
        get_int_tag(Tag.COMPRESSION, 1) == get_int_tag(Tag.BANDS, 1) == 1
        and Tag.STRIP_OFFSETS in tags
    )
    if not (
        is_supported_layout
        and dtype_kind
        and bits in (8, 16, 32, 64)
        and min(width, height, rows_per_strip) > 0
    ):
        raise DecodeError("unsupported")

    row_bytes = width * bits // 8
    start_rows = range(0, height, rows_per_strip)
    strip_offsets = [
        int(offset) for offset in tags[Tag.STRIP_OFFSETS][: len(start_rows)]
    ]
    strip_sizes = [
        min(rows_per_strip, height - row) * row_bytes
        for row in start_rows[: len(strip_offsets)]
    ]
    has_short_strip = any(
        declared < size
        for declared, size in zip(tags.get(Tag.STRIP_BYTES, ()), strip_sizes)
    )
    in_bounds = all(
        0 <= offset <= len(content) - size
        for offset, size in zip(strip_offsets, strip_sizes)
    )
    if has_short_strip or not in_bounds or len(strip_offsets) < len(start_rows):
        raise DecodeError("cut_off")
    strip_indices, row_in_strip = np.divmod(
        np.arange(height), min(rows_per_strip, height)
    )
    shape = (len(content) - row_bytes + 1, width)
    dtype = f"{byte_order}{dtype_kind}{bits // 8}"
    rows = np.ndarray(shape, dtype, content, strides=(1, bits // 8))
    return rows, np.array(strip_offsets)[strip_indices] + row_in_strip * row_bytes


def _parse_nodata(tags: dict[int, tuple]) -> int | None:
    """Return the NoData value, or None if it is missing or not a valid integer pixel value."""
    try:
        value = Decimal(
            tags.get(Tag.NODATA, (b"",))[0].partition(b"\0")[0].decode("latin-1")
        )
        return int(value) if abs(value) < 2**64 and value == int(value) else None
    except InvalidOperation:
        return None


def encode(image: Image) -> bytes:
    """Encode an image in a geographic coordinate system as a little-endian GeoTIFF."""
    data = _to_little_endian_bytes(image.pixels)
    row_bytes = len(data) // image.shape[0]
    rows_per_strip = max(1, _STRIP_TARGET_BYTES // row_bytes)
    strip_offsets = range(0, len(data), rows_per_strip * row_bytes)
    strip_sizes = [
        min(strip_offsets.step, len(data) - offset) for offset in strip_offsets
    ]
    trailer = _encode_trailer(
        image, image.shape[0], len(data), rows_per_strip, strip_offsets, strip_sizes
    )
    return b"".join((_encode_header(len(data)), data, trailer))


def write_sparse(
    stream: BinaryIO,
    nodata_image: Image,
    height: int,
    n_data_rows: int,
    row_chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> None:
    """Stream a sparse image with `n_data_rows` non-empty rows to a GeoTIFF.

    `row_chunks` yields (row indices, pixels). Each row is written as one strip, and all empty
    rows reference the same strip: the single row of `nodata_image`.
    """
    row_bytes = nodata_image.rows.nbytes
    written_indices = []
    stream.write(
        _encode_header((n_data_rows + 1) * row_bytes)
        + _to_little_endian_bytes(nodata_image.rows)
    )
    for row_indices, pixels in row_chunks:
        stream.write(_to_little_endian_bytes(pixels))
        written_indices.append(row_indices)
    strip_offsets = np.zeros(height, np.int64)
    strip_offsets[np.concatenate(written_indices)] = row_bytes * np.arange(
        1, n_data_rows + 1
    )
    strip_sizes = [row_bytes] * height
    stream.write(
        _encode_trailer(
            nodata_image,
            height,
            (n_data_rows + 1) * row_bytes,
            1,
            strip_offsets.tolist(),
            strip_sizes,
        )
    )


def _to_little_endian_bytes(pixels: np.ndarray) -> bytes:
    return pixels.astype(pixels.dtype.newbyteorder("<"), copy=False).tobytes()


def _encode_header(data_bytes: int) -> bytes:
    return b"II*\0" + struct.pack("<I", 8 + data_bytes + data_bytes % 2)


def _encode_trailer(
    image: Image,
    height: int,
    data_bytes: int,
    rows_per_strip: int,
    strip_offsets: Sequence[int],
    strip_sizes: Sequence[int],
) -> bytes:
    """Encode the image file directory (IFD) and out-of-line tag values that follow the pixels."""
    width, dtype = image.shape[1], image.rows.dtype
    geo_keys = [(_MODEL_KEY, 0, 1, 2), (_PIXEL_KEY, 0, 1, 1)]
    if image.srid is not None:
        geo_keys.append((_SRID_KEY, 0, 1, image.srid))
    tags = {
        Tag.WIDTH: (4, [width]),
        Tag.HEIGHT: (4, [height]),
        Tag.BITS: (3, [8 * dtype.itemsize]),
        Tag.COMPRESSION: (3, [1]),
        Tag.PHOTOMETRIC: (3, [1]),
        Tag.STRIP_OFFSETS: (4, [8 + offset for offset in strip_offsets]),
        Tag.BANDS: (3, [1]),
        Tag.ROWS_PER_STRIP: (4, [rows_per_strip]),
        Tag.STRIP_BYTES: (4, strip_sizes),
        Tag.SAMPLE_FORMAT: (3, [2 if dtype.kind == "i" else 1]),
        Tag.PIXEL_SCALE: (12, [image.pixel_size, image.pixel_size, 0]),
        Tag.TIEPOINT: (12, [0, 0, 0, image.west, image.north, 0]),
        Tag.GEO_KEYS: (3, sum(geo_keys, (1, 1, 0, len(geo_keys)))),
        Tag.NODATA: (2, f"{image.nodata}\0".encode()),
    }

    padding = bytes(data_bytes % 2)
    ifd_offset = 8 + data_bytes + len(padding)
    entries = struct.pack("<H", len(tags))
    overflow = b""
    for tag, (field_type, values) in tags.items():
        raw = (
            values
            if field_type == 2
            else struct.pack(f"<{len(values)}{_TYPE_CODES[field_type]}", *values)
        )
        if len(raw) > 4:
            value_offset = ifd_offset + 6 + 12 * len(tags) + len(overflow)
            raw, overflow = struct.pack("<I", value_offset), overflow + raw
        entries += struct.pack("<HHI4s", tag, field_type, len(values), raw)
    return b"".join((padding, entries, bytes(4), overflow))
