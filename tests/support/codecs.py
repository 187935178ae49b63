"""Minimal reference readers and writers, implemented from the file format specifications."""

import struct
import zlib
from itertools import accumulate, batched, pairwise


def encode_shp(shapes: list, shape_type: int = 5) -> bytes:
    """Encode a .shp file. Each shape is a list of rings, or None for a null shape."""
    body = b""
    for record_no, rings in enumerate(shapes, 1):
        record = struct.pack("<i", 0)
        if rings is not None:
            offsets = [0, *accumulate(map(len, rings))]
            record = struct.pack(
                f"<i32xii{len(rings)}i",
                shape_type,
                len(rings),
                offsets[-1],
                *offsets[:-1],
            )
            record += b"".join(
                struct.pack("<2d", *point) for ring in rings for point in ring
            )
        body += struct.pack(">ii", record_no, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, shape_type)
        + body
    )


def encode_dbf(**fields: list[str]) -> bytes:
    """Encode a DBF table of text fields."""
    return encode_typed_dbf(
        *((name, "C", [v.encode() for v in values]) for name, values in fields.items())
    )


def encode_typed_dbf(*fields: tuple[str, str, list[bytes]]) -> bytes:
    """Encode a DBF table from (name, type code, values) fields."""
    columns = [values for *_, values in fields]
    rows = [b" " + b"".join(value.ljust(12) for value in row) for row in zip(*columns)]
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), 1 + 12 * len(fields)
    )
    descriptors = (
        struct.pack("<11sc4xB15x", name.encode(), field_type.encode(), 12)
        for name, field_type, _ in fields
    )
    return header + b"".join(descriptors) + b"\r" + b"".join(rows)


def read_shp(content: bytes) -> tuple[int, list] | None:
    """Return the shape type and each record's rings, or None if the file is corrupt."""
    try:
        file_code, n_words = struct.unpack(">i20xi", content[:28])
        if file_code != 9994 or not 100 <= 2 * n_words <= len(content):
            return None
        shapes, remaining = [], content[100 : 2 * n_words]
        while remaining:
            size = 2 * struct.unpack(">i", remaining[4:8])[0]
            (record,), remaining = (
                struct.unpack(f"{size}s", remaining[8 : 8 + size]),
                remaining[8 + size :],
            )
            if struct.unpack("<i", record[:4]) == (0,):
                shapes.append(None)
                continue
            n_rings, n_points = struct.unpack("<ii", record[36:44])
            values = struct.unpack(f"<{n_rings}i{2 * n_points}d", record[44:])
            points = list(batched(values[n_rings:], 2))
            shapes.append(
                [points[a:b] for a, b in pairwise([*values[:n_rings], n_points])]
            )
        return struct.unpack("<i", content[32:36])[0], shapes
    except struct.error:
        return None


def read_dbf(content: bytes) -> dict[str, list[str]] | None:
    """Return each field's trimmed string values, or None if the file is corrupt."""
    if len(content) < 33:
        return None
    n_rows, header_size, record_size = struct.unpack("<IHH", content[4:12])
    if len(content) < header_size + n_rows * record_size:
        return None
    fields, offset = {}, 1
    for desc_pos in range(32, header_size - 1, 32):
        name, size = (
            content[desc_pos : desc_pos + 11].rstrip(b"\0").decode(),
            content[desc_pos + 16],
        )
        positions = (header_size + row * record_size + offset for row in range(n_rows))
        fields[name] = [
            content[pos : pos + size].decode().strip(" ") for pos in positions
        ]
        offset += size
    return fields


def encode_tiff(
    rows: list,
    corner: tuple,
    size: float,
    code="B",
    order="<",
    nodata=255,
    srid=4610,
    tags=None,
) -> bytes:
    """Encode a GeoTIFF with one strip per row.

    `code` is the struct format character of a pixel; `tags` overrides the default TIFF tags.
    """
    strips = [struct.pack(f"{order}{len(row)}{code}", *row) for row in rows]
    body = b"".join(strips)
    entries = {
        256: ("H", [len(rows[0])]),
        257: ("H", [len(rows)]),
        258: ("H", [8 * struct.calcsize(order + code)]),
        259: ("H", [1]),
        273: ("I", [8 + i * len(strips[0]) for i in range(len(rows))]),
        277: ("H", [1]),
        278: ("H", [1]),
        279: ("I", list(map(len, strips))),
        339: ("H", [2 if code.islower() else 1]),
        33550: ("d", [size, size, 0]),
        33922: ("d", [0, 0, 0, *corner, 0]),
        34735: srid and ("H", [1, 1, 0, 1, 2048, 0, 1, srid]),
        42113: nodata is not None and ("B", list(f"{nodata}\0".encode())),
    } | (tags or {})
    directory = []
    for tag, (tag_type, values) in (
        (tag, entry) for tag, entry in entries.items() if entry
    ):
        raw = struct.pack(f"{order}{len(values)}{tag_type}", *values)
        if len(raw) > 4:
            raw, body = struct.pack(order + "I", 8 + len(body)), body + raw
        directory.append(
            struct.pack(
                order + "HHI4s",
                tag,
                {"B": 2, "H": 3, "I": 4, "d": 12}[tag_type],
                len(values),
                raw,
            )
        )
    header = {"<": b"II", ">": b"MM"}[order] + struct.pack(
        order + "HI", 42, 8 + len(body)
    )
    return (
        header
        + body
        + struct.pack(order + "H", len(directory))
        + b"".join(directory)
        + bytes(4)
    )


def read_tiff(content: bytes) -> dict | None:
    """Decode a GeoTIFF, or return None if it is corrupt or unsupported.

    The `pixels` entry is keyed by (column, row) and excludes NoData values.
    """
    try:
        order = {b"II": "<", b"MM": ">"}[content[:2]]
        (ifd_offset,) = struct.unpack_from(order + "I", content, 4)
        tags = {}
        for i in range(struct.unpack_from(order + "H", content, ifd_offset)[0]):
            tag, tag_type, count, offset = struct.unpack_from(
                order + "HHII", content, ifd_offset + 2 + 12 * i
            )
            fmt = order + str(count) + {2: "B", 3: "H", 4: "I", 12: "d"}[tag_type]
            tags[tag] = struct.unpack_from(
                fmt,
                content,
                offset if struct.calcsize(fmt) > 4 else ifd_offset + 10 + 12 * i,
            )
        code = {1: "BHIQ", 2: "bhiq"}[tags[339][0]][[8, 16, 32, 64].index(tags[258][0])]
        (width,), (height,), (size_x, size_y, _) = tags[256], tags[257], tags[33550]
        data = b"".join(
            content[start : start + n] for start, n in zip(tags[273], tags[279])
        )
        values = struct.unpack(f"{order}{width * height}{code}", data)
    except (KeyError, struct.error):
        return None
    if tags[259] != (1,) or tags[277] != (1,) or size_x != size_y:
        return None
    nodata = int(bytes(tags[42113][:-1])) if 42113 in tags else None
    return {
        "size": size_x,
        "shape": (width, height),
        "corner": tags[33922][3:5],
        "srid": {key[0]: key[3] for key in batched(tags.get(34735, ()), 4)}.get(2048),
        "pixels": {
            (i % width, i // width): value
            for i, value in enumerate(values)
            if value != nodata
        },
    }


def read_png(content: bytes) -> dict[tuple[int, int], tuple]:
    """Return the non-transparent pixels of an unfiltered RGBA PNG, keyed by (column, row)."""
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, remaining = {}, content[8:]
    while remaining:
        size = int.from_bytes(remaining[:4])
        assert zlib.crc32(remaining[4 : 8 + size]) == int.from_bytes(
            remaining[8 + size : 12 + size]
        )
        chunks[remaining[4:8]], remaining = (
            remaining[8 : 8 + size],
            remaining[12 + size :],
        )
    width, _, *format_codes = struct.unpack(">II5B", chunks[b"IHDR"])
    assert format_codes == [8, 6, 0, 0, 0] and list(chunks)[-1] == b"IEND"
    scanlines = list(batched(zlib.decompress(chunks[b"IDAT"]), 1 + 4 * width))
    assert not any(line[0] for line in scanlines)
    return {
        (x, y): p[:3]
        for y, line in enumerate(scanlines)
        for x, p in enumerate(batched(line[1:], 4))
        if p[3]
    }


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (data[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
        if data[offset - 1] < 128:
            return value, offset


def _read_packed_varints(data: bytes) -> list[int]:
    values, offset = [], 0
    while offset < len(data):
        value, offset = _read_varint(data, offset)
        values.append(value)
    return values


def _read_message(data: bytes) -> dict[int, list]:
    fields, offset = {}, 0
    while offset < len(data):
        key, offset = _read_varint(data, offset)
        value, offset = _read_varint(data, offset)
        if key & 7 == 2:
            value, offset = data[offset : offset + value], offset + value
        fields.setdefault(key >> 3, []).append(value)
    return fields


def _decode_zigzag(value: int) -> int:
    return value >> 1 ^ -(value & 1)


def _decode_geometry(commands: list[int]) -> list:
    rings, x, y, tokens = [], 0, 0, iter(commands)
    for command in tokens:
        if command == 15:
            rings[-1].append(rings[-1][0])
            continue
        assert command == 9 or command & 7 == 2
        rings += [[]] * (command == 9)
        for _ in range(command >> 3):
            x = x + _decode_zigzag(next(tokens))
            y = y + _decode_zigzag(next(tokens))
            rings[-1].append((x, y))
    return rings


def read_vector_tile(payload: bytes) -> list[tuple[int, int, list]]:
    """Return (id, label, closed rings) per polygon in a tile whose only layer is 'features'."""
    (layer,) = map(_read_message, _read_message(bytes(payload))[3])
    assert (layer[1], layer[15], layer[5], layer[3]) == (
        [b"features"],
        [2],
        [4096],
        [b"label"],
    )
    assert len(set(layer[4])) == len(layer[4])
    features = []
    for feature in map(_read_message, layer[2]):
        key, value = _read_packed_varints(feature[2][0])
        assert (key, feature[3]) == (0, [3])
        feature_id = int.from_bytes(feature[1][0].to_bytes(8), signed=True)
        label = _decode_zigzag(_read_message(layer[4][value])[6][0])
        features.append(
            (feature_id, label, _decode_geometry(_read_packed_varints(feature[4][0])))
        )
    return features
