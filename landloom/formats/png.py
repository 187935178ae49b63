"""Encode and decode 8-bit RGBA PNG images without scanline filtering."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_RGBA = 6


def encode(image: np.ndarray) -> bytes:
    """Encode an RGBA array of shape (height, width, 4) as a PNG."""
    height, width, _ = image.shape
    scanlines = np.pad(image.reshape(height, -1), ((0, 0), (1, 0)))
    chunks = [
        b"IHDR" + struct.pack(">IIBB3x", width, height, 8, _RGBA),
        b"IDAT" + zlib.compress(scanlines.tobytes()),
        b"IEND",
    ]
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def decode(content: bytes) -> np.ndarray:
    """Decode a PNG produced by `encode` into an RGBA array."""
    width, height, size = struct.unpack_from(">8xII9xI", content, len(_SIGNATURE))
    start = content.index(b"IDAT") + 4
    scanlines = np.frombuffer(zlib.decompress(content[start : start + size]), np.uint8)
    return scanlines.reshape(height, -1)[:, 1:].reshape(height, width, 4)
