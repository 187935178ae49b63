"""Conversions between patch rows and dense pixel arrays."""

import numpy as np
from numpy.typing import ArrayLike

from landloom.kernels import ragged

PATCHES_PER_CHUNK = 1 << 14


def burn_patches(
    raster: np.ndarray,
    corner: tuple[int, int],
    px: ArrayLike,
    py: ArrayLike,
    mask: ArrayLike,
    values: ArrayLike,
) -> np.ndarray:
    """Burn each patch row's value into `raster` in place. The raster's origin is cell `corner`."""
    px, py, mask, values = map(np.asarray, (px, py, mask, values))
    for start in range(0, len(mask), PATCHES_PER_CHUNK):
        packed = mask[start : start + PATCHES_PER_CHUNK].astype("<i8").view(np.uint8)
        bit_idx = np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))
        row = start + (bit_idx >> 6)
        cx = px[row] * 8 + (bit_idx & 7)
        cy = py[row] * 8 + (bit_idx >> 3 & 7)
        raster[cy - corner[1], cx - corner[0]] = values[row]
    return raster


def rasterize_classes(
    corner: tuple[int, int], side: int, px, py, mask, codes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes and a square raster of indices into them (-1 for NoData)."""
    classes, class_idx = np.unique(np.asarray(codes), return_inverse=True)
    return classes, burn_patches(
        np.full((side, side), -1, np.int32), corner, px, py, mask, class_idx
    )


def to_patches(
    corner: tuple[int, int], values: np.ndarray, has_data: np.ndarray
) -> tuple:
    """Convert a pixel window whose origin is cell `corner` to (px, py, class_code, mask)."""
    rows, columns = np.nonzero(has_data)
    cx = columns + corner[0]
    cy = rows + corner[1]
    codes = values[rows, columns].astype(np.int64)
    order = ragged.order_by(cy >> 3, cx >> 3, codes)
    cx, cy, codes = cx[order], cy[order], codes[order]
    starts, _ = ragged.groups(cy >> 3, cx >> 3, codes)
    masks = np.bitwise_or.reduceat(np.int64(1) << ((cy & 7) * 8 + (cx & 7)), starts)
    return cx[starts] >> 3, cy[starts] >> 3, codes[starts], masks
