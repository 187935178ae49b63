"""Edit-distance similarity of two texts, optimised for near-duplicates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np

from landloom.kernels import ragged

# Below this many pairs, scalar comparison is faster than the vectorised path.
MIN_SIDE_BY_SIDE = 8

_CHARACTERS_AT_ONCE = 1 << 22
# Longer texts are first aligned on common substrings, which resolves most near-duplicates.
_WORTH_ALIGNING = 1024
_ANCHOR = 16
_ANCHOR_SHIFTS = (0, -16, 16, -48, 48)
_PIECE = 4
_LOW_BITS = np.array([2**n - 1 for n in range(65)], np.uint64)


def are_similar(a: str, b: str, percent: int) -> bool:
    """Return whether the edit distance is at most (100 - `percent`)% of the longer length."""
    max_edits = max(len(a), len(b)) * (100 - percent) // 100
    if abs(len(a) - len(b)) > max_edits:
        return False
    if _upper_bound(a, b) <= max_edits:
        return True
    return (
        _count_unmatched_segments(a, b, max_edits) <= max_edits
        and distance(a, b) <= max_edits
    )


def are_similar_batch(left: list[str], right: list[str], percent: int) -> np.ndarray:
    """Evaluate `are_similar` for a batch of pairs using vectorised comparisons."""
    pairs = [
        (a, b) if len(a) <= len(b) else (b, a) for a, b in zip(left, right, strict=True)
    ]
    lengths = np.array([len(longer) for _, longer in pairs], np.int64)
    max_edits = lengths * (100 - percent) // 100
    is_similar = np.zeros(len(pairs), bool)
    for row in np.flatnonzero(lengths > _WORTH_ALIGNING).tolist():
        is_similar[row] = _upper_bound(*pairs[row]) <= max_edits[row]
    pending = np.flatnonzero(~is_similar)
    pending = pending[np.argsort(lengths[pending])]
    for chunk in ragged.chunk_slices(lengths[pending] + 512, _CHARACTERS_AT_ONCE):
        rows = pending[chunk]
        batch = [pairs[row] for row in rows.tolist()]
        is_similar[rows], unresolved = _within_edit_distance(
            *zip(*batch), max_edits[rows]
        )
        is_similar[rows[unresolved]] = [
            are_similar(*batch[idx], percent) for idx in unresolved
        ]
    return is_similar


def distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    shorter, longer = sorted(_strip_common_affixes(a, b), key=len)
    match_masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(longer):
        match_masks[char] |= 1 << pos
    full_mask = (1 << len(longer)) - 1
    v_pos, v_neg = full_mask, 0
    for char in shorter:
        eq = match_masks[char] | v_neg
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos | eq) & full_mask
        h_pos = (v_neg | (diag_zero | v_pos) ^ full_mask) << 1 | 1
        v_pos = ((v_pos & diag_zero) << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos
    return len(shorter) + v_pos.bit_count() - v_neg.bit_count()


def _within_edit_distance(
    shorter: tuple[str, ...], longer: tuple[str, ...], max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the pairs within `max_edits`, and the indices of the few left unresolved.

    Each DP matrix is split into 64x64 tiles. Each step computes one antidiagonal of tiles for all
    pairs, limited to the band that `max_edits` allows (Ukkonen, 1985). The shorter text is
    left-padded with rows that count down to zero, and both texts get the same suffix. The distance
    is therefore the last cell of the main diagonal. That diagonal is non-decreasing, so a pair is
    pruned as soon as it exceeds `max_edits` there.
    """
    lengths = np.array(list(map(len, longer)))
    length_diff = lengths - np.array(list(map(len, shorter)))
    n_blocks = lengths // 64 + 1
    a = _blocks(map(str.rjust, shorter, lengths.tolist()), n_blocks)
    b = _blocks(longer, n_blocks)
    offsets = ragged.offsets(n_blocks)
    tables = _build_nibble_tables(a, int(max(a.max(), b.max())))
    upper_band = ((max_edits - length_diff) // 2 + 63) // 64
    lower_band = ((max_edits + length_diff) // 2 + 63) // 64

    # Bit vectors of the +1 and -1 deltas along the last computed edge of each tile row and column.
    n_padded = np.clip(
        np.repeat(length_diff, n_blocks) - 64 * ragged.ranges(0, n_blocks), 0, 64
    )
    vertical = np.stack((~_LOW_BITS[n_padded], _LOW_BITS[n_padded]))
    horizontal = np.repeat(_LOW_BITS[[64, 0], None], len(b), axis=1)

    diag_cost, step = length_diff.copy(), 0
    active = np.flatnonzero(diag_cost <= max_edits)
    while len(active) >= MIN_SIDE_BY_SIDE:
        last_row = np.minimum(n_blocks[active] - 1, step)
        first_row = np.maximum((step - upper_band[active] + 1) // 2, step - last_row)
        counts = np.maximum(
            np.minimum((step + lower_band[active]) // 2, last_row) - first_row + 1, 0
        )
        rows = ragged.ranges(offsets[active] + first_row, counts)
        columns = np.repeat(2 * offsets[active] + step, counts) - rows
        top_deltas = horizontal.take(columns, 1)
        masks = _iter_match_masks(tables, rows, b[columns])
        right_deltas, horizontal[:, columns] = _compute_tile_deltas(
            masks, *vertical.take(rows, 1), *top_deltas
        )
        vertical[:, rows] = right_deltas
        if step % 2 == 0:
            increments, decrements = np.bitwise_count(top_deltas) + np.bitwise_count(
                right_deltas
            )
            diag_cost[active] += (increments.astype(np.int64) - decrements)[
                rows == columns
            ]
            has_more = n_blocks[active] > step // 2 + 1
            active = active[has_more & (diag_cost[active] <= max_edits[active])]
        step += 1
    return diag_cost <= max_edits, active


def _blocks(texts: Iterable[str], n_blocks: np.ndarray) -> np.ndarray:
    """Encode texts as rows of 64 code points, right-padding each text to its `n_blocks` rows."""
    joined = "".join(map(str.ljust, texts, (64 * n_blocks).tolist()))
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points.astype(np.min_scalar_type(code_points.max())).reshape(-1, 64)


def _build_nibble_tables(
    blocks: np.ndarray, max_code_point: int
) -> dict[int, np.ndarray]:
    """Build one lookup table per code point nibble, mapping (block, value) to a position mask."""
    tables = {}
    for shift in range(0, max_code_point.bit_length(), 4):
        nibbles = blocks.ravel() >> shift & 15
        masks = (
            np.packbits(nibbles == value, bitorder="little") for value in range(16)
        )
        tables[shift] = np.column_stack([bits.view("<u8") for bits in masks]).ravel()
    return tables


def _iter_match_masks(
    tables: dict[int, np.ndarray], rows: np.ndarray, b: np.ndarray
) -> Iterator:
    """For each of the 64 positions in blocks `b`, yield match masks against blocks at `rows`."""
    offsets = 16 * rows
    for chunk in np.split(b.T.copy(), 8):
        masks = (
            table.take(offsets + (chunk >> shift & 15))
            for shift, table in tables.items()
        )
        yield from reduce(np.bitwise_and, masks)


def _compute_tile_deltas(
    masks: Iterator,
    v_pos: np.ndarray,
    v_neg: np.ndarray,
    edge_pos: np.ndarray,
    edge_neg: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each tile's right and bottom edge deltas from its left and top edge deltas."""
    one = np.array(1, np.uint64)
    high_bit = np.array(1 << 63, np.uint64)
    for eq in masks:
        neg_carry = edge_neg & one
        eq = eq | v_neg | neg_carry
        diag_zero = ((eq & v_pos) + v_pos) ^ v_pos | eq
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        h_pos_shifted = h_pos << one | edge_pos & one
        h_neg_shifted = h_neg << one | neg_carry
        edge_pos = edge_pos >> one | h_pos & high_bit
        edge_neg = edge_neg >> one | h_neg & high_bit
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = diag_zero & h_pos_shifted
    return np.stack((v_pos, v_neg)), np.stack((edge_pos, edge_neg))


def _count_unmatched_segments(a: str, b: str, max_edits: int) -> int:
    """Count segments of `a` with no match in the `max_edits` band of `b`. Each costs an edit."""
    back = (max_edits + len(a) - len(b)) // 2
    ahead = (max_edits + len(b) - len(a)) // 2 + _PIECE
    starts = range(0, len(a), _PIECE)
    return sum(
        a[pos : pos + _PIECE] not in b[max(pos - back, 0) : pos + ahead]
        for pos in starts
    )


def _upper_bound(a: str, b: str) -> int:
    """Return an edit distance upper bound by recursively splitting at common substrings."""
    a, b = _strip_common_affixes(a, b)
    for shift in _ANCHOR_SHIFTS:
        if len(a) <= 2 * _ANCHOR + 2 * abs(shift):
            break
        split_a = len(a) // 2 + shift
        anchor, expected = a[split_a : split_a + _ANCHOR], split_a * len(b) // len(a)
        matches = {b.find(anchor, expected), b.rfind(anchor, 0, expected + _ANCHOR)} - {
            -1
        }
        if matches:
            split_b = min(matches, key=lambda pos: abs(pos - expected))
            return _upper_bound(a[:split_a], b[:split_b]) + _upper_bound(
                a[split_a:], b[split_b:]
            )
    return max(len(a), len(b))


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    for _ in range(2):
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (
                (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
            )
        a, b = a[low:][::-1], b[low:][::-1]
    return a, b
