"""Batches of texts as flat NumPy arrays: their bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landloom import batches
from landloom.kernels import ragged

# Work arrays are many times larger than their texts, so a batch is handled in portions.
CHUNK_BYTES = 1 << 20

# Ranges within a text, each from its start to just before its end.
SPANS_TYPE = "array<struct<start:int,end:int>>"

# Masks for the first 0 to 8 bytes of a little-endian integer.
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(
    texts: pa.Array, budget: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The row numbers and values of consecutive rows of about `budget` bytes. Null is empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for part in ragged.chunk_slices(sizes, budget):
        yield np.arange(part.start, part.stop), texts[part].fill_null("")


def strings(texts: pa.Array) -> list[str]:
    """Texts or their UTF-8 bytes as Python strings, without making an Arrow scalar of each."""
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def map_texts(
    frame: DataFrame,
    kernel: Callable[[pa.Array], tuple],
    outputs: str,
    column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """The `keep` columns and the `outputs`, which `kernel` makes from a portion of `column`."""

    def in_portions(texts: pa.Array) -> Iterator[tuple]:
        return (
            (rows, *kernel(portion)) for rows, portion in iter_chunks(texts, budget)
        )

    return batches.flat_map_rows(frame, in_portions, [column], outputs, keep)


def shared(frame: DataFrame, model: object) -> Broadcast:
    """Send a model of fixed size to the executors of `frame`, once each."""
    batches.ship_package(frame.sparkSession)
    return frame.sparkSession.sparkContext.broadcast(model)


def pack_by_destination(destinations: np.ndarray, *columns: np.ndarray) -> tuple:
    """One row per destination: its number, and its elements of each column as a binary value.

    Shuffling a few bytes as a row of their own would cost several times their size.
    """
    narrow = destinations.astype(np.min_scalar_type(int(destinations.max(initial=0))))
    order = np.argsort(narrow, kind="stable")
    starts, sizes = ragged.groups(narrow[order])
    packed = (ragged.pack(column[order], ragged.offsets(sizes)) for column in columns)
    return narrow[order[starts]].astype(np.int64), *packed


@dataclass(frozen=True)
class Words:
    """The stretches between ASCII white space in a batch of texts."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cuts: np.ndarray | int = 0) -> Words:
        """Split texts without nulls, also before any `cuts`. Places count the batch's bytes."""
        data, bounds = ragged.unpack(texts)
        inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[1:-1] = inside[1:] != inside[:-1]
        is_edge[bounds] = is_edge[cuts] = True
        starts = np.flatnonzero(is_edge[:-1] & inside)
        ends = np.flatnonzero(is_edge[1:] & inside) + 1
        values = ragged.pack(data[inside], ragged.offsets(ends - starts))
        return cls(values, starts, ends, np.diff(np.searchsorted(starts, bounds)))

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """One or two independent 64-bit hashes of every word.

        Up to 16 bytes, a word is fully told by its size and its first and last eight bytes, which
        are mixed as integers for all words at once. Only longer words are digested one by one.
        """
        data, bounds = ragged.unpack(self.values)
        sizes = np.diff(bounds)
        eight_bytes_at = np.ndarray(
            len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        heads = eight_bytes_at[bounds[:-1]] & _PREFIX_MASKS.take(sizes, mode="clip")
        with_tail = np.flatnonzero(sizes > 8)
        long = np.flatnonzero(sizes > 16)
        tails = eight_bytes_at[bounds[with_tail + 1] - 8]
        digested = digests(self.values.take(long))

        def in_lane(lane: int) -> np.ndarray:
            seed_of_size = mix64(np.arange(17, dtype=np.uint64) + (lane << 8))
            found = mix64(heads ^ seed_of_size.take(sizes, mode="clip"))
            found[with_tail] = mix64(found[with_tail] ^ tails)
            found[long] = digested[:, lane]
            return found

        return [in_lane(lane) for lane in range(lanes)]


def digests(values: pa.Array) -> np.ndarray:
    """A 128-bit hash of each binary value, as a row of two 64-bit halves."""
    joined = b"".join(
        map(xxhash.xxh3_128_digest, values.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values in which every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, made by doubling the length that each covers."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def sort_and_deduplicate(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive lists of `sizes` in place. Return their distinct hashes, and new bounds."""
    bounds = ragged.offsets(sizes)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    distinct, _ = ragged.groups(ragged.parent_indices(sizes), hashes)
    return hashes[distinct], np.searchsorted(distinct, bounds)
