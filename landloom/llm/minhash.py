"""Per-batch kernels for shingle sets, MinHash signatures and LSH forest neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.kernels import ragged
from landloom.llm import texts


def shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array plus offsets.

    Only ASCII letters are lowercased. A text with fewer than `width` words produces one shingle, or
    none if it has no words.
    """
    words = texts.Words.of(pc.ascii_lower(strings))
    offsets = ragged.offsets(np.maximum(words.per_text, width))
    padded = np.zeros(offsets[-1], np.uint64)
    (padded[ragged.ranges(offsets[:-1], words.per_text)],) = words.hashes()
    sizes = np.maximum(words.per_text - width + 1, words.per_text > 0)
    shingles = texts.window_hashes(padded, width)[
        ragged.ranges(offsets[:-1], sizes)
    ].view(np.int64)
    return texts.sort_and_deduplicate(shingles, sizes)


def are_similar(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """Return whether each pair of packed shingle sets has Jaccard similarity >= `percent`."""

    def is_similar(a: pa.Scalar, b: pa.Scalar) -> bool:
        combined = np.sort(
            np.frombuffer(a.as_py() + b.as_py(), np.int64), kind="stable"
        )
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= percent * (len(combined) - intersection_size)

    return np.fromiter(map(is_similar, left, right), bool, len(left))


@dataclass(frozen=True)
class Forest:
    """LSH forest configuration (Bawa, Condie and Ganesan, 2005).

    A signature has `trees * min_depth` labels, each one byte of a MinHash. Every tree reads it from
    a different offset, so the trees' root prefixes (the first `min_depth` labels) are independent.
    Two sets with similarity s share no root prefix with probability (1 - s ** min_depth) ** trees:
    3 in a million at 0.8 with the defaults. Lower thresholds need a smaller `min_depth` or more
    trees.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 15
    leaf_size: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.min_depth <= self.max_depth <= self.n_labels and self.trees <= 256
        ):
            raise ValueError(f"{self} has no valid shape")

    @property
    def n_labels(self) -> int:
        return self.trees * self.min_depth

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the packed MinHash signature of each set, or all zeros for an empty set."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        seeds = np.arange(1, self.n_labels + 1, dtype=np.uint64)
        factors = texts.mix64(seeds).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(offsets) - 1, self.n_labels), np.uint64)
        for column, factor in enumerate(factors):
            minhashes[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, factor, permuted), starts
            )
        labels = texts.mix64(minhashes.ravel()).astype(np.uint8)
        return ragged.pack(labels, np.arange(len(offsets)) * self.n_labels)

    def plausible(
        self, left: pa.Array, right: pa.Array, percent: int
    ) -> Iterator[tuple]:
        """Yield the indices and matching label counts of signature pairs that may be similar.

        A pair passes unless its count is over five standard deviations below the mean at `percent`.
        """
        threshold = percent / 100
        min_matches = self.n_labels * threshold - 5 * math.sqrt(
            self.n_labels * threshold * (1 - threshold)
        )
        is_equal = ragged.unpack(left)[0] == ragged.unpack(right)[0]
        n_matches = is_equal.reshape(-1, self.n_labels).sum(axis=1)
        yield np.flatnonzero(n_matches >= min_matches), n_matches[
            n_matches >= min_matches
        ]

    def neighbours(self, paths: pa.Array, nodes: pa.Array) -> Iterator[tuple]:
        """Find candidates in a batch of sorted paths, each a tree index and `max_depth` labels.

        A region is the set of paths under one root prefix. It is split only until its branches hold
        at most `leaf_size` paths. A path's candidates are the later paths in its leaf, and always
        the next path in its region, with which it has its longest common prefix.

        Yield each node that has candidates or lies in an open region, with its candidates and
        region. A region is open if it had to be split or may extend beyond this batch.
        """
        labels = ragged.unpack(paths)[0].reshape(len(paths), -1)
        nodes = nodes.to_numpy()
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        prefix_lengths = np.append(prefix_lengths, -1)
        positions = np.arange(len(nodes))

        n_candidates = np.zeros(len(nodes), np.int64)
        for depth in range(self.max_depth, self.min_depth - 1, -1):
            branch_ends = np.flatnonzero(prefix_lengths < depth)
            sizes = np.diff(branch_ends, prepend=-1)
            fits_leaf = np.repeat(sizes <= self.leaf_size, sizes)
            n_candidates[fits_leaf] = (np.repeat(branch_ends, sizes) - positions)[
                fits_leaf
            ]
        n_candidates = np.maximum(n_candidates, prefix_lengths >= self.min_depth)
        is_open = (
            ~fits_leaf | (positions < sizes[0]) | (positions >= len(nodes) - sizes[-1])
        )

        rows = np.flatnonzero(is_open | (n_candidates > 0))
        regions = np.zeros(len(rows), np.uint64)
        for level in labels[rows, : self.min_depth + 1].T:
            regions = texts.mix64(regions + level + 1)
        candidates = nodes[ragged.ranges(rows + 1, n_candidates[rows])]
        yield (
            rows,
            nodes[rows],
            ragged.to_list_array(n_candidates[rows], candidates),
            pa.array(regions.view(np.int64), mask=~is_open[rows]),
        )
