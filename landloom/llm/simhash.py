"""SimHash fingerprints for lines, and a Hamming-distance self-join using pigeonhole blocking.

Two fingerprints that differ in at most r bits agree in all but r of their blocks (Manku, Jain and
Das Sarma, 2007). Each combination of agreeing blocks defines a hash table, and only fingerprints
with the same key in a table are compared. Larger inputs use more blocks, which lengthens the keys
without changing the resulting pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landloom import batches, runtime
from landloom.kernels import ragged
from landloom.llm import texts

# Target number of unrelated fingerprints per bucket, and of fingerprints sorted per task.
BUCKET_SIZE = 32
SHARD_SIZE = 500_000

_COMPARISONS_AT_ONCE = 1 << 20
_ASCII_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256))
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
# These scripts put no spaces between words, so each character is treated as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def normalise_words(lines: pa.Array) -> texts.Words:
    """Tokenize lines into lowercase words, treating punctuation and symbols as whitespace."""
    lines = pc.utf8_lower(lines)
    data, _ = ragged.unpack(lines)
    # Neither pattern matches ASCII, so check the non-ASCII characters to skip needless passes.
    non_ascii = data[data > 127].tobytes().decode()
    for pattern, replacement in ((_OTHER_PUNCTUATION, " "), (_UNSPACED, r" \0 ")):
        if pc.match_substring_regex(non_ascii, pattern).as_py():
            lines = pc.replace_substring_regex(lines, pattern, replacement)
    data, offsets = ragged.unpack(lines)
    cleaned = np.frombuffer(data.tobytes().translate(_ASCII_TO_WORDS), np.uint8)
    return texts.Words.of(ragged.pack(cleaned, offsets))


def join_words(words: texts.Words) -> pa.Array:
    """Join the words of each line with single spaces."""
    return pc.binary_join(
        ragged.to_list_array(words.per_text, words.values),
        pa.scalar(b" ", pa.large_binary()),
    )


def fingerprints(words: texts.Words) -> np.ndarray:
    """Compute each line's SimHash by bitwise majority vote over its distinct word hashes."""
    hashes, offsets = texts.sort_and_deduplicate(*words.hashes(), words.per_text)
    non_empty = np.flatnonzero(words.per_text)
    starts = offsets[non_empty]
    sizes = np.diff(offsets)[non_empty]

    # A shifted and masked hash acts as two 32-bit counters, so each sum tallies two bit positions.
    simhashes = np.zeros(len(starts), np.uint64)
    counter_mask = np.uint64(1 << 32 | 1)
    for bit in range(32):
        votes = np.add.reduceat(hashes >> bit & counter_mask, starts).view(np.uint32)
        simhashes |= (votes > np.repeat(sizes // 2, 2)).astype(np.uint32).view(
            np.uint64
        ) << bit
    result = np.zeros(len(words.per_text), np.uint64)
    result[non_empty] = simhashes
    return result.view(np.int64)


def table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return the key mask of each hash table, using the fewest blocks that keep buckets small."""
    key_bits = min(math.log2(max(n_fingerprints / BUCKET_SIZE, 1)), 40)
    n_blocks = max(radius + 2, math.ceil(64 * radius / (64 - key_bits)))
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return [
        sum(key_blocks)
        for key_blocks in itertools.combinations(blocks, n_blocks - radius)
    ]


def find_near_neighbours(df: DataFrame, radius: int) -> DataFrame:
    """Return (fingerprint, near) pairs within Hamming distance `radius`.

    `df` is a materialized table of distinct fingerprints. Every fingerprint that has neighbours
    is returned with at least one of them, but not necessarily all.
    """

    def search(masks: np.ndarray, values: np.ndarray) -> tuple:
        values = values[np.argsort(values & masks[-1])]
        match_idx = np.full(len(values), -1)
        # Comparing shifted slices of the sorted array covers normal-sized buckets without a gather.
        for shift in range(1, 2 * BUCKET_SIZE):
            diff_bits = (values[:-shift] ^ values[shift:]).view(np.uint64)
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
            match_idx[matches], match_idx[matches + shift] = matches + shift, matches

        starts, sizes = ragged.groups(values & masks[-1])
        scan_sizes = np.repeat(sizes * (sizes > 2 * BUCKET_SIZE), sizes) * (
            match_idx < 0
        )
        scan_starts = np.repeat(starts, sizes)
        left, right, _ = scan(
            _within(values, radius), scan_starts, scan_starts + scan_sizes, limit=1
        )
        match_idx[left] = right
        return values[match_idx >= 0], values[match_idx[match_idx >= 0]]

    return _search_hash_tables(
        df.select("fingerprint"), radius, search, "fingerprint bigint, near bigint"
    )


def across_components(df: DataFrame, radius: int, limit: int) -> DataFrame:
    """Find node pairs (a, b) from different components within Hamming distance `radius`.

    `df` is a materialized table of (fingerprint, component, node) rows. A row's scan of a hash
    table stops early after `limit` matches and then emits only one of them, with `has_more` set.
    If no scan stops early, the result is complete and each pair is emitted only by the first table
    in which its keys collide. Rows in the same component are never compared.
    """

    def search(masks: np.ndarray, *columns: np.ndarray) -> tuple:
        order = np.lexsort((*columns[:2], columns[0] & masks[-1]))
        values, components, nodes = (column[order] for column in columns)
        keys = values & masks[-1]
        starts, ends = (
            np.repeat(*ragged.groups(*by)) for by in ([keys], [keys, components])
        )
        left, right, has_more = scan(_within(values, radius), starts, ends, limit)

        should_emit = ~has_more[left]
        diff_bits = values[left] ^ values[right]
        for mask in masks[:-1]:
            should_emit &= diff_bits & mask != 0
        matched_rows, first_pair = np.unique(left, return_index=True)
        should_emit[first_pair[has_more[matched_rows]]] = True
        left = left[should_emit]
        right = right[should_emit]
        return nodes[left], nodes[right], has_more[left]

    nodes_df = df.select("fingerprint", "component", "node")
    return _search_hash_tables(
        nodes_df, radius, search, "a bigint, b bigint, has_more boolean"
    )


def _search_hash_tables(
    df: DataFrame, radius: int, search: Callable[..., tuple], output_schema: str
) -> DataFrame:
    """Replicate rows to every hash table, shard them by key, and run `search` on each shard.

    `search` receives the masks of all tables up to and including the current one, followed by the
    shard's columns.
    """
    n_rows, col_names = df.count(), df.columns
    masks = np.array(table_masks(radius, n_rows), np.uint64).view(np.int64)
    tasks_per_table = runtime.get_num_partitions(df.sparkSession) / len(masks)
    n_shards = np.uint64(math.ceil(max(n_rows / SHARD_SIZE, tasks_per_table)))

    def assign_shards(*columns: pa.Array) -> Iterator[tuple]:
        arrays = [column.to_numpy() for column in columns]
        for table, mask in enumerate(masks):
            hashes = texts.mix64((arrays[0] & mask).view(np.uint64))
            shards, *packed = texts.pack_by_destination(hashes % n_shards, *arrays)
            yield np.zeros_like(shards), np.full_like(shards, table), shards, *packed

    def search_shard(table: int, _shard: int, *columns: pa.Array) -> Iterator[tuple]:
        yield search(
            masks[: table + 1],
            *(ragged.unpack(column, np.int64)[0] for column in columns),
        )

    packed_schema = ", ".join(f"{name} binary" for name in col_names)
    sharded_df = batches.flat_map_rows(
        df, assign_shards, col_names, f"table bigint, shard bigint, {packed_schema}"
    )
    return batches.map_groups(
        sharded_df, search_shard, ["table", "shard"], col_names, output_schema
    )


def _within(values: np.ndarray, radius: int) -> Callable[..., np.ndarray]:
    bits = values.view(np.uint64)
    return lambda left, right: np.bitwise_count(bits[left] ^ bits[right]) <= radius


def scan(
    predicate: Callable[..., np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each index i with the range [starts[i], ends[i]) until it has `limit` matches.

    Return the left and right indices of the matching pairs, and whether each scan stopped early.
    """
    cursors = starts.copy()
    n_matches = np.zeros(len(starts), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    active = np.flatnonzero(starts < ends)
    while len(active):
        stride = max(1, min(_COMPARISONS_AT_ONCE // len(active), len(pairs) * limit))
        counts = np.minimum(ends[active] - cursors[active], stride)
        left = np.repeat(active, counts)
        right = ragged.ranges(cursors[active], counts)
        is_match = predicate(left, right) & (left != right)
        pairs.append(np.stack((left[is_match], right[is_match])))
        np.add.at(n_matches, left[is_match], 1)
        cursors[active] += counts
        active = active[(cursors[active] < ends[active]) & (n_matches[active] < limit)]
    return *np.concatenate(pairs, axis=1), cursors < ends
