"""Vectorized byte-pair encoding (BPE) merges for a batch of words, on flat symbol arrays."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from landloom.kernels import ragged

# Each round merges one pair per word, so the cost is quadratic in word length. Words longer than
# this use a heap instead, which applies the same merges in the same order.
LONGEST_WORD = 512

_SYMBOL_BITS = 32


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules sorted by `keys`. The last entry is a sentinel for unmergeable pairs."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: dict[tuple[int, int], tuple[int, int]]) -> MergeTable:
        """Build a table from (left, right) -> (rank, merged symbol). Lower ranks merge first."""
        rows = sorted(
            (left << _SYMBOL_BITS | right, *rule)
            for (left, right), rule in rules.items()
        )
        return cls(*np.array([*rows, (2**63 - 1, 2**31 - 1, -1)], np.int64).T.copy())

    @property
    def none(self) -> int:
        """The index of the sentinel entry for unmergeable pairs."""
        return len(self.keys) - 1

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each symbol pair, or `none` if it has no merge rule."""
        pair_keys = left << _SYMBOL_BITS | right
        indices = np.searchsorted(self.keys, pair_keys)
        return np.where(self.keys[indices] == pair_keys, indices, self.none)


def merge_words(
    symbols: np.ndarray, sizes: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge within each word until no mergeable pair remains. Return the new symbols and sizes."""
    word_ids = ragged.parent_indices(sizes)
    offsets = ragged.offsets(sizes)
    is_long = sizes > LONGEST_WORD
    in_short_word = ~is_long[word_ids]
    results = _merge_in_rounds(symbols[in_short_word], word_ids[in_short_word], merges)
    if is_long.any():
        rules = dict(
            zip(
                merges.keys.tolist(),
                zip(merges.ranks.tolist(), merges.results.tolist()),
            )
        )
        for word in np.flatnonzero(is_long):
            merged = _merge_from_heap(
                symbols[offsets[word] : offsets[word + 1]].tolist(), rules
            )
            results.append((np.array(merged), np.full(len(merged), word)))
    symbols, word_ids = map(np.concatenate, zip(*results))
    return symbols[np.argsort(word_ids, kind="stable")], np.bincount(
        word_ids, minlength=len(sizes)
    )


def _merge_in_rounds(
    symbols: np.ndarray, word_ids: np.ndarray, merges: MergeTable
) -> list[tuple]:
    """Merge the lowest-ranked pair of every word in each round, choosing the leftmost on a tie."""

    def lookup_rules(positions: np.ndarray) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        same_word = (word_ids[positions] == word_ids[next_positions]) & (
            next_positions > positions
        )
        return np.where(
            same_word,
            merges.find(symbols[positions], symbols[next_positions]),
            merges.none,
        )

    results = [(symbols[:0], word_ids[:0])]
    rule_ids = lookup_rules(np.arange(len(symbols)))
    while len(symbols):
        starts, sizes = ragged.groups(word_ids)
        priorities = merges.ranks[rule_ids] << 32 | np.arange(len(rule_ids))
        best_pos = np.minimum.reduceat(priorities, starts) & 0xFFFFFFFF
        can_merge = rule_ids[best_pos] != merges.none
        is_active = np.repeat(can_merge, sizes)
        results.append((symbols[~is_active], word_ids[~is_active]))

        best_pos = best_pos[can_merge]
        symbols[best_pos] = merges.results[rule_ids[best_pos]]
        is_active[best_pos + 1] = False
        symbols, word_ids, rule_ids = (
            symbols[is_active],
            word_ids[is_active],
            rule_ids[is_active],
        )

        merged_pos = (
            best_pos - starts[can_merge] + ragged.offsets(sizes[can_merge] - 1)[:-1]
        )
        changed_pos = np.concatenate((np.maximum(merged_pos - 1, 0), merged_pos))
        rule_ids[changed_pos] = lookup_rules(changed_pos)
    return results


def _merge_from_heap(
    symbols: list[int], rules: dict[int, tuple[int, int]]
) -> list[int]:
    end = len(symbols)
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    heap = []

    def push_candidate(pos: int) -> None:
        if pos >= 0 and next_pos[pos] < end:
            pair = symbols[pos], symbols[next_pos[pos]]
            if rule := rules.get(pair[0] << _SYMBOL_BITS | pair[1]):
                heapq.heappush(heap, (rule[0], pos, pair, rule[1]))

    for pos in range(end):
        push_candidate(pos)
    while heap:
        _, pos, pair, merged = heapq.heappop(heap)
        right = next_pos[pos]
        if right < end and (symbols[pos], symbols[right]) == pair:
            symbols[pos], symbols[right] = merged, -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return [symbol for symbol in symbols if symbol >= 0]
