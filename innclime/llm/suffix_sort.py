"""Sparse suffix sorting of a byte string using hash comparisons.

Polynomial prefix hashes allow any two substrings to be compared in constant time. A binary search
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
Each mergesort comparison therefore takes logarithmic time, however long the repeats are. Hashes can
collide, so the result is verified against the bytes and recomputed with another base if wrong.
"""

import math
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

import numpy as np

from innclime.llm.arrays import offsets_to_parent_indices, expand_ranges

_PRIME = (1 << 31) - 1
_PRIMITIVE_ROOT = 742_938_285


class SuffixArray(NamedTuple):
    """The suffix sort order, and each suffix's LCP length with its predecessor in the group.

    The LCP length is -1 for the first suffix of a group.
    """

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_offsets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort the strings ``data[start:start + length]`` within each group, given by its offsets."""
    for base in bases or (
        pow(_PRIMITIVE_ROOT, attempt, _PRIME) for attempt in count(1)
    ):
        suffixes = _HashedSuffixes(data, starts, lengths, base)
        order = _mergesort(suffixes, group_offsets)
        non_first = np.delete(np.arange(len(order)), group_offsets[:-1])
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirm(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)
    raise ValueError("The hashes collided under every base")


class _HashedSuffixes:
    """Vectorized, hash-based comparison of suffix pairs ``a[i]`` and ``b[i]``."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        powers = _powers(base, len(self._data))
        self._shifts = powers[starts]
        # Overflow is safe because only differences over short ranges are used.
        self._prefixes = np.cumulative_sum(powers * self._data, include_initial=True)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, based on hash equality."""
        limit = np.minimum(self._lengths[a], self._lengths[b])
        start_a = self._starts[a]
        start_b = self._starts[b]
        prefix_sum_a = self._prefixes[start_a]
        prefix_sum_b = self._prefixes[start_b]
        shift_a = self._shifts[a]
        neg_shift_b = _PRIME - self._shifts[b]
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            length = np.minimum(lcp + (1 << bit), limit)
            hash_a = (self._prefixes[start_a + length] - prefix_sum_a) % _PRIME
            hash_b = (self._prefixes[start_b + length] - prefix_sum_b) % _PRIME
            is_equal = (hash_b * shift_a + hash_a * neg_shift_b) % _PRIME == 0
            lcp = np.where(is_equal, length, lcp)
        return lcp

    def is_less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether ``a`` sorts before ``b``."""
        lcp = self.common_extension(a, b)
        return self._byte(a, lcp) < self._byte(b, lcp)

    def confirm(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Verify the order and LCP length of every pair against the raw bytes."""
        next_a = self._byte(a, lcp)
        next_b = self._byte(b, lcp)
        prefix_a, prefix_b = (
            self._data[expand_ranges(self._starts[side], lcp)] for side in (a, b)
        )
        return np.array_equal(prefix_a, prefix_b) and bool(
            ((next_a < next_b) | (next_a < 0)).all()
        )

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        values = self._data[self._starts[suffix] + offset].astype(np.int16)
        return np.where(offset < self._lengths[suffix], values, -1)


def _mergesort(suffixes: _HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized across all merges at each level.

    Binary search finds the insertion point of each right-half suffix in the left half.
    """
    indices = np.arange(group_offsets[-1])
    index_in_group = indices - group_offsets[offsets_to_parent_indices(group_offsets)]
    order, width = indices, 1
    while len(right := np.flatnonzero(index_in_group & width)):
        insert_pos = right - index_in_group[right] % (2 * width)
        for step in [*(width >> level for level in range(1, width.bit_length())), 1]:
            insert_pos += step * ~suffixes.is_less(
                order[right], order[insert_pos + step - 1]
            )
        merged_rank = 2 * indices + 1
        merged_rank[right] = 2 * insert_pos
        order, width = order[np.argsort(merged_rank, kind="stable")], 2 * width
    return order


def _powers(base: int, n: int) -> np.ndarray:
    block_size = math.isqrt(n) + 1
    low = np.array([pow(base, i, _PRIME) for i in range(block_size)], np.uint64)
    high = np.array(
        [pow(base, i * block_size, _PRIME) for i in range(block_size)], np.uint64
    )
    return (np.outer(high, low) % _PRIME).ravel()[:n]
