"""Sliding windows over text, and their minimisers.

A window is a fixed number of consecutive units (bytes or words). Its *minimiser* is the k-mer with
the lowest hash, with ties going to the leftmost. Identical windows have the same minimiser at the
same offset, and adjacent windows usually share a minimiser.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from innclime.llm.arrays import (
    Strings,
    group_offsets,
    hash_strings,
    offsets_to_parent_indices,
)
from innclime.llm.words import split_on_whitespace

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class TextUnits(NamedTuple):
    """The flattened units of a batch of texts, with offsets marking the text boundaries."""

    strings: Strings
    offsets: np.ndarray


class WindowRuns(NamedTuple):
    """Runs of consecutive windows. Positions index into the flattened units of all texts."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` words or bytes, with minimisers of ``k`` units."""

    length: int
    k: int
    of_words: bool

    def __post_init__(self) -> None:
        if not 1 <= self.k <= self.length:
            raise ValueError(
                "A minimiser needs at least one unit, and at most a whole window"
            )

    def units(self, texts: pa.Array) -> TextUnits:
        """Split the texts into words or bytes. Each word includes one trailing space."""
        strings = Strings.of(texts)
        if self.of_words:
            return TextUnits(*split_on_whitespace(strings)[:2])
        return TextUnits(
            Strings(strings.data, np.arange(len(strings.data) + 1)), strings.offsets
        )

    def counts(self, units: TextUnits) -> np.ndarray:
        """Return the number of windows in each text."""
        return np.maximum(np.diff(units.offsets) - self.length + 1, 0)

    def anchored_runs(self, units: TextUnits) -> WindowRuns:
        """Return runs of windows sharing a minimiser with hash ``key`` at position ``anchor``."""
        if not self.counts(units).any():
            return WindowRuns(*np.zeros((len(WindowRuns._fields), 0), np.int64))
        hashes = _rolling_reduce(
            self._codes(units), self.k, _combine_polynomial_hashes
        ) * np.uint64(_HASH_BASE)
        hash_and_position = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimisers = _rolling_reduce(
            hash_and_position,
            self.length - self.k + 1,
            lambda a, b, _: np.minimum(a, b),
        )

        window_ends = units.offsets[:-1] + self.counts(units)
        change_points = np.flatnonzero(minimisers[1:] != minimisers[:-1]) + 1
        boundaries = np.sort(
            np.concatenate((change_points, units.offsets, window_ends))
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        text_indices = np.searchsorted(units.offsets[:-1], starts, side="right") - 1
        is_valid = (starts < ends) & (ends <= window_ends[text_indices])
        anchor = (minimisers[starts[is_valid]] & _POSITION_MASK).astype(np.int64)
        key = hashes[anchor].view(np.int64)
        return WindowRuns(
            text_indices[is_valid],
            starts[is_valid],
            (ends - starts)[is_valid],
            key,
            anchor,
        )

    def super_kmers(self, units: TextUnits) -> tuple[WindowRuns, np.ndarray]:
        """Merge adjacent runs with the same minimiser, and count its positions in each merged run.

        In periodic text, runs are split after about one window length.
        """
        runs = self.anchored_runs(units)
        key_offsets = group_offsets(runs.text, runs.key)
        relative_starts = (
            runs.start - runs.start[key_offsets[offsets_to_parent_indices(key_offsets)]]
        )
        merged_offsets = group_offsets(
            runs.text, runs.key, relative_starts // self.length
        )
        first_runs = WindowRuns(*(field[merged_offsets[:-1]] for field in runs))
        ends = (runs.start + runs.n_windows)[merged_offsets[1:] - 1]
        return first_runs._replace(n_windows=ends - first_runs.start), np.diff(
            merged_offsets
        )

    def packed(
        self, units: TextUnits, start: np.ndarray, n_windows: np.ndarray
    ) -> pa.BinaryArray:
        """Return the substring spanning all the windows of each run."""
        byte_offsets = units.strings.offsets
        last_start = start + n_windows - 1
        return units.strings.cut(
            byte_offsets[start], byte_offsets[last_start + self.length]
        ).to_arrow()

    def _codes(self, units: TextUnits) -> np.ndarray:
        if self.of_words:
            unique_words, indices = units.strings.distinct()
            return hash_strings(unique_words)[indices]
        return units.strings.data.astype(np.uint64)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def _combine_polynomial_hashes(
    left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    return left * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + right
