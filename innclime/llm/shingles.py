"""Documents as sets of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from innclime.llm.arrays import (
    Strings,
    group_offsets,
    hash_strings,
    offsets_to_parent_indices,
    expand_ranges,
    splitmix64_hash,
)
from innclime.llm.words import split_on_whitespace

_MATMUL_BATCH_SHINGLES = 4096


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts. Within an instance, each distinct shingle has a unique ID."""

    numbers: np.ndarray
    offsets: np.ndarray
    words: pa.BinaryArray
    spellings: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``size`` words. A shorter text yields one shingle."""
        tokenized = split_on_whitespace(Strings.of(pc.ascii_lower(texts)))
        words, word_ids = tokenized.strings.distinct()
        n_words = np.diff(tokenized.offsets)
        counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        text_ids = np.arange(len(texts))
        padded = np.insert(word_ids + 1, np.repeat(tokenized.offsets[1:], size), 0)
        starts = expand_ranges(tokenized.offsets[:-1] + size * text_ids, counts)
        shingle_bytes = sliding_window_view(padded, size)[starts].view(np.uint8)
        byte_offsets = np.arange(len(shingle_bytes) + 1) * shingle_bytes.shape[1]
        distinct, shingle_ids = Strings(shingle_bytes.ravel(), byte_offsets).distinct()

        packed_pairs = np.sort(np.repeat(text_ids << 32, counts) | shingle_ids)
        packed_pairs = packed_pairs[group_offsets(packed_pairs)[:-1]]
        offsets = np.searchsorted(packed_pairs, np.arange(len(texts) + 1) << 32)
        shingle_word_ids = (
            Strings.of(distinct).data.view(padded.dtype).reshape(-1, size)
        )
        return cls(packed_pairs & 0xFFFFFFFF, offsets, words, shingle_word_ids)

    def sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a shingle hash for each ID in ``numbers``. Hashes are stable across batches."""
        word_hashes = np.append(np.uint64(0), hash_strings(self.words))
        hashes = np.zeros(len(self.spellings), np.uint64)
        for word_ids in self.spellings.T:
            hashes = splitmix64_hash(hashes + word_hashes[word_ids])
        return hashes[self.numbers]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact pairwise intersection sizes of the sets in ``left`` and ``right``."""
        is_shared = np.bincount(self.numbers) > 1
        mask = is_shared[self.numbers]
        rows = offsets_to_parent_indices(self.offsets)[mask]
        columns = is_shared.cumsum()[self.numbers[mask]]
        batch_ids, columns = np.divmod(columns, _MATMUL_BATCH_SHINGLES)
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            incidence = np.zeros((len(self.sizes()), columns.max() + 1), np.float32)
            incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
            overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
        return overlaps
