"""Shingle partitioning and signature generation for the Jaccard join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from innclime.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    splitmix64_hash,
)
from innclime.llm.shingles import ShingleSets

PROFILE_SCHEMA = (
    "doc_id bigint, digest binary, n_shingles bigint, spare_credits array<bigint>"
)
# These rows dominate the shuffle, so ``slot`` bit-packs the segment number, the probe depth (how
# many bands below the set's own) and the deletion flag.
SIGNATURE_SCHEMA = "key bigint, doc_id bigint, slot bigint"
SLOT_FIELDS = (
    "slot >> 7 as segment",
    "(slot >> 1) & 63 as depth",
    "slot & 1 = 1 as is_deletion",
)

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(52)).astype(np.int64)


@dataclass(frozen=True)
class Segments:
    """Partitions shingle sets into segments, separately for each size band.

    A set probes its own band and any lower band that could contain a match.
    """

    threshold: Fraction
    shingle_words: int
    deep_every: int

    def profile(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each set's size and its number of spare credits in each band it probes."""
        sizes = ShingleSets.of(docs["text"], self.shingle_words).sizes()
        probe_offsets, _, band = self._visits(sizes)
        size, (numerator, denominator) = (
            sizes[offsets_to_parent_indices(probe_offsets)],
            self.threshold.as_integer_ratio(),
        )
        combined_size = size + np.minimum(size, _BAND_UPPER_BOUNDS[band])
        required_credits = (
            combined_size * (denominator - numerator) // (denominator + numerator) + 1
        )
        n_segments = self._n_segments(band)
        n_deep = (n_segments + self.deep_every - 1) // self.deep_every
        spare_credits = to_list_array(
            n_segments + n_deep - required_credits, probe_offsets
        )
        profile = docs.drop_columns(["text"]).append_column(
            "n_shingles", pa.array(sizes)
        )
        return profile.append_column("spare_credits", spare_credits)

    def sign(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute a signature for each segment's subset by summing its shingle hashes.

        Deep segments also get a signature for each single-deletion variant.
        """
        sets = ShingleSets.of(docs["text"], self.shingle_words)
        probe_offsets, depth, band = self._visits(sets.sizes())
        doc_indices = offsets_to_parent_indices(probe_offsets)
        n_segments = self._n_segments(band)
        segment_offsets = lengths_to_offsets(n_segments)
        probe_indices = offsets_to_parent_indices(segment_offsets)
        segment_numbers = expand_ranges(np.zeros_like(band), n_segments)

        sizes = sets.sizes()[doc_indices]
        hashes = sets.hashes()[expand_ranges(sets.offsets[doc_indices], sizes)]
        local_indices = (hashes >> 33).astype(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 31
        segment_indices = np.repeat(segment_offsets[:-1], sizes) + local_indices
        keys = splitmix64_hash(
            (band[probe_indices] << 48 | segment_numbers).astype(np.uint64)
        )
        np.add.at(keys, segment_indices, hashes)

        is_deep = (segment_numbers % self.deep_every == 0)[segment_indices]
        deletion_keys = keys[segment_indices[is_deep]] - hashes[is_deep]
        key_segments = np.concatenate((np.arange(len(keys)), segment_indices[is_deep]))
        return pa.record_batch(
            {
                "key": np.concatenate((keys, deletion_keys)).view(np.int64),
                "doc_id": docs["doc_id"].take(doc_indices[probe_indices[key_segments]]),
                "slot": (segment_numbers << 7 | depth[probe_indices] << 1)[key_segments]
                | (np.arange(len(key_segments)) >= len(keys)),
            }
        )

    def _visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets of each set's band probes, and the depth and band of each probe."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
        min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator)
        )
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        depth = expand_ranges(np.zeros_like(n_bands), n_bands)
        return lengths_to_offsets(n_bands), depth, np.repeat(own_band, n_bands) - depth

    def _n_segments(self, band: np.ndarray) -> np.ndarray:
        """Return each band's segment count, with headroom so any set can skip costly probes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_required_credits = (
            _BAND_UPPER_BOUNDS[band] * (denominator - numerator) // numerator + 1
        )
        return max_required_credits + max_required_credits // 10 + 4
