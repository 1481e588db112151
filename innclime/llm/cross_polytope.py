"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

Each hash function randomly rotates a vector and returns the nearest signed axis. The rotation is
approximated by three rounds of sign flips and a fast Hadamard transform. Each table concatenates
several hash functions, and a vector also probes its next-closest buckets (Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance", 2015).

The sign bits of additional rotations form a compact *sketch*. Each bit of two sketches differs with
probability angle / pi (Charikar, "Similarity estimation techniques from rounding algorithms",
2002).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from innclime.llm.arrays import splitmix64_hash

_ROUNDS = 3
_MIN_WIDTH = 64
_VECTORS_PER_BUCKET = 64
_TRIAL_PAIRS = 4000
_ROTATION_BATCH_VALUES = 1 << 18
_SKETCH_WORDS = 2


@dataclass(frozen=True)
class CrossPolytope:
    """LSH family of ``n_tables`` x ``n_functions`` hashes, for vectors zero-padded to ``width``."""

    width: int
    n_functions: int
    n_tables: int
    n_probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, dimension: int, cosine: float, recall: float, n_probes: int
    ) -> "CrossPolytope":
        """Choose enough functions to keep buckets small and enough tables to reach ``recall``.

        The per-table collision probability is estimated from random pairs at the given cosine
        similarity.
        """
        width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        n_buckets = max(n_vectors / _VECTORS_PER_BUCKET, 2)
        table = cls(width, math.ceil(math.log(n_buckets, 2 * width)), 1, n_probes)

        planes = np.random.default_rng(table.seed).standard_normal(
            (_TRIAL_PAIRS, width, 2)
        )
        base, orthogonal = np.linalg.qr(planes).Q.transpose(2, 0, 1)
        a = table.buckets(base)
        b = table.buckets(cosine * base + (1 - cosine**2) ** 0.5 * orthogonal)
        n_collisions = np.count_nonzero(
            probes_home_bucket(a, b) | probes_home_bucket(b, a)
        )
        miss_prob = (_TRIAL_PAIRS - n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(table, n_tables=math.ceil(math.log(1 - recall, miss_prob)))

    def buckets(self, vectors: np.ndarray, tables: slice = slice(None)) -> np.ndarray:
        """Return the probed bucket keys for each vector and table, with the home bucket first."""
        table_ids = np.arange(self.n_tables, dtype=np.uint64)[tables]
        flips = self._flips(self.seed, self.n_functions, self.n_tables)[..., tables, :]
        batches = _split_vectors(vectors, len(table_ids) * self.n_functions)
        return np.concatenate(
            [
                self._buckets(_rotate_vectors(batch, flips), table_ids)
                for batch in batches
            ]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's packed sign bits, using rotations independent of the tables."""
        flips = self._flips(self.seed + 1, 1, _SKETCH_WORDS)
        batches = _split_vectors(vectors, _SKETCH_WORDS)
        signs = np.concatenate(
            [_rotate_vectors(batch, flips)[0, ..., :64] < 0 for batch in batches]
        )
        return np.packbits(signs.reshape(len(vectors), -1), axis=1)

    def _buckets(self, rotations: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
        shape = rotations.shape[1], len(table_ids), -1
        keys = splitmix64_hash(table_ids + 1)[:, None]
        costs = np.zeros((len(table_ids), 1), np.float32)
        for rotated in rotations:
            axes = np.argsort(-np.abs(rotated), kind="stable")[..., : self.n_probes]
            values = np.take_along_axis(rotated, axes, -1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            gaps = (np.abs(values[..., :1]) - np.abs(values)) ** 2
            keys = splitmix64_hash(keys[..., None] + vertices[..., None, :]).reshape(
                shape
            )
            costs = (costs[..., None] + gaps[..., None, :]).reshape(shape)
            best = np.argsort(costs, kind="stable")[..., : self.n_probes]
            keys = np.take_along_axis(keys, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return keys.view(np.int64)

    def _flips(self, seed: int, n_functions: int, n_tables: int) -> np.ndarray:
        shape = _ROUNDS, self.width, n_functions, n_tables, 1
        return np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), shape)


def sketch_radius(cosine: float, max_miss_prob: float) -> int:
    """Return the Hamming radius exceeded with probability <= ``max_miss_prob`` at this cosine."""
    n_bits = 64 * _SKETCH_WORDS
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for radius in range(n_bits, 0, -1):
        tail_prob += (
            math.comb(n_bits, radius)
            * flip_prob**radius
            * (1 - flip_prob) ** (n_bits - radius)
        )
        if tail_prob > max_miss_prob:
            return radius
    return 0


def probes_home_bucket(
    query_buckets: np.ndarray, indexed_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each query vector probes the home bucket of its paired indexed vector."""
    return (query_buckets == indexed_buckets[..., :1]).any(axis=-1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform on axis 0, whose length must be a power of 2."""
    shape = values.shape
    for level in range(len(values).bit_length() - 1):
        low, high = values.reshape(1 << level, 2, -1).transpose(1, 0, 2)
        values = np.stack((low + high, low - high), axis=1)
    return values.reshape(shape)


def _split_vectors(vectors: np.ndarray, n_rotations: int) -> list[np.ndarray]:
    n_batches = 1 + vectors.size * n_rotations // _ROTATION_BATCH_VALUES
    return np.array_split(vectors, min(n_batches, len(vectors)))


def _rotate_vectors(vectors: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """Return the rotated vectors, indexed by (function, vector, table, axis).

    Uses only elementwise sums, so results are bitwise identical regardless of batching.
    """
    values = vectors.T.astype(np.float32)[:, None, None, :]
    for signs in flips:
        values = hadamard_transform(values * signs)
    return values.transpose(1, 3, 2, 0)
