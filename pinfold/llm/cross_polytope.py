"""Multi-probe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. Each block of ``AXES``
rotated coordinates then gives one hash: the nearest cross-polytope vertex, which is the axis and sign of the
largest-magnitude coordinate. A table combines several hashes, and a vector probes the buckets of its nearest vertices.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from pinfold.llm.arrays import combine

AXES = 64
ROTATION_ROUNDS = 3
# Minimum buckets per probe in a table, so that a vector without near neighbours rarely collides.
SPARSITY = 16
# A bucket key is the table index followed by this many hash bits.
KEY_BITS = 48
# Number and dimension of the pairs sampled to estimate per-table recall, which is lowest in high dimensions.
TRIAL_PAIRS, TRIAL_WIDTH = 2000, 256


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform in place along the first axis."""
    for level in range(len(values).bit_length() - 1):
        first, second = values.reshape(1 << level, 2, -1).swapaxes(0, 1)
        difference = first - second
        first += second
        second[...] = difference
    return values


def padded_width(n_components: int) -> int:
    """Return the power of two, at least ``AXES``, to which a vector is zero-padded."""
    return max(AXES, 1 << (n_components - 1).bit_length())


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index of ``n_tables`` tables with ``n_hashes`` hashes each. Vectors collide if they share a probe."""

    n_tables: int
    n_hashes: int
    n_probes: int
    seed: int = 0

    @classmethod
    def planned(
        cls, n_vectors: int, cosine: float, recall: float, n_probes: int, seed: int
    ) -> "CrossPolytopeIndex":
        """Size an index with enough hashes to separate ``n_vectors`` and enough tables for ``recall`` at ``cosine``."""
        n_hashes = math.ceil(
            math.log(max(n_vectors, 1) * n_probes * SPARSITY, 2 * AXES)
        )
        table = cls(1, n_hashes, n_probes, seed)
        left, orthogonal = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(TRIAL_PAIRS, TRIAL_WIDTH, 2))
        ).Q.T
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        groups = np.zeros(TRIAL_PAIRS, np.int64)
        collisions = (
            table.keys(left.T, groups)[:, :, None]
            == table.keys(right.T, groups)[:, None]
        ).any(axis=(1, 2))
        collision_prob = (collisions.sum() + 1) / (TRIAL_PAIRS + 2)
        return replace(
            table, n_tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return the pseudo-randomly rotated coordinates, indexed by (vector, hash, axis)."""
        width = padded_width(vectors.shape[1])
        n_axes = self.n_tables * self.n_hashes * AXES
        shape = (ROTATION_ROUNDS, width, -(-n_axes // width), 1)
        values = np.zeros((*shape[1:3], len(vectors)), np.float32)
        values[: vectors.shape[1]] = vectors.T[:, None]
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            values *= signs
            hadamard(values)
        return np.ascontiguousarray(
            values.T.reshape(len(vectors), -1)[:, :n_axes]
        ).reshape(len(vectors), -1, AXES)

    def _nearest_vertices(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest vertices and their inner products, indexed by (hash, vector, table, probe)."""
        coordinates = self._rotated(vectors).reshape(-1, AXES)
        magnitudes = np.abs(coordinates)
        rows = np.arange(len(coordinates))
        vertices = []
        products = []
        for _ in range(self.n_probes):
            axes = magnitudes.argmax(axis=1)
            vertices.append(2 * axes + (coordinates[rows, axes] < 0))
            products.append(magnitudes[rows, axes])
            magnitudes[rows, axes] = -np.inf
        shape = (len(vectors), self.n_tables, self.n_hashes, self.n_probes)
        return tuple(
            np.moveaxis(np.column_stack(columns).reshape(shape), 2, 0)
            for columns in (vertices, products)
        )

    def keys(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the bucket keys that each unit vector probes, ordered by table. Buckets are scoped to a group."""
        shape = (len(vectors), self.n_tables, -1)
        keys = groups.view(np.uint64)[:, None, None]
        scores = np.zeros(1, np.float32)
        for vertices, products in zip(*self._nearest_vertices(vectors)):
            keys = combine(keys[..., None], vertices[..., None, :]).reshape(shape)
            scores = (scores[..., None] + products[..., None, :]).reshape(shape)
            top_indices = np.argsort(-scores, kind="stable")[..., : self.n_probes]
            keys = np.take_along_axis(keys, top_indices, 2)
            scores = np.take_along_axis(scores, top_indices, 2)
        table_prefixes = np.arange(self.n_tables)[:, None] << KEY_BITS
        return (
            table_prefixes | (keys >> np.uint64(64 - KEY_BITS)).view(np.int64)
        ).reshape(len(vectors), -1)
