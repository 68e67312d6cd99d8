"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard transform, then
hashed to the nearest signed axis. Its cell (bucket) in each table combines the axes from ``depth`` such rotations.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe cross-polytope LSH. ``dimension`` must be a power of two. Cell ids are unique across tables."""

    dimension: int
    tables: int
    depth: int
    seed: int = 0

    @property
    def axes(self) -> int:
        return 2 * self.dimension

    def cells(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return each vector's ``probes`` nearest cells in every table. The nearest is the cell it hashes to."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T.astype(np.float32, order="C")
        return np.hstack(
            [
                self._nearest_cells(unit_vectors, table, probes)
                for table in range(self.tables)
            ]
        )

    def _nearest_cells(
        self, unit_vectors: np.ndarray, table: int, probes: int
    ) -> np.ndarray:
        """Find the top cells by beam search. Scores sum the axis projections, so top cells extend top prefixes."""
        num_vectors = unit_vectors.shape[1]
        cells = np.full((num_vectors, 1), table, np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for level in range(self.depth):
            rotated = self._rotate(unit_vectors, table, level).T
            candidates = (
                scores[:, :, None] + np.hstack([rotated, -rotated])[:, None, :]
            ).reshape(num_vectors, -1)
            beam_width = min(probes, candidates.shape[1])
            top_indices = np.argpartition(-candidates, beam_width - 1, axis=1)[
                :, :beam_width
            ]
            cells = (
                np.take_along_axis(cells, top_indices // self.axes, axis=1) * self.axes
                + top_indices % self.axes
            )
            scores = np.take_along_axis(candidates, top_indices, axis=1)
        return cells

    def _rotate(self, unit_vectors: np.ndarray, table: int, level: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, level])
        for signs in rng.choice(np.float32([-1, 1]), (_ROUNDS, self.dimension, 1)):
            unit_vectors = hadamard_transform(unit_vectors * signs)
        return unit_vectors


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column, using d log d additions."""
    dimension, num_columns = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, num_columns) / dimension**0.5
