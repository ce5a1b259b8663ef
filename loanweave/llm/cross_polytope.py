"""Cross-polytope LSH: randomly rotate a unit vector and hash it to the nearest signed axis.

Three rounds of random sign flips and fast Hadamard transforms approximate a dense rotation (Andoni, Indyk,
Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance", 2015).
"""

from dataclasses import dataclass

import numpy as np

from loanweave.llm.vectors import normalize_rows

# With fewer dimensions, three rounds do not mix enough and components end up tied.
_MIN_AXES = 64
_SCORES_PER_BATCH = 1 << 19


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim, n_vectors = columns.shape
    for level in range(dim.bit_length() - 1):
        pairs = columns.reshape(-1, 2, n_vectors << level)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return columns.reshape(dim, n_vectors) / dim**0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables with 2^`bits` buckets each, for vectors of dimension `width`.

    A bucket id concatenates enough cross-polytope hashes to fill `bits`. The last hash uses only as many leading
    axes as the remaining bits allow.
    """

    width: int
    bits: int
    n_tables: int
    seed: int

    @property
    def n_axes(self) -> int:
        return max(1 << (self.width - 1).bit_length(), _MIN_AXES)

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the top `n_probes` bucket ids per vector and table, starting with the vector's own bucket.

        Bucket ids are unique across tables.
        """
        batch_size = max(1, _SCORES_PER_BATCH // (2 * self.n_axes * n_probes))
        batches = (
            normalize_rows(vectors[start : start + batch_size])
            for start in range(0, len(vectors), batch_size)
        )
        return np.concatenate(
            [
                np.stack(
                    [
                        self._probe(batch, table, n_probes)
                        for table in range(self.n_tables)
                    ],
                    1,
                )
                for batch in batches
            ]
        )

    def _rotate(
        self, unit_vectors: np.ndarray, table: int, bit_offset: int
    ) -> np.ndarray:
        columns = np.pad(unit_vectors.T, [(0, self.n_axes - self.width), (0, 0)])
        for signs in np.random.default_rng([self.seed, table, bit_offset]).choice(
            [-1.0, 1.0], (3, self.n_axes, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def _probe(self, unit_vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return a table's top buckets, each scored by the sum of the vector's projections onto its signed axes."""
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1))
        for bit_offset in range(0, self.bits, self.n_axes.bit_length()):
            bits = min(self.n_axes.bit_length(), self.bits - bit_offset)
            projections = self._rotate(unit_vectors, table, bit_offset)[
                :, : 1 << (bits - 1)
            ]
            sums = (
                scores[:, :, None] + np.hstack([projections, -projections])[:, None]
            ).reshape(len(unit_vectors), -1)
            top_idx = (
                sums.argmax(axis=1)[:, None]
                if n_probes == 1
                else np.argsort(-sums, kind="stable")[:, :n_probes]
            )
            prefix_idx, vertex = np.divmod(top_idx, 1 << bits)
            buckets = np.take_along_axis(buckets, prefix_idx, 1) << bits | vertex
            scores = np.take_along_axis(sums, top_idx, 1)
        return buckets
