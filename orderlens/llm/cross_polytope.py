"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

A unit vector is pseudo-rotated by three rounds of random sign flips and fast Hadamard transforms,
and hashed to the nearest signed axis. A table's code concatenates several such hashes; the last one
uses fewer axes, so that the number of buckets can be any power of two.
"""

from dataclasses import dataclass

import numpy as np

from orderlens.llm.arrays import concat_ranges

_ROUNDS = 3


@dataclass(frozen=True)
class PolytopeTables:
    """LSH tables. `signs` is indexed by table, hash, round and coordinate. Hash `h` uses `axes[h]` axes."""

    centre: np.ndarray
    radius: float
    axes: tuple[int, ...]
    signs: np.ndarray

    @classmethod
    def around(
        cls, sample: np.ndarray, tables: int, bits: int, seed: int
    ) -> "PolytopeTables":
        """Build tables of `2 ** bits` buckets, with the centre and radius estimated from the sample."""
        centre = sample.mean(axis=0)
        axis_bits = sample.shape[1].bit_length()
        radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
        n_full_hashes, remaining_bits = divmod(bits, axis_bits + 1)
        axes = (2**axis_bits,) * n_full_hashes + (
            (2 ** (remaining_bits - 1),) if remaining_bits else ()
        )
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables, len(axes), _ROUNDS, 2**axis_bits, 1)
        )
        return cls(centre, radius, axes, signs)

    @property
    def buckets(self) -> int:
        return int(np.prod(2 * np.array(self.axes)))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each vector in each table."""
        points = self._on_sphere(vectors)
        codes = np.zeros((len(vectors), len(self.signs)), np.int64)
        for table, table_signs in enumerate(self.signs):
            for signs, axes in zip(table_signs, self.axes):
                codes[:, table] = codes[:, table] * 2 * axes + _axis_projections(
                    points, signs, axes
                ).argmax(axis=1)
        return codes

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return the table's `n_probes` buckets most likely to contain each vector's neighbours, best first."""
        points = self._on_sphere(vectors)
        codes = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for signs, axes in zip(self.signs[table], self.axes):
            projections = _axis_projections(points, signs, axes)
            vertices = np.argsort(-projections, axis=1, kind="stable")
            ranked = np.take_along_axis(projections, vertices, axis=1)
            # Prune candidates: the i-th best prefix combined with the j-th best vertex ranks no better than i * j.
            n_candidates = np.minimum(
                n_probes // np.arange(1, codes.shape[1] + 1), 2 * axes
            )
            prefix_idx = np.repeat(np.arange(codes.shape[1]), n_candidates)
            vertex_idx = concat_ranges(0, n_candidates)
            costs = costs[:, prefix_idx] + (
                ranked[:, :1] - ranked[:, vertex_idx]
            ) * np.float32(np.sqrt(np.log(2 * axes)))
            best = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            codes = np.take_along_axis(
                codes[:, prefix_idx] * 2 * axes + vertices[:, vertex_idx], best, axis=1
            )
            costs = np.take_along_axis(costs, best, axis=1)
        return codes

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere by inverse stereographic projection, returning one per column.

        Unlike L2 normalisation, this distinguishes vectors that differ only in magnitude.
        """
        scaled = (vectors - self.centre) / self.radius
        scale_factor = 2 / (1 + np.square(scaled).sum(axis=1))
        points = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        points[: scaled.shape[1]], points[-1] = (
            scaled.T * scale_factor,
            1 - scale_factor,
        )
        return points


def hadamard_transform(points: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in `n log n` additions."""
    size, stride = len(points), 1
    points = points * points.dtype.type(size**-0.5)
    while stride < size:
        pairs = points.reshape(size // (2 * stride), 2, stride, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return points


def _axis_projections(points: np.ndarray, signs: np.ndarray, axes: int) -> np.ndarray:
    """Rotate the points and project them onto each signed axis, returning shape `(n_points, 2 * axes)`."""
    for round_signs in signs:
        points = hadamard_transform(points * round_signs)
    return np.concatenate([points[:axes], -points[:axes]]).T
