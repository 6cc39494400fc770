"""Permutation-based indexing: represent vectors by their ranked nearest pivots, and tune the prefix length to search.

Similar vectors rank the pivots in nearly the same order (Chávez, Figueroa and Navarro, 2008; Amato and Savino, 2008).
How well the rankings agree depends on the data and the number of pivots, so it is calibrated for each table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricelens.llm.arrays import flatten_list_array, lengths_to_offsets

MATRIX_CELLS = 1 << 21
_N_PROBES = 2000
# Fall back to all-pairs comparison if each vector would need more inverted lists than this.
_MAX_LISTS = 64


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert nonzero vectors of equal dimension to a float64 matrix of unit vectors."""
    values, lengths = flatten_list_array(vectors)
    matrix = values.astype(np.float64).reshape(len(lengths), lengths.max(initial=1))
    return _l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))


@dataclass(frozen=True)
class Pivots:
    """The reference points and search parameters of a permutation index.

    Attributes:
        centres: the pivots, as unit vectors. Each is the centroid of a cluster of near-duplicates in the sample.
        origin: the point that vectors are centred on before ranking pivots. Without centring, vectors with a common
            directional bias would concentrate on the pivots most aligned with it.
        n_lists: number of nearest pivots a vector is indexed under; with 0, all vectors share one inverted list.
        n_nearest: number of nearest pivots in a vector's signature.
        min_shared: minimum number of signature pivots that two vectors must share to be compared.
    """

    centres: np.ndarray
    origin: np.ndarray
    n_lists: int = 0
    n_nearest: int = 0
    min_shared: int = 0

    @classmethod
    def fitted(cls, sample: np.ndarray, threshold: float, recall: float) -> "Pivots":
        """Fit pivots to a sample of unit vectors, tuned to reach ``recall`` for pairs at the similarity threshold."""
        centres = _group_centres(sample, threshold**2)
        brute_force = cls(centres, centres.sum(axis=0) / (len(centres) + 1))
        if recall >= 1:
            return brute_force
        match_depths = brute_force._agreement(sample, threshold)
        n_lists = (
            int(
                np.quantile(
                    match_depths[:, 0], 1 - 0.75 * (1 - recall), method="higher"
                )
            )
            + 1
        )
        if n_lists > _MAX_LISTS:
            return brute_force
        n_nearest = min(max(3 * n_lists, 16), len(centres))
        min_shared = int(
            np.quantile(
                (match_depths < n_nearest).sum(axis=1),
                0.25 * (1 - recall),
                method="lower",
            )
        )
        return cls(centres, brute_force.origin, n_lists, n_nearest, min_shared)

    def axes(self) -> np.ndarray:
        """Return the unit direction from the origin to each pivot, one per column."""
        return _l2_normalize(self.centres - self.origin).astype(np.float32).T

    def describe(
        self, vectors: np.ndarray, axes: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's nearest pivots, sorted by distance, and its core id (-1 if it has none).

        A pivot's core contains the vectors that have it as their nearest pivot and lie within half the join angle
        of it. By the triangle inequality, all pairs in a core match.
        """
        distances = self._distances(vectors, axes)
        n_nearest = max(self.n_nearest, 1)
        nearest = np.argpartition(distances, n_nearest - 1)[:, :n_nearest]
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        )
        is_central = (
            np.einsum("ij,ij->i", vectors, self.centres[nearest[:, 0]])
            > math.sqrt((1 + threshold) / 2) + 1e-9
        )
        return nearest[:, : self.n_nearest], np.where(is_central, nearest[:, 0], -1)

    def _distances(self, vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
        return (self.origin - vectors).astype(np.float32) @ axes

    def _agreement(self, sample: np.ndarray, threshold: float) -> np.ndarray:
        """Return the ranking depths at which synthetic pairs at the threshold share 1, 2, ... pivots.

        Each probe's neighbour is generated by rotating it towards another sample vector or in a random direction.
        Pivots that represent the probe itself are excluded, because most vectors have no pivot of their own.
        """
        rng = np.random.default_rng(0)
        axes = self.axes()
        match_depths = []
        batch_size = max(MATRIX_CELLS // max(*self.centres.shape), 1)
        for start in range(0, _N_PROBES, batch_size):
            indices = np.arange(start, min(start + batch_size, _N_PROBES))
            probes, targets = (
                sample[indices % len(sample)],
                sample[rng.integers(len(sample), size=len(indices))],
            )
            noise = _l2_normalize(rng.normal(size=probes.shape))
            directions = np.where(
                rng.random((len(indices), 1)) < 0.5, noise, targets + 1e-3 * noise
            )
            orthogonal = _l2_normalize(
                directions - probes * (directions * probes).sum(axis=1, keepdims=True)
            )
            neighbours = threshold * probes + math.sqrt(1 - threshold**2) * orthogonal
            is_own_pivot = probes @ self.centres.T >= threshold**2
            distances = (
                np.where(is_own_pivot, np.inf, self._distances(vectors, axes))
                for vectors in (probes, neighbours)
            )
            match_depths.append(
                np.sort(np.maximum(*map(_ranks, distances)))[:, : 3 * _MAX_LISTS].copy()
            )
        return np.vstack(match_depths)


def _group_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return one centroid per near-duplicate cluster, since the ranking of near-identical pivots would be noise."""
    sample_f32 = sample.astype(np.float32)
    batch_size = max(MATRIX_CELLS // len(sample), 1)
    leaders = np.arange(len(sample))
    for start in range(0, len(sample), batch_size):
        is_similar = (
            sample_f32[start : start + batch_size] @ sample_f32[: start + batch_size].T
            >= min_cosine
        )
        leaders[start : start + batch_size] = (
            is_similar | np.eye(*is_similar.shape, start, dtype=bool)
        ).argmax(axis=1)
    members = np.flatnonzero(leaders[leaders] == leaders)
    members = members[np.argsort(leaders[members], kind="stable")]
    cluster_sizes = np.unique(leaders[members], return_counts=True)[1]
    return _l2_normalize(
        np.add.reduceat(sample[members], lengths_to_offsets(cluster_sizes)[:-1])
    )


def _ranks(distances: np.ndarray) -> np.ndarray:
    ranks = np.empty(distances.shape, np.int32)
    np.put_along_axis(ranks, distances.argsort(), np.arange(distances.shape[1]), 1)
    return ranks


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float64).tiny
    )
