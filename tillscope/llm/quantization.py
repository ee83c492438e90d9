"""Binary quantization of unit vectors with error bounds, and locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass

import numpy as np

MAX_WIDTH = 256
SIMULATED_PAIRS = 4000
# Allows for rounding error in the estimates, which are computed in float32.
ROUNDING_TOLERANCE = 1e-4


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in float64, scaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Quantizer:
    """Encodes a randomly rotated vector as sign bits and a correction factor.

    The factor is the cosine between the signs and the rotated vector. A code's inner product with
    another vector, divided by the factor, is an unbiased estimate of the vectors' cosine similarity.
    The error is distributed like one coordinate of a random unit vector
    (Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound for
    approximate nearest neighbor search", 2024).
    """

    def __init__(self, seed: int = 0):
        self._seed, self._rotations = seed, {}

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        if dim not in self._rotations:
            gaussian = np.random.default_rng([self._seed, dim]).standard_normal(
                (dim, dim)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dim] = (q * np.sign(np.diag(r))).astype(np.float32)
        return unit_vectors.astype(np.float32) @ self._rotations[dim]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and correction factor for each row."""
        rotated = self._rotated(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(unit_vectors.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity of each encoded vector to each unit vector in ``queries``."""
        dim = queries.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
        return signs / (factors[:, None] * math.sqrt(dim)) @ self._rotated(queries).T

    def may_reach(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        queries: np.ndarray,
        threshold: float,
        miss_rate: float,
    ) -> np.ndarray:
        """Return a mask of candidate pairs for exact rescoring.

        A pair with similarity at least ``threshold`` is missed with probability up to ``miss_rate``.
        """
        error_scale = (
            np.sqrt(np.maximum(1 - factors**2, 0) * (1 - threshold**2)) / factors
        )
        margin = error_scale * math.sqrt(
            -2 * math.log(miss_rate) / max(queries.shape[1] - 1, 1)
        )
        return (
            self.estimate(codes, factors, queries)
            >= (threshold - ROUNDING_TOLERANCE - margin)[:, None]
        )


def _best_cells(scores: np.ndarray, probes: int) -> np.ndarray:
    """Return each row's top ``probes`` cells, scored by summing one direction per level.

    ``scores`` has shape (rows, levels, directions).
    """
    num_rows, _, width = scores.shape
    totals, cells = np.zeros((num_rows, 1), np.float32), np.zeros(
        (num_rows, 1), np.int64
    )
    for level_scores in scores.swapaxes(0, 1):
        directions = np.argsort(-level_scores, axis=1)[:, :probes]
        totals = (
            totals[:, :, None]
            + np.take_along_axis(level_scores, directions, 1)[:, None, :]
        )
        cells = cells[:, :, None] * width + directions[:, None, :]
        top_k = np.argsort(-totals.reshape(num_rows, -1), axis=1)[:, :probes]
        totals, cells = (
            np.take_along_axis(x.reshape(num_rows, -1), top_k, 1)
            for x in (totals, cells)
        )
    return cells


@dataclass(frozen=True)
class Cells:
    """Multi-probe LSH that assigns each vector to its nearest cells.

    Each cell is the sum of one random direction per level.
    """

    levels: int
    width: int
    probes: int
    seed: int = 0

    @classmethod
    def plan(
        cls, num_cells: int, threshold: float, recall: float, seed: int = 0
    ) -> "Cells":
        """Plan about ``num_cells`` cells with the fewest probes that reach ``recall``.

        Random projections are normally distributed, with correlation equal to the pair's cosine
        similarity. Recall at similarity ``threshold`` can therefore be simulated without the data.
        """
        levels = max(math.ceil(math.log(max(num_cells, 1), MAX_WIDTH)), 1)
        width = math.ceil(max(num_cells, 1) ** (1 / levels))
        shape = (2, SIMULATED_PAIRS, levels, width)
        left_scores, noise = np.random.default_rng(seed).standard_normal(
            shape, np.float32
        )
        right_scores = threshold * left_scores + math.sqrt(1 - threshold**2) * noise
        probes = 0
        while len(left_scores) > (1 - recall) * SIMULATED_PAIRS:
            probes += 1
            left = _best_cells(left_scores, probes)
            right = _best_cells(right_scores, probes)
            missed = ~(left[:, :, None] == right[:, None, :]).any(axis=(1, 2))
            left_scores = left_scores[missed]
            right_scores = right_scores[missed]
        return cls(levels, width, probes, seed)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's cell ids in ascending order."""
        shape = (unit_vectors.shape[1], self.levels * self.width)
        directions = np.random.default_rng([self.seed, *shape]).standard_normal(shape)
        scores = (unit_vectors @ directions).reshape(
            len(unit_vectors), self.levels, self.width
        )
        return np.sort(_best_cells(scores, self.probes), axis=1)
