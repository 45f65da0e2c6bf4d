"""One-bit quantization of unit vectors for unbiased inner product estimates with error bounds.

Based on Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is randomly rotated and only its signs
are kept. The inner product of those signs with the vector itself is stored as a correction factor.
Dividing the signs' inner product with another vector by this factor gives an unbiased estimate.
"""

from __future__ import annotations

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

MIN_CODE_BITS = 256

_MAX_QUANTIZATION_LEVEL = 127


class QuantizedVectors(NamedTuple):
    """Quantized unit vectors. A comparison uses one vector's signs and the other's levels."""

    signs: np.ndarray
    factor: np.ndarray
    # The int8-quantized vector, the step size, and the norm of the quantization error.
    levels: np.ndarray
    step: np.ndarray
    residual: np.ndarray


def code_bits(dimensions: int) -> int:
    return max(MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))


class Quantizer:
    """Encodes vectors and estimates inner products using a seeded random rotation."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self.bits = code_bits(dimensions)
        gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
            (self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = q * np.sign(np.diag(r))

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        rotated = unit_vectors @ self._rotation.T
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        step = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZATION_LEVEL
        levels = np.rint(unit_vectors / step[:, None]).astype(np.int8)
        residual = np.linalg.norm(unit_vectors - levels * step[:, None], axis=1)
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), factor, levels, step, residual
        )

    def estimates(self, left: QuantizedVectors, right: QuantizedVectors) -> np.ndarray:
        """Estimate the pairwise inner products between `left` and `right`."""
        signs = 2.0 * np.unpackbits(left.signs, axis=1) - 1
        corrected = (
            signs @ self._rotation / (math.sqrt(self.bits) * left.factor[:, None])
        )
        return np.float32(corrected) @ np.float32(right.levels * right.step[:, None]).T

    def may_reach(
        self,
        left: QuantizedVectors,
        right: QuantizedVectors,
        min_cosine: float,
        miss_rate: float,
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound reaches `min_cosine`.

        `miss_rate` is the false negative probability for a matching pair. Only the component of one
        vector orthogonal to the other adds error, and it is small at or above `min_cosine`.
        """
        std_dev = np.sqrt(np.maximum(1 / left.factor**2 - 1, 0) / (self.bits - 1))
        orthogonal = math.sqrt(1 - min_cosine**2) + right.residual.max()
        error = (
            -NormalDist().inv_cdf(miss_rate) * std_dev * orthogonal
            + right.residual.max()
        )
        return self.estimates(left, right) >= np.float32(min_cosine - error)[:, None]
