"""Binary quantization of unit vectors with correction factors (RaBitQ; Gao and Long, 2024).

A code identifies a vertex of a randomly rotated hypercube. Its correction factor is the inner
product of that vertex with the vector. The vertex divided by the factor equals the vector plus an
error of known norm in a random direction orthogonal to the vector, so the error has zero mean.
"""

from __future__ import annotations

import numpy as np

MIN_BITS = 256


class Quantizer:
    """Sign quantizer that zero-pads vectors to the code length and applies one random rotation."""

    def __init__(self, dimensions: int, rng: np.random.Generator):
        self.dimensions = dimensions
        self.bits = max(MIN_BITS, -(-dimensions // 64) * 64)
        q, r = np.linalg.qr(rng.standard_normal((self.bits, dimensions)))
        rotation = q * np.sign(np.diag(r))
        self._axes = (rotation / np.sqrt(self.bits)).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary codes, packed into rows of 64-bit words, and the correction factors."""
        rotated = unit_vectors @ self._axes.T
        return np.packbits(rotated > 0, axis=1).view(np.int64), np.abs(rotated).sum(
            axis=1
        )

    def decode(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return unbiased estimates of the original vectors."""
        sign_bits = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32)
        vertices = 2 * (sign_bits @ self._axes) - self._axes.sum(axis=0)
        return vertices / factors[:, None].astype(np.float32)

    def deviation(
        self, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the standard error of two estimates' inner product from their correction factors.

        The estimates must come from independent rotations, which keeps their product unbiased.
        """
        left, right = (
            (1 / factors**2 - 1) / (self.bits - 1) for factors in (left, right)
        )
        return np.sqrt(
            (1 - cosine**2) * (left + right) + (self.dimensions - 1) * left * right
        )
