"""Randomly rotated and shifted Hilbert curves for locality-preserving ordering of vectors."""

from dataclasses import dataclass

import numpy as np

_BITS = 16


@dataclass(frozen=True)
class ShiftedCurve:
    """A Hilbert curve through a shifted grid over a projection of unit vectors.

    Nearby points separated by a cell boundary on one curve are likely to stay close on another.
    """

    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def random(
        cls, n_dims: int, n_axes: int, rng: np.random.Generator
    ) -> "ShiftedCurve":
        """Create a curve over up to ``n_axes`` random orthogonal directions."""
        directions, _ = np.linalg.qr(rng.normal(size=(n_dims, n_axes)))
        return cls(directions * n_dims**0.5, rng.random(directions.shape[1]))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sort key, as a row of bytes that sorts in curve order."""
        # Map the roughly standard normal projections to a roughly uniform distribution on (0, 1).
        uniform_coords = (np.tanh(0.85 * unit_vectors @ self.projection) + 1) / 2
        return hilbert_keys(
            ((uniform_coords + self.shift) * (1 << _BITS - 1)).astype(np.uint32), _BITS
        )


def hilbert_keys(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as zero-padded big-endian bytes.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(grid_coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.vstack(
        [(axes >> level & 1).astype(np.uint8) for level in range(bits)[::-1]]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
