"""Map vectors to keys on multiple Hilbert curves, each with its own random projection and shift."""

from dataclasses import dataclass

import numpy as np

AXES, BITS = 9, 7
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates using Skilling's (2004) transpose algorithm."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    gray = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class Curves:
    """An ensemble of Hilbert curves. Neighbours split by a cell boundary on one curve are likely to be close on another."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int = 0) -> "Curves":
        """Fit random projections that favour the sample's high-variance directions, scaled to unit variance."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        scale = np.abs(centred).max() or 1.0
        n_dims = len(centre)
        # Use full orthogonal bases to minimize redundancy between curves.
        bases = [
            np.linalg.qr(rng.normal(size=(n_dims,) * 2))[0]
            for _ in range(AXES * n_curves // n_dims + 1)
        ]
        directions = (
            (centred / scale).T
            @ (centred / scale)
            @ np.hstack(bases)[:, : AXES * n_curves]
        )
        std = (centred / scale @ directions).std(axis=0) * scale
        projections = (directions / np.where(std > 0, std, 1)).reshape(
            n_dims, AXES, n_curves
        )
        return cls(
            centre,
            projections.transpose(2, 0, 1),
            rng.uniform(0, MAX_SHIFT, (n_curves, AXES)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key on each curve."""
        centred, keys = vectors - self.centre, []
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF to spread vectors evenly across cells and keep them all within the grid.
            quantiles = (1 + np.tanh(0.85 * np.nan_to_num(centred @ projection))) / 2
            keys.append(
                hilbert_keys(
                    ((quantiles + shift) / (1 + MAX_SHIFT) * 2**BITS).astype(np.int64),
                    BITS,
                )
            )
        return np.stack(keys, axis=1)
