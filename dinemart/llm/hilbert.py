"""Sort keys that order randomly projected vectors along a Hilbert curve."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 12
BITS = 16


@dataclass(frozen=True)
class HilbertCurve:
    """A projection onto at most `AXES` axes, with the per-axis `origin` and `scale` of the curve's grid."""

    axes: np.ndarray
    origin: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> HilbertCurve:
        """Fit a curve with random axes to `sample`, offsetting the grid so that cell boundaries vary by seed."""
        rng = np.random.default_rng(seed)
        axes = np.linalg.qr(
            rng.normal(size=(sample.shape[1], min(sample.shape[1], AXES)))
        ).Q
        q1, median, q3 = np.quantile(sample @ axes, [0.25, 0.5, 0.75], axis=0)
        scale = np.where(q3 > q1, (q3 - q1) / 2, 1.0)
        return cls(axes, median + scale * rng.uniform(-0.5, 0.5, len(scale)), scale)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index as a row of bytes. Arctan maps unbounded values onto the grid."""
        normalized = (
            np.nan_to_num(np.arctan((vectors @ self.axes - self.origin) / self.scale))
            / np.pi
            + 0.5
        )
        return hilbert_index((normalized * (2**BITS - 1)).astype(np.uint16), BITS)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell as a row of bytes, most significant bit first.

    `cells` has a column of `bits`-bit coordinates per axis (Skilling, "Programming the Hilbert Curve", 2004).
    """
    axes = cells.T.astype(np.int32, order="C")
    levels = [1 << bit for bit in reversed(range(bits))]
    # From the coarsest level down, rotate and reflect the lower bits into the frame of their sub-cube.
    for level in levels[:-1]:
        for axis in axes:
            in_upper_half = axis & level != 0
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(in_upper_half, level - 1, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate([axes & level != 0 for level in levels])
    return np.packbits(np.logical_xor.accumulate(gray_code).T, axis=1)
