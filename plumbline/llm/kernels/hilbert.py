"""Hilbert curve indices in any number of dimensions (Skilling 2004, "Programming the Hilbert curve")."""

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``. Coordinates must be less than ``2 ** bits``."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Transform the sub-cube to the curve's orientation: reflect the first axis, or swap it with this one.
            upper_half = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask & (upper_half - 1)
            axes[0] ^= swap_mask | low_mask & -upper_half
            axis ^= swap_mask
    gray_code = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
