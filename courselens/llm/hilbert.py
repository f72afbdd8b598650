"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. Consecutive indices always belong to adjacent cells.

    Args:
        cells: one row per cell of non-negative integer coordinates below ``2 ** bits``, at most 63 bits in total.
    """
    axes = np.array(cells.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaving the bits of the transformed coordinates gives the key in Gray code, which is decoded here.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
