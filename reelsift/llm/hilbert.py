"""Places on a Hilbert curve, on which rows that follow each other are close in every dimension."""

from __future__ import annotations

import numpy as np


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell numbers on the curve, as bytes that sort in its order.

    ``cells`` has a column per dimension, with numbers of ``bits`` bits. The turns of the curve are
    undone one bit at a time, for all rows at once (Skilling, 2004).
    """
    axes = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        below = bit - 1
        for axis in axes:
            turned = (axis & bit) > 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
        bit >>= 1
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    flips = np.zeros(axes.shape[1], np.int64)
    bit = top
    while bit > 1:
        flips ^= np.where(axes[-1] & bit, bit - 1, 0)
        bit >>= 1
    axes ^= flips
    planes = [(axes >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)
