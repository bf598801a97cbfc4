"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np

KEY_BITS = 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    Cells with consecutive keys are adjacent. A row's coordinates may use at most ``KEY_BITS`` bits
    in total.
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def point_hilbert_keys(points: np.ndarray, low: float, high: float) -> np.ndarray:
    """Quantise points to the finest grid between ``low`` and ``high`` and return their Hilbert keys.

    Out-of-range coordinates are clipped to the edge of the grid.
    """
    points = points[:, :KEY_BITS]
    bits = min(KEY_BITS // points.shape[1], 20)
    cells = (points - low) * (2**bits / max(high - low, 1))
    return hilbert_keys(cells.clip(0, 2**bits - 1).astype(np.int64), bits)
