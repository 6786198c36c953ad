"""Hilbert curve indexing in any number of dimensions (Skilling 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as a row of big-endian bytes, for each row of grid coordinates below ``2 ** bits``.

    Cells with consecutive indices are adjacent, so a contiguous index range covers a compact region.
    """
    axes = np.ascontiguousarray(coordinates.T, np.int32).copy()
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    # Starting at the most significant bit, transform the lower bits into the frame of their enclosing sub-cube.
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits of all axes now gives the Gray code of the index.
    gray_code = np.concatenate([(axes & mask) != 0 for mask in (*bit_masks, 1)])
    return np.ascontiguousarray(
        np.packbits(np.logical_xor.accumulate(gray_code), axis=0).T
    )
