"""Vectorized hashing helpers for NumPy arrays."""

import numpy as np

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values. Each output bit depends on every input bit."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
