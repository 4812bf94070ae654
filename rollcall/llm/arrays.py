"""Helpers for serializing NumPy arrays to Spark binary columns and hashing them."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize an array to one binary value, or one per slice between consecutive ``bounds``."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(values.ravel().view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column into a single concatenated array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs where all columns are constant, including 0 and the length."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices whose item sizes sum to roughly ``target_size``."""
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(np.cumsum(sizes) // target_size))
    ]


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def hash_uint64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers. Each salt gives an independent hash function."""
    # Constants from the SplitMix64 generator.
    values = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
