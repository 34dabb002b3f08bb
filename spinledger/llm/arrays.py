"""Small NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# Odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A well-mixed unsigned 64-bit hash of each integer. Different integers never collide."""
    mixed = values.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start, start + 1, ...` of the given sizes, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows with equal keys begins, and where the last one ends."""
    cuts = np.ones(len(keys[0]) + 1, bool)
    cuts[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(cuts)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of items, each of which exceeds `budget` by less than its last item."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    ):
        yield slice(start, stop)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code from 0 for each value, equal for equal values, and each code's first position."""
    codes, _ = pd.factorize(values)
    return codes, find_run_offsets(np.maximum.accumulate(codes))[:-1]


def lookup_indices(distinct: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The position of each value among the `distinct` ones, or -1."""
    return pd.Index(distinct).get_indexer(values)


def to_binary_array(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of the rows between each two bounds, as an Arrow binary array."""
    offsets = pa.array(bounds * rows.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(rows).view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values between each two bounds, as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), values)


def matrix_to_list_array(table: np.ndarray) -> pa.Array:
    """The rows of a two-dimensional array, as an Arrow list array."""
    return to_list_array(table.ravel(), np.arange(len(table) + 1) * table.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Columns of one length as an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
