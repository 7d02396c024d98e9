"""Helpers for processing Arrow list columns as flat NumPy arrays within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_lists(sizes: np.ndarray) -> np.ndarray:
    """Return the position of each flattened element within its parent list."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices that exceed ``target_size`` by less than their last row's size."""
    starts, _ = find_runs((np.cumsum(sizes) - sizes) // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``target_bytes`` bytes."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)
