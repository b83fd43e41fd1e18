"""Executor-side NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GATHER_BATCH_SIZE = 1 << 16


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of every range."""
    bounds = offsets(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    dtype = values.dtype if values.dtype.kind in "fu" else np.int64
    totals = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets(lengths)[:-1][non_empty], dtype=dtype
    )
    return totals


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose total size is at most ``limit``. An oversized item gets its own range."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield start, end
        start = end


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the values in every range, in chunks to avoid holding all indices in memory at once."""
    chunks = (
        values.take(expand_ranges(starts[a:b], lengths[a:b]))
        for a, b in chunk_by_size(lengths, _GATHER_BATCH_SIZE)
    )
    return np.concatenate([values[:0], *chunks])


def index_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``keys``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(keys)).fill_null(-1).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the length of each list, treating null lists as empty."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per byte sequence."""
    offsets_buffer = pa.array(offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the length of each string or binary value, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = binary.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)
