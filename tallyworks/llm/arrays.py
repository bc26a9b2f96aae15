"""NumPy helpers for ragged arrays stored as flat values and offsets, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

Columns = Sequence[np.ndarray]

_SMALL_VALUE_LIMIT = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for empty rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def composite_sort_keys(columns: Columns) -> np.ndarray:
    """Encode each row as one integer that preserves unsigned lexicographic order, using ranks to avoid overflow."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = column.astype(np.uint64)
        large_indices = np.flatnonzero(codes >= _SMALL_VALUE_LIMIT)
        codes[large_indices] = (
            _SMALL_VALUE_LIMIT + np.unique(codes[large_indices], return_inverse=True)[1]
        )
        bit_width = int(codes.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bit_width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys <<= bit_width
        keys |= codes.view(np.int64)
    return keys


def sum_by_key(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum the last column grouped by the others. Returns the key columns and sums in ascending key order."""
    *key_columns, values = columns
    keys = composite_sort_keys(key_columns) if len(key_columns) > 1 else key_columns[0]
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    first_indices = order[offsets[:-1]]
    return *(column[first_indices] for column in key_columns), row_sums(
        values[order], offsets
    )


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_values`` for ``keys``. Returns a mask of the keys found and the indices of the matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by edges ``(left[i], right[i])``. Each label is its component's smallest index."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of an Arrow string or binary array. Nulls become empty rows."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from flat values and row offsets, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
