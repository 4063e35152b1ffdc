"""Task-local ragged array helpers. Rows are stored as flat NumPy values plus row start offsets and a final end offset."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any of ``columns`` changes value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def iter_batch_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_offsets(column: ArrowColumn) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())


def from_binary(column: ArrowColumn, dtype=np.uint8) -> RaggedArray:
    """Reinterpret a string or binary column as a ragged array of ``dtype``. Nulls become empty rows."""
    array = _combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
    _, offsets, data = array.buffers()
    if not len(array) or not data:
        return np.empty(0, dtype), np.zeros(len(array) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets) -> pa.Array:
    """Pack each row into a single binary value, which the JVM transfers as opaque bytes."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_lists(column: ArrowColumn) -> RaggedArray:
    """Convert a list column to a ragged array. Null lists become empty rows."""
    array = _combine_chunks(column)
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def code_points(texts: ArrowColumn) -> RaggedArray:
    """Decode valid UTF-8 strings into a ragged array of Unicode code points. Nulls become empty rows."""
    values = np.frombuffer(
        from_binary(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return values, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
