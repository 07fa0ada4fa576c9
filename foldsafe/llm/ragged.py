"""Ragged NumPy views of Arrow strings and lists: a flat array plus row offsets (`bounds`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row's values, which may be vectors. An empty row sums to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def iter_row_ranges(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most `limit` values. An oversized row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield start, stop
        start = stop


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array backed by `data` without copying; `bounds` are byte offsets."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def concat_rows(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the strings or binary values within each row."""
    data, offsets = flatten_bytes(strings)
    return from_bytes(data, offsets[bounds], strings.type)


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric list array. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)


def from_values(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array from flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of a string array."""
    utf32 = str(flatten_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_bounds(
        pc.utf8_length(strings).to_numpy()
    )


def from_code_points(code_points: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from flat code points."""
    data = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    byte_widths = (
        1
        + (code_points >= 0x80).astype(np.int8)
        + (code_points >= 0x800)
        + (code_points >= 0x10000)
    )
    return from_bytes(
        np.frombuffer(data, np.uint8),
        lengths_to_bounds(byte_widths)[bounds],
        pa.string(),
    )


def to_pylist(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
