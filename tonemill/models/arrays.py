"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened values, along with the start offset and length of each list."""
    lengths = lists.value_lengths().to_numpy()
    return lists.flatten().to_numpy(), np.cumsum(lengths) - lengths, lengths


def to_matrix(rows: pa.ListArray | pa.BinaryArray, width: int) -> np.ndarray:
    """Convert lists, or binary rows from ``to_packed``, to a matrix. Every row must have ``width`` values."""
    if pa.types.is_list(rows.type):
        return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)
    if pa.types.is_large_binary(rows.type):
        rows = rows.cast(pa.binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    row_start, row_end = np.frombuffer(
        offsets_buffer, np.int32, 2, 4 * rows.offset
    ).tolist()
    dtype = np.dtype(f"f{(row_end - row_start) // width}")
    return np.frombuffer(data_buffer, dtype, len(rows) * width, row_start).reshape(
        len(rows), width
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a floating-point matrix into a binary value."""
    data_buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    rows = pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, data_buffer]
    )
    return rows.cast(pa.binary())


def pack_lists(lists: pa.ListArray, dtype: np.dtype) -> pa.BinaryArray:
    """Pack each list of integers into a binary value. All integers must fit in ``dtype``."""
    values, starts, _ = flatten_lists(lists)
    offsets = (np.append(starts, len(values)) * dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lists),
        [None, *map(pa.py_buffer, (offsets, values.astype(dtype)))],
    )


def unpack_lists(rows: pa.BinaryArray, dtype: np.dtype) -> pa.ListArray:
    """Decode binary values from ``pack_lists`` back into lists of integers."""
    rows = rows.cast(pa.binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(rows) + 1, 4 * rows.offset
    )
    value_offsets = (byte_offsets - byte_offsets[0]) // dtype.itemsize
    return pa.ListArray.from_arrays(
        value_offsets,
        np.frombuffer(data_buffer, dtype, value_offsets[-1], byte_offsets[0]).astype(
            np.int32
        ),
    )
