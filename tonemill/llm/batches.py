"""Array helpers for processing Arrow batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size to bound task memory.
PORTION_BYTES = 2 << 20
# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# LOW_BYTE_MASKS[n] selects the lowest n bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at ``offsets``, which count elements rather than bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into one list per row. ``row_indices`` gives each value's row and must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def overlapping_view(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Return a sliding view over ``data`` plus ``padding`` zero bytes, where element ``i`` starts at byte ``i``."""
    padded = np.concatenate(
        [data, np.zeros(padding + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``. An oversized element gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size_col: str, limit: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``size_col`` holds at most ``limit`` bytes. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch[size_col]), limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    limit: int,
    size_col: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by numeric ``keys`` so that no group spans multiple batches.

    Each batch holds as many groups as fit in ``limit``, and at least one. The limit counts bytes of
    ``size_col`` if given, otherwise rows. This lets many small groups share one vectorized call.
    """

    def pack_groups(
        rows: pa.RecordBatch, group_starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        cumulative_sizes = (
            lengths_to_offsets(byte_lengths(rows[size_col]))[group_starts]
            if size_col
            else group_starts
        )
        for group_slice in slice_by_weight(np.diff(cumulative_sizes), limit):
            yield rows[group_starts[group_slice.start] : group_starts[group_slice.stop]]

    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_starts = np.flatnonzero(
            mark_run_starts(*(rows[key].to_numpy() for key in keys))
        )
        yield from pack_groups(rows, group_starts)
        pending_group = rows[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group
