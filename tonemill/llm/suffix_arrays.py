"""Build and merge suffix arrays for shards that fit in one task."""

import numpy as np

from tonemill.llm.batches import mark_run_starts, overlapping_view, slice_by_weight

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << POSITION_BITS) - 1
INITIAL_SORT_DEPTH = 5
LANE_LENGTH = 61
SEARCH_BLOCK_SIZE = 2048


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Uses Larsson-Sadakane prefix doubling. Suffixes that are tied so far form a group, whose rank
    is its index in the array. Each pass doubles the sorted depth by sorting every unsorted group
    by the ranks that many bytes ahead; singleton groups are never revisited. The input is treated
    as zero-padded.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES:,} bytes")
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    slots = np.arange(size, dtype=np.int32)
    prefixes = (
        overlapping_view(data, ">u8") >> np.uint64(64 - 8 * INITIAL_SORT_DEPTH)
    ).astype(np.int64)
    keys = prefixes << POSITION_BITS | slots
    sorted_depth = INITIAL_SORT_DEPTH
    while len(keys):
        keys.sort()
        positions = keys & MAX_SHARD_BYTES
        suffix_array[slots] = positions
        if sorted_depth >= depth:
            break
        is_group_start = mark_run_starts(keys >> POSITION_BITS)
        group_rank = np.maximum.accumulate(slots * is_group_start) + 1
        rank[positions] = group_rank
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        positions = positions[unsorted]
        group_rank = group_rank[unsorted]
        next_rank = rank.take(positions + sorted_depth, mode="clip")
        keys = (
            group_rank.astype(np.int64) << POSITION_BITS | next_rank
        ) << POSITION_BITS | positions
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from each suffix to the next,
    so comparison resumes from there. The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    rank = np.full(size + 1, -1, np.int32)
    rank[suffix_array] = np.arange(size, dtype=np.int32)
    uint64_view = overlapping_view(data, "<u8", limit + 8)
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(-(-size // LANE_LENGTH), np.int64)
    for step in range(min(LANE_LENGTH, size)):
        positions = np.arange(step, size, LANE_LENGTH)
        lane_ranks = rank[positions]
        predecessors = suffix_array[lane_ranks - 1]
        lane_lcp = lane_lcp[: len(positions)]
        active_lanes = np.flatnonzero(lane_ranks > 0)
        while len(active_lanes):
            n_matched = lane_lcp[active_lanes]
            diff_bits = (
                uint64_view[positions[active_lanes] + n_matched]
                ^ uint64_view[predecessors[active_lanes] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lane_lcp[active_lanes] = np.minimum(n_matched, limit)
            active_lanes = active_lanes[(diff_bits == 0) & (n_matched < limit)]
        lcp[lane_ranks] = lane_lcp = np.minimum(
            lane_lcp, size - np.maximum(positions, predecessors)
        )
        # Suffixes tied at the sorted depth may swap order one byte later; reset the carried LCP if they do.
        lane_lcp = np.maximum(lane_lcp - 1, 0) * (
            rank[predecessors + 1] < rank[positions + 1]
        )
    return lcp


def mark_valid_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions where a ``length``-byte substring fits within its segment."""
    sizes = np.diff(offsets)
    tail_sizes = np.minimum(sizes, length - 1)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([sizes - tail_sizes, tail_sizes]).ravel(),
    )


def mark_repeated_starts(
    data: np.ndarray, offsets: np.ndarray, length: int, shard_bytes: int
) -> np.ndarray:
    """Return a mask of the start positions of ``length``-byte substrings that occur more than once in ``data``.

    Substrings lie within the segments delimited by ``offsets``, and the segments are grouped into shards.
    Each shard's suffix array finds the duplicates within it and yields a sorted list of its distinct
    substrings; merging these lists pairwise finds the duplicates across shards.
    """
    is_repeated = np.zeros(len(data), bool)
    is_valid_start = mark_valid_starts(offsets, length)
    sorted_lists = []
    for segments in slice_by_weight(np.diff(offsets), shard_bytes):
        shard_start, shard_end = offsets[[segments.start, segments.stop]].tolist()
        suffix_array = build_suffix_array(data[shard_start:shard_end], length)
        substring_ids = np.cumsum(
            build_lcp_array(data[shard_start:shard_end], suffix_array, length) < length,
            dtype=np.int32,
        )
        fits_segment = is_valid_start[shard_start:shard_end][suffix_array]
        starts = suffix_array[fits_segment] + shard_start
        is_first = mark_run_starts(substring_ids[fits_segment])
        is_repeated[starts[~(is_first & np.roll(is_first, -1))]] = True
        sorted_lists.append(starts[is_first])
    substrings = overlapping_view(data, f"S{length}")
    while len(sorted_lists) > 1:
        sorted_lists = [
            *sorted_lists[2:],
            _merge(substrings, sorted_lists[0], sorted_lists[1], is_repeated),
        ]
    return is_repeated


def _merge(
    substrings: np.ndarray, left: np.ndarray, right: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Merge two sorted lists of distinct substrings by binary search, flagging common ones in ``is_repeated``."""
    insertion_points = np.zeros(len(right), np.int64)
    is_new = np.ones(len(right), bool)
    block_starts = np.arange(0, len(left), SEARCH_BLOCK_SIZE)
    right_offsets = np.append(
        _lower_bounds(substrings, right, substrings[left[block_starts]]), len(right)
    )
    for block_start, low, high in zip(block_starts, right_offsets, right_offsets[1:]):
        block = substrings[left[block_start : block_start + SEARCH_BLOCK_SIZE]]
        for start in range(low, high, SEARCH_BLOCK_SIZE):
            part = slice(start, min(start + SEARCH_BLOCK_SIZE, high))
            queries = substrings[right[part]]
            indices = np.searchsorted(block, queries, "right") - 1
            is_match = block[indices] == queries
            is_repeated[left[block_start + indices[is_match]]] = True
            insertion_points[part], is_new[part] = block_start + indices + 1, ~is_match
    is_repeated[right[~is_new]] = True
    return np.insert(left, insertion_points[is_new], right[is_new])


def _lower_bounds(
    substrings: np.ndarray, starts: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """For each query, return how many of the sorted substrings at ``starts`` are smaller."""
    n_smaller = np.zeros(len(queries), np.int64)
    for bit in reversed(range(len(starts).bit_length())):
        probe = np.minimum(n_smaller + (1 << bit), len(starts))
        n_smaller = np.where(substrings[starts[probe - 1]] < queries, probe, n_smaller)
    return n_smaller
