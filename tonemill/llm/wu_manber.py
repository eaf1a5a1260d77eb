"""Wu-Manber multi-pattern search, with words as the alphabet."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.llm.batches import HASH_MULTIPLIERS, ranges, slice_by_weight

MAX_BLOCK_WORDS = 3
MAX_TABLE_BITS = 25
LANE_WORDS = 64
COMPARISON_BATCH_SIZE = 1 << 18


class PatternTable:
    """A search index of distinct patterns of ``length`` words, beginning at ``starts`` in ``words``.

    A *block* is a few consecutive words. ``shifts`` maps a block's hash to how far a window ending in
    that block can advance before any pattern could match. Patterns are bucketed by the hash of their
    last block, and ordered within a bucket by the hash of their first.
    """

    def __init__(
        self, words: pa.Array, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.words, self.length = words, length
        self.block = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        n_blocks = length - self.block + 1
        self.table_bits = min(
            (16 * n_blocks * len(starts)).bit_length(), MAX_TABLE_BITS
        )
        self.shifts = np.full(
            1 << self.table_bits, n_blocks, np.min_scalar_type(n_blocks)
        )
        for offset in range(n_blocks):
            self.shifts[self._slots(hashes, starts + offset)] = n_blocks - 1 - offset
        buckets = self._buckets(hashes, starts)
        self.numbers = np.argsort(buckets)
        self.buckets, self.starts = buckets[self.numbers], starts[self.numbers]

    def search(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in ``words``."""
        candidates = self._scan(hashes)
        buckets = self._buckets(hashes, candidates)
        bucket_starts = np.searchsorted(self.buckets, buckets)
        bucket_sizes = np.searchsorted(self.buckets, buckets, "right") - bucket_starts
        matches = [np.empty((2, 0), np.int64)]
        for batch in slice_by_weight(bucket_sizes, COMPARISON_BATCH_SIZE):
            positions = np.repeat(candidates[batch], bucket_sizes[batch])
            patterns = ranges(bucket_starts[batch], bucket_sizes[batch])
            for offset in range(self.length):
                is_match = pc.equal(
                    words.take(positions + offset),
                    self.words.take(self.starts[patterns] + offset),
                )
                is_match = is_match.to_numpy(zero_copy_only=False)
                positions = positions[is_match]
                patterns = patterns[is_match]
            matches.append(np.stack([positions, self.numbers[patterns]]))
        return tuple(np.concatenate(matches, axis=1))

    def _scan(self, hashes: np.ndarray) -> np.ndarray:
        """Return the window positions that the shift table cannot rule out, scanning many lanes in lockstep."""
        n_windows = len(hashes) - self.length + 1
        positions = np.arange(0, n_windows, LANE_WORDS)
        lane_ends = np.minimum(positions + LANE_WORDS, n_windows)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[
                self._slots(hashes, positions + self.length - self.block)
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        block_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.block):
            block_hashes = (block_hashes + hashes[starts + offset]) * HASH_MULTIPLIERS[
                0
            ]
        return (block_hashes >> np.uint64(64 - self.table_bits)).view(np.int64)

    def _buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_slots = self._slots(hashes, starts + self.length - self.block)
        return suffix_slots << self.table_bits | self._slots(hashes, starts)
