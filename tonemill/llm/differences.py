"""Delta encoding of each text's shingle set relative to a centre text.

A difference consists of ``lost`` (removed shingles, stored as their first positions in the centre) and
``gained`` (added shingles, stored as the word runs that cover them). The symmetric difference of two texts
equals that of their deltas, so their similarity can be computed without the texts or the centre.
"""

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
    lengths_to_segment_ids,
    ranges,
)
from tonemill.llm.words import TokenizedTexts

DIFFERENCE_SCHEMA = (
    "n_shingles long, lost array<int>, gained array<binary>, n_changed long"
)
NUMBER_BITS = 32
NUMBER_MASK = (1 << NUMBER_BITS) - 1


def _encode_memberships(rows: np.ndarray, element_ids: np.ndarray) -> np.ndarray:
    """Pack each (row, element id) set membership into a single sortable integer key."""
    return rows << NUMBER_BITS | element_ids


class CentreComparison:
    """Compares each text with the text at row ``centre`` of the same batch. Every text must contain a word."""

    def __init__(self, texts: pa.Array, centre: np.ndarray, shingle_words: int):
        self._words = TokenizedTexts(texts)
        self._centre = centre
        self._text, self._starts, self._lengths = self._words.windows(shingle_words)
        shingle_ids = self._words.window_numbers(self._starts, self._lengths)
        self._held, self._first_window = np.unique(
            _encode_memberships(self._text, shingle_ids), return_index=True
        )
        self._is_new = ~self._holds(centre[self._text], shingle_ids)
        self._sizes = np.bincount(self._held >> NUMBER_BITS, minlength=len(texts))

    def similarities(self, rows: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity between each text in ``rows`` and its centre."""
        shared_keys = self._held[~self._is_new[self._first_window]]
        n_shared = np.bincount(shared_keys >> NUMBER_BITS, minlength=len(self._sizes))[
            rows
        ]
        return n_shared / (
            self._sizes[rows] + self._sizes[self._centre[rows]] - n_shared
        )

    def differences(self, rows: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return the ``DIFFERENCE_SCHEMA`` columns for the whole batch, with empty lists for texts not in ``rows``.

        ``rows`` must be ascending. ``n_changed`` is the size of a difference: removed shingles plus added words.
        """
        n_texts = len(self._sizes)
        centres = self._centre[rows]
        centre_key_idx = ranges(
            lengths_to_offsets(self._sizes)[centres], self._sizes[centres]
        )
        lost_rows = np.repeat(rows, self._sizes[centres])
        is_lost = ~self._holds(lost_rows, self._held[centre_key_idx] & NUMBER_MASK)
        lost_rows = lost_rows[is_lost]
        window_idx = self._first_window[centre_key_idx[is_lost]]
        lost_positions = (
            self._starts[window_idx] - self._words.firsts[self._text[window_idx]]
        )

        run_offsets = np.append(
            np.flatnonzero(mark_run_starts(self._text, self._is_new)), len(self._text)
        )
        is_gained = self._is_new[run_offsets[:-1]] & np.isin(
            self._text[run_offsets[:-1]], rows
        )
        first = run_offsets[:-1][is_gained]
        last = run_offsets[1:][is_gained] - 1
        gained_rows = self._text[first]
        start = self._starts[first]
        end = self._starts[last] + self._lengths[last]
        n_bytes = self._words.bounds[end] - self._words.bounds[start]
        runs = to_binary_array(
            self._words.data[ranges(self._words.bounds[start], n_bytes)],
            lengths_to_offsets(n_bytes),
        )
        return {
            "n_shingles": self._sizes,
            "lost": to_list_array(lost_positions.astype(np.int32), lost_rows, n_texts),
            "gained": to_list_array(runs, gained_rows, n_texts),
            "n_changed": np.bincount(
                np.append(lost_rows, np.repeat(gained_rows, end - start)),
                minlength=n_texts,
            ),
        }

    def _holds(self, rows: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
        lookup_keys = _encode_memberships(rows, shingle_ids)
        return (
            self._held.take(np.searchsorted(self._held, lookup_keys), mode="clip")
            == lookup_keys
        )


class ShingleDifferences:
    """Computes pairwise similarities between texts that are delta-encoded against the same centre."""

    def __init__(self, batch: pa.RecordBatch, shingle_words: int):
        lost_ids = batch["lost"].flatten().to_numpy()
        runs = TokenizedTexts(batch["gained"].flatten())
        run_idx, starts, lengths = runs.windows(shingle_words)
        lost_rows, gained_rows = (
            lengths_to_segment_ids(batch[name].value_lengths().to_numpy())
            for name in ("lost", "gained")
        )
        gained_ids = runs.window_numbers(starts, lengths) + np.int64(
            lost_ids.max(initial=0) + 1
        )
        keys = np.unique(
            np.append(
                _encode_memberships(lost_rows, lost_ids),
                _encode_memberships(gained_rows[run_idx], gained_ids),
            )
        )

        # An edit shared by most texts means the centre is the outlier. Toggling it in every text (XOR)
        # preserves pairwise distances and leaves each text with only its own edits.
        majority_edits = np.flatnonzero(
            2 * np.bincount(keys & NUMBER_MASK) > len(batch)
        )
        keys = np.setxor1d(
            keys,
            _encode_memberships(np.arange(len(batch))[:, None], majority_edits).ravel(),
            assume_unique=True,
        )
        rows = keys >> NUMBER_BITS
        edit_ids = keys & NUMBER_MASK
        self._n_shingles = batch["n_shingles"].to_numpy()
        self._n_edits = np.bincount(rows, minlength=len(batch))

        is_shared = np.bincount(edit_ids)[edit_ids] > 1
        self._shared = edit_ids[is_shared]
        self._bounds = np.searchsorted(rows[is_shared], np.arange(len(batch) + 1))
        self._is_own = np.zeros(edit_ids.max(initial=0) + 1, bool)

    def similarities(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of ``row`` to each of ``candidates``, which must exclude ``row``."""
        row_edits = self._shared[self._bounds[row] : self._bounds[row + 1]]
        n_shared = self._bounds[candidates + 1] - self._bounds[candidates]
        self._is_own[row_edits] = True
        is_match = self._is_own[
            self._shared[ranges(self._bounds[candidates], n_shared)]
        ]
        self._is_own[row_edits] = False
        n_matching_edits = np.diff(
            np.searchsorted(np.flatnonzero(is_match), lengths_to_offsets(n_shared))
        )
        symmetric_diff_sizes = (
            self._n_edits[row] + self._n_edits[candidates] - 2 * n_matching_edits
        )
        total_sizes = self._n_shingles[row] + self._n_shingles[candidates]
        return (total_sizes - symmetric_diff_sizes) / (
            total_sizes + symmetric_diff_sizes
        )
