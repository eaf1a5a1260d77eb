"""Tokenize a batch of texts into words stored in flat arrays."""

import string

import numpy as np
import pyarrow as pa

from tonemill.llm.batches import (
    LOW_BYTE_MASKS,
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    mix64,
    overlapping_view,
    lengths_to_segment_ids,
    ranges,
)

SPACE = ord(" ")
# Word separators: either ASCII whitespace only, or every non-alphanumeric ASCII character.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts:
    """Texts lowercased (ASCII only) and split on ``separators``. A null text has no words.

    ``data`` holds all words in order, each followed by one space. Word ``i`` spans bytes ``bounds[i]``
    to ``bounds[i + 1]``, and text ``t`` spans words ``firsts[t]`` to ``firsts[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        raw, text_offsets = byte_view(texts)
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        delimited = np.insert(raw, text_offsets[1:], SPACE)
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        after_word = np.roll(in_word, 1) & ~in_word
        self.data = normalized[in_word | after_word]
        self.bounds = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.firsts = np.searchsorted(
            np.flatnonzero(after_word), text_offsets + np.arange(len(text_offsets))
        )
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def strings(self) -> pa.Array:
        """Return a zero-copy array of the words, each with its trailing space."""
        return to_binary_array(self.data, self.bounds)

    def texts(self) -> pa.Array:
        """Return a zero-copy array of the normalized texts."""
        return to_binary_array(self.data, self.bounds[self.firsts])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        lengths = np.diff(self.bounds) - 1
        n_chunks = (lengths + 7) >> 3
        word_ids = lengths_to_segment_ids(n_chunks)
        byte_offsets = ranges(0, n_chunks) << 3
        chunks = overlapping_view(self.data, "<u8")[
            self.bounds[word_ids] + byte_offsets
        ]
        chunks &= LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        return np.add.reduceat(
            mix64(chunks) * (byte_offsets + 1).view(np.uint64),
            lengths_to_offsets(n_chunks)[:-1],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each sliding window of ``width`` words.

        A text with at least one word but fewer than ``width`` yields a single window.
        """
        n_windows = np.maximum(self.counts - width + 1, self.counts > 0)
        text_ids = lengths_to_segment_ids(n_windows)
        return (
            text_ids,
            ranges(self.firsts[:-1], n_windows),
            np.minimum(self.counts, width)[text_ids],
        )

    def window_numbers(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Dictionary-encode windows as zero-based ids, which are equal if and only if the words are."""
        codes = self.strings().dictionary_encode().indices.to_numpy()
        width = int(lengths.max(initial=1))
        window_codes = np.empty((len(starts), width), np.int32)
        for offset in range(width):
            window_codes[:, offset] = np.where(
                offset < lengths, codes.take(starts + offset, mode="clip"), -1
            )
        return (
            to_binary_array(window_codes, np.arange(len(starts) + 1) * width)
            .dictionary_encode()
            .indices.to_numpy()
        )
