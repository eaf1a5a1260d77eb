"""Encode text to token ids with a pretrained ``tokenizers`` file, caching distinct words per worker."""

from __future__ import annotations

import json
import re
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tonemill.llm.batches import to_binary_array, byte_view

ENCODE_BATCH_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20

# Tokenizer pipeline steps known never to depend on context across a boundary from ``_mark_split_points``.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_REGEX_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
LOWERCASE_NORMALIZER = {"type": "Lowercase"}
NORMALIZERS = [
    LOWERCASE_NORMALIZER,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# A word of Latin-1 or basic Cyrillic letters, which these steps neither split nor recompose.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points starting at U+0100.
BYTE_TO_UNICODE = {
    code: 256 + rank for rank, code in enumerate([*range(33), *range(127, 161), 173])
}
GAPS, MARKS = b" \n", b",."
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


class TextEncoder:
    """Gives exactly the library's ids for whole texts, without added special tokens.

    Most of the library's time goes into words that it has seen before. Where the tokenizer is of a
    kind that encodes words independently, texts are cut between words, and only unseen words are
    passed on. Any other tokenizer gets whole texts. The spelling of a special token inside a text gives
    that token, as in the library, unless ``markers_as_text`` is set.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, split_special_tokens: bool = False
    ):
        self.definition = tokenizer_json
        self.end_id = end_id
        self.markers_as_text = split_special_tokens
        config = json.loads(tokenizer_json)
        normalizers = _steps(config["normalizer"], "normalizers")
        pretokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        self.by_words = (
            pretokenizers
            in (
                [BYTE_LEVEL_REGEX_PRETOKENIZER],
                [WORD_SPLIT_PRETOKENIZER, BYTE_LEVEL_PRETOKENIZER],
            )
            and all(step in NORMALIZERS for step in normalizers)
            and all(map(_is_split_safe_token, config["added_tokens"]))
            and not config["model"].get("dropout")
        )
        self._lowercases = LOWERCASE_NORMALIZER in normalizers
        self._drops_spaces = WORD_SPLIT_PRETOKENIZER in pretokenizers
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def from_file(
        cls, path: str, end_id: int, split_special_tokens: bool = False
    ) -> TextEncoder:
        """Load a tokenizer JSON file. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, split_special_tokens)

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.markers_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the text offsets."""
        data, text_offsets = byte_view(texts)
        is_split_point = (
            _mark_split_points(data) if self.by_words else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)]
        return np.insert(
            ids.values.to_numpy(), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. If the cache overflows, reset it to just these words."""
        word_idx = pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
        cached_words = pa.concat_arrays([self._known, cache_misses])
        cached_ids = pa.concat_arrays(
            [self._known_ids, self._ask_library(cache_misses)]
        )
        ids = cached_ids.take(cache_idx)
        is_cache_full = cached_words.nbytes + cached_ids.nbytes > MAX_CACHE_BYTES
        self._known, self._known_ids = (
            (words, ids) if is_cache_full else (cached_words, cached_ids)
        )
        return ids

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words. Plain words go directly to the model, which is 5x faster than the full pipeline."""
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word_bytes in words.to_pylist():
            word = word_bytes.decode(errors="replace")
            if self.by_words and PLAIN_WORD_PATTERN.fullmatch(word):
                ids += [token.id for token in tokenize(self._spelled(word))]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
        )

    def _spelled(self, word: str) -> str:
        """Normalize and pre-tokenize a plain word as the tokenizer pipeline would."""
        word = word.lower() if self._lowercases else word
        word = word.lstrip() if self._drops_spaces else word
        return word.encode().decode("latin-1").translate(BYTE_TO_UNICODE)


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    """Return the steps of a tokenizer component, omitting ``trim_offsets``, which only affects offsets."""
    steps = component.get(sequence_key, [component]) if component else []
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


def _is_split_safe_token(token: dict) -> bool:
    """Check that an added token has no split point, is not a plain word and matches in any context."""
    is_context_sensitive = any(
        token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
    )
    return (
        bool(re.fullmatch(r"<[^\s,.]+>", token["content"])) and not is_context_sensitive
    )


def _mark_split_points(data: np.ndarray) -> np.ndarray:
    """Mark a split before each space or newline after non-whitespace, and each comma or period after an ASCII letter."""

    def is_in(byte_values: bytes) -> np.ndarray:
        return reduce(np.logical_or, (data == code for code in byte_values))

    is_non_space = data > ord(" ")
    lowercased = data | 0x20
    is_non_space[1:] &= (data[1:] < 0x80) | ~is_in(UNICODE_SPACE_BYTES)[:-1]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        is_non_space[:-1] & is_in(GAPS)[1:] | is_letter[:-1] & is_in(MARKS)[1:]
    )
    return is_split_point
