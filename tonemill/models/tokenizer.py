"""Byte-level BPE tokenizers, stored as a table of tokens and their merge rules."""

from __future__ import annotations

import json
import secrets
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers.models import BPE

# The start, pad, end, unknown and mask tokens, in that order.
SPECIAL_TOKENS = ("<s>", "<pad>", "</s>", "<unk>", "<mask>")

# Merges apply within each match of this pattern.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)

# The last character of a whitespace run belongs to the next pre-token. Splitting there first avoids
# a lookahead in PRETOKENIZE_PATTERN, which would be slow and overflow on very long runs.
WHITE_SPACE = r"\t-\r\x{85}\p{Z}"
WHITE_SPACE_END_PATTERN = rf"([{WHITE_SPACE}])([{WHITE_SPACE}][^{WHITE_SPACE}])"

# Encoding copies its input several times, so large batches are processed in chunks of whole texts.
BYTES_PER_BATCH = 1 << 20
# A Python worker may deserialize the tokenizer for every task, so engines are cached per vocabulary.
ENGINE_CACHE_SIZE = 2

# These bytes map to their Latin-1 characters; the rest map, in order, to code points from U+0100.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LEVEL_TO_LATIN1 = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=0x100)
)


@dataclass(frozen=True)
class TokenIds:
    """Special token ids and vocabulary size."""

    start: int
    pad: int
    end: int
    unknown: int
    mask: int
    size: int

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.size - 1)

    @property
    def special(self) -> tuple[int, ...]:
        return self.start, self.pad, self.end, self.unknown, self.mask


class Tokenizer:
    """Encodes text using a vocabulary table of ``token_code``, ``token``, ``merge_left``, ``merge_right``.

    Merges apply in ascending ``token_code`` order, or by ``merge_rank`` if that column exists. Nulls are
    treated as empty strings, and special tokens such as ``<mask>`` in the input as ordinary text.
    """

    def __init__(self, vocabulary: pa.Table, lowercase: bool = False):
        self.vocabulary = vocabulary.sort_by("token_code")
        self.lowercase = lowercase
        codes = _build_token_code_map(vocabulary)
        if missing := [token for token in SPECIAL_TOKENS if token not in codes]:
            raise ValueError(f"the vocabulary lacks the special tokens {missing}")
        self.ids = TokenIds(
            *(codes[token] for token in SPECIAL_TOKENS), max(codes.values()) + 1
        )

    @classmethod
    def from_json(cls, content: str | bytes, lowercase: bool = False) -> Tokenizer:
        """Read a file of the ``tokenizers`` library. Missing special tokens get the next ids."""
        config = json.loads(content)
        codes = config["model"]["vocab"] | {
            t["content"]: t["id"] for t in config["added_tokens"]
        }
        for token in SPECIAL_TOKENS:
            if token not in codes:
                codes[token] = max(codes.values()) + 1
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        merges = {
            left + right: (left, right, rank)
            for rank, (left, right) in enumerate(pairs)
        }
        lefts, rights, ranks = zip(
            *(merges.get(token, ("", "", -1)) for token in codes)
        )
        columns = {
            "token_code": list(codes.values()),
            "token": list(codes),
            "merge_left": lefts,
            "merge_right": rights,
            "merge_rank": ranks,
        }
        return cls(pa.table(columns), lowercase)

    def encode(self, texts: pa.Array, max_len: int | None = None) -> pa.ListArray:
        """Tokenize each text, adding start and end ids and truncating the content to fit ``max_len``."""
        texts = texts.fill_null("")
        if self.lowercase:
            # Arrow's lowercasing does not handle Unicode special casing, such as the final sigma.
            texts = pa.array([text.lower() for text in texts.to_pylist()], pa.string())
        batch_size = max(1, len(texts) * BYTES_PER_BATCH // max(texts.nbytes, 1))
        offsets = range(0, max(len(texts), 1), batch_size)
        ids = np.concatenate(
            [self._engine.encode(texts.slice(offset, batch_size)) for offset in offsets]
        )
        starts = np.flatnonzero(ids == self.ids.start)
        lengths = np.diff(starts, append=len(ids))
        if max_len is not None and (lengths > max_len).any():
            positions = np.arange(len(ids)) - np.repeat(starts, lengths)
            ids = ids[(positions < max_len - 1) | (ids == self.ids.end)]
            lengths = np.minimum(lengths, max_len)
        return pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()).astype(np.int32), ids
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_engine"}

    @cached_property
    def _engine(self) -> _Engine:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.vocabulary.schema) as writer:
            writer.write_table(self.vocabulary)
        return _get_engine(sink.getvalue().to_pybytes(), self.ids)


@lru_cache(ENGINE_CACHE_SIZE)
def _get_engine(vocabulary: bytes, ids: TokenIds) -> _Engine:
    return _Engine(pa.ipc.open_stream(vocabulary).read_all(), ids)


class _Engine:
    """Encodes a batch of texts in one native call, delimited by unguessable random markers."""

    def __init__(self, vocabulary: pa.Table, ids: TokenIds):
        if "merge_rank" in vocabulary.column_names:
            vocabulary = vocabulary.sort_by("merge_rank")
        codes = _build_token_code_map(vocabulary)
        pairs = zip(
            vocabulary["merge_left"].to_numpy(), vocabulary["merge_right"].to_numpy()
        )
        # Disable the word cache: the library never frees it, and each word is tokenized only once here.
        bpe = BPE(codes, [pair for pair in pairs if pair[0]], cache_capacity=0)
        # tiktoken merges any adjacent pair that forms a token. This is equivalent to applying the
        # merge rules once the tokens those rules can never produce are excluded.
        reachable = [
            token
            for token in codes
            if [piece.value for piece in bpe.tokenize(token)] == [token]
        ]
        ranks = {
            token.translate(BYTE_LEVEL_TO_LATIN1).encode("latin-1"): n
            for n, token in enumerate(reachable)
        }
        marker_prefix = f"\x00{secrets.token_urlsafe(12)}"
        self.start, self.end, self.cut = markers = [
            marker_prefix + suffix for suffix in "sec"
        ]
        special = {marker: n for n, marker in enumerate(markers, start=len(reachable))}
        self.encoding = tiktoken.Encoding(
            "bpe",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self.code_of_rank = np.array(
            [*map(codes.get, reachable), ids.start, ids.end], np.int32
        )

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Return a flat array of token ids, with each text wrapped in start and end ids."""
        segmented = pc.replace_substring_regex(
            texts, WHITE_SPACE_END_PATTERN, rf"\1{self.cut}\2"
        )
        delimited = pc.binary_join_element_wise(
            self.start, segmented.cast(pa.string()), self.end, ""
        )
        joined = "".join(delimited.to_numpy(zero_copy_only=False))
        ranks = self.encoding.encode_to_numpy(joined, allowed_special="all")
        return self.code_of_rank[ranks[ranks < len(self.code_of_rank)]]


def _build_token_code_map(vocabulary: pa.Table) -> dict[str, int]:
    return dict(
        zip(
            vocabulary["token"].to_numpy(), vocabulary["token_code"].to_numpy().tolist()
        )
    )
