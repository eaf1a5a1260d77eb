"""End-to-end sentiment model: tokenizer, encoder and classification head."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from tonemill.models.arrays import pack_lists, unpack_lists
from tonemill.models.tokenizer import Tokenizer
from tonemill.models.weights import Weights


class Encoder(Protocol):
    """Encodes token id sequences as vectors of dimension ``width``."""

    kind: str
    dtype: type
    width: int
    weights: Weights

    def settings(self) -> dict:
        """Return the constructor arguments, excluding the weights."""

    def encode(self, input_ids: pa.ListArray) -> np.ndarray:
        """Return a matrix with one embedding row per input sequence."""


@dataclass(frozen=True)
class TextEncoder:
    """Pairs a tokenizer with an encoder, truncating each text to ``max_len`` tokens."""

    tokenizer: Tokenizer
    encoder: Encoder
    max_len: int = 256

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return self.encoder.encode(self.tokenizer.encode(texts, self.max_len))

    def packed_ids(self, texts: pa.Array) -> pa.BinaryArray:
        """Tokenize and truncate each text, packing its ids in the smallest dtype that fits the vocabulary."""
        return pack_lists(
            self.tokenizer.encode(texts, self.max_len), self.tokenizer.ids.dtype
        )

    def vectors_of_packed(self, packed_ids: pa.BinaryArray) -> np.ndarray:
        """Encode ``packed_ids``. The result is bit-identical to calling ``vectors`` on the original texts."""
        return self.encoder.encode(unpack_lists(packed_ids, self.tokenizer.ids.dtype))


@dataclass(frozen=True)
class Classifier:
    """A text encoder and the classification head that scores its embeddings."""

    text_encoder: TextEncoder
    head: Weights
