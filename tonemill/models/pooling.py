"""Encoders that embed a text as the weighted mean of its token embeddings."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from tonemill.models.arrays import flatten_lists
from tonemill.models.weights import Weights

EMBEDDING_LAYER = "embedding"
# Small enough for a batch's running sums to fit in the CPU cache.
TEXTS_PER_BATCH = 256


class PoolingEncoder:
    """Single-step attention pooling with the start token as the query.

    Given a token embedding ``x`` and the start token embedding ``s``, the token's weight is
    ``exp(s . x / sqrt(width) + bias)``, so it does not depend on the surrounding text.
    """

    kind = "pooling"
    dtype = np.float64

    def __init__(self, weights: Weights, start_id: int):
        self.weights = Weights.of({EMBEDDING_LAYER: weights[EMBEDDING_LAYER]})
        self.start_id = start_id
        self.width = weights[EMBEDDING_LAYER].shape[1] - 1

    def settings(self) -> dict:
        return {"start_id": self.start_id}

    def encode(self, input_ids: pa.ListArray) -> np.ndarray:
        """Return one embedding per text. Tokens are summed in order, regardless of the rest of the batch."""
        ids, starts, lengths = flatten_lists(input_ids)
        longest_first = np.argsort(-lengths, kind="stable")
        means = np.empty((len(lengths), self.width))
        for rows in np.split(
            longest_first, range(TEXTS_PER_BATCH, len(lengths), TEXTS_PER_BATCH)
        ):
            sums = np.zeros((len(rows), self.width + 1))
            offsets = starts[rows]
            active_counts = len(rows) - np.cumsum(np.bincount(lengths[rows]))[:-1]
            for position, n_active in enumerate(active_counts):
                sums[:n_active] += self._terms.take(
                    ids[offsets[:n_active] + position], axis=0
                )
            means[rows] = sums[:, :-1] / sums[:, -1:]
        return means

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_terms"}

    @cached_property
    def _terms(self) -> np.ndarray:
        """Lookup table with one row per token: its weighted embedding followed by its weight."""
        embeddings = self.weights[EMBEDDING_LAYER][:, :-1]
        bias = self.weights[EMBEDDING_LAYER][:, -1]
        scores = (
            np.einsum("tw,w->t", embeddings, embeddings[self.start_id])
            / np.sqrt(self.width)
            + bias
        )
        attention_weights = np.exp(scores - scores.max())
        return np.column_stack(
            [embeddings * attention_weights[:, None], attention_weights]
        )
