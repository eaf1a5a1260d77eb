"""Language identification using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.draws import draw
from tonemill.llm.batches import (
    PORTION_BYTES,
    mark_run_starts,
    overlapping_view,
    lengths_to_segment_ids,
    split_batches_by_bytes,
    ranges,
)
from tonemill.llm.frames import repartition_if_small
from tonemill.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tonemill.session import ship_package
from tonemill.sources.tables import collect_bounded

GRAM_BYTES = 3
BUCKET_BITS = 16
MAX_LANGUAGES = 256
ROWS_PER_LANGUAGE = 10_000
# Knuth's multiplicative hash constant for 32-bit integers.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight for smoothing each language's distribution towards the mean of all languages.
SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class TrigramModel:
    """Naive Bayes model with one row of log probabilities per language, in alphabetical order."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
    ) -> TrigramModel:
        """Fit on ``(doc_id, text, lang)``, sampling about ``rows_per_language`` rows per language by ``doc_id``.

        Rows with a null ``lang`` are ignored. If no rows remain, the model has no languages.
        """
        ship_package(docs.sparkSession)
        doc_counts = docs.filter("lang IS NOT NULL").groupBy("lang").count()
        doc_counts = (
            collect_bounded(doc_counts, MAX_LANGUAGES, "the list of languages")
            .sort_by("lang")
            .to_pydict()
        )
        trigram_counts = np.zeros((len(doc_counts["lang"]), 1 << BUCKET_BITS))
        if not doc_counts["lang"]:
            return cls([], trigram_counts)
        lang_index = F.array_position(F.lit(doc_counts["lang"]), F.col("lang")) - 1
        sample_key = F.pmod(
            draw("language", 0, "doc_id"),
            F.get(F.lit(doc_counts["count"]), lang_index.cast("int")),
        )
        sample = docs.filter(sample_key < rows_per_language).select(
            "doc_id", "text", lang_index.alias("number")
        )
        cell_counts = (
            repartition_if_small(sample)
            .mapInArrow(_count_trigram_buckets, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        trigram_counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()

        frequencies = trigram_counts / np.maximum(
            trigram_counts.sum(axis=1, keepdims=True), 1
        )
        background = (1 - SMOOTHING_WEIGHT) * frequencies.mean(
            axis=0
        ) + SMOOTHING_WEIGHT / frequencies.shape[1]
        return cls(
            doc_counts["lang"],
            np.log(
                (1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT * background
            ).astype(np.float32),
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language matrix of log-likelihoods relative to random bytes.

        Texts with no trigrams score zero. Each byte occurs in three trigrams, so the sums are divided by
        three to count it once.
        """
        scores = np.zeros((len(texts), len(self.languages)))
        for buckets, text_ids in _hash_trigrams(texts):
            run_starts = np.flatnonzero(mark_run_starts(text_ids))
            scores += np.bincount(text_ids, minlength=len(texts))[:, None] * np.log(
                1 << BUCKET_BITS
            )
            for lang_index, log_probs in enumerate(self.log_probabilities):
                scores[text_ids[run_starts], lang_index] += np.add.reduceat(
                    log_probs[buckets], run_starts, dtype=float
                )
        return scores / GRAM_BYTES


def _hash_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and text index of each trigram in the tokenized texts, one chunk at a time."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC + b"0123456789")
    text_offsets = words.bounds[words.firsts]
    for chunk_start in range(0, len(words.data), PORTION_BYTES):
        starts, ends = np.clip(
            np.stack([text_offsets[:-1], text_offsets[1:] - GRAM_BYTES + 1])
            - chunk_start,
            0,
            PORTION_BYTES,
        )
        n_trigrams = np.maximum(ends - starts, 0)
        chunk = words.data[chunk_start : chunk_start + PORTION_BYTES + GRAM_BYTES]
        trigrams = overlapping_view(chunk, ">u4")[ranges(starts, n_trigrams)] >> 8
        yield (trigrams * HASH_MULTIPLIER >> 32 - BUCKET_BITS).astype(
            np.int64
        ), lengths_to_segment_ids(n_trigrams)


def _count_trigram_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        for buckets, text_ids in _hash_trigrams(batch["text"]):
            cells = (
                batch["number"].to_numpy()[text_ids] << BUCKET_BITS | buckets
            ).astype(np.uint32)
            unique_cells, counts = np.unique(cells, return_counts=True)
            yield pa.record_batch({"cell": unique_cells.astype(np.int64), "n": counts})
