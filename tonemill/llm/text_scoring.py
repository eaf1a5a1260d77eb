"""Score texts by their code length under a context tree model, alongside a word-frequency baseline.

Both models are lookup tables, one keyed by word and the other by byte n-gram, and a text's
score is the sum over its keys. The tables grow with the corpus, so only a bounded number of their
most frequent keys are broadcast. These include every hot key. Each text's remaining rare keys are
joined to the full table, so no count is pruned and no text is shuffled.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    HASH_MULTIPLIERS,
    byte_view,
    mark_run_starts,
    to_list_array,
    lengths_to_segment_ids,
    split_batches_by_bytes,
    ranges,
)
from tonemill.llm.context_tree import (
    MAX_DEPTH,
    compute_gram_probabilities,
    extract_grams,
)
from tonemill.llm.frames import Workspace, repartition_if_small, materialize
from tonemill.llm.words import TokenizedTexts
from tonemill.session import use_default_settings, share

# End-of-text marker, also used to pad the initial context. It is whitespace, so no word contains it.
END = b"\n"
MAX_SHARED_WORD_BYTES = 64
KEYS_PER_TASK = 1 << 20
# Every byte of text expands to several 8-byte values, so texts are processed in small batches and chunks.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
TEXT_AT_ONCE, GRAMS_AT_ONCE = 1 << 19, 1 << 19
COUNT_COLUMNS = ["key", "n_all", "n_train"]

# Yields a batch's keys in chunks, along with the index of the text that each key comes from.
KeyExtractor = Callable[[TokenizedTexts], Iterator[tuple[pa.Array, np.ndarray]]]


@dataclass(frozen=True)
class TextScoringConfig:
    """Scoring settings. ``depth`` is the maximum context length in bytes; the other two only cap broadcast sizes."""

    depth: int = 5
    shared_words: int = 1 << 18
    shared_grams: int = 1 << 21

    def __post_init__(self):
        if not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")


def score_texts(
    docs: DataFrame,
    is_training: Column,
    config: TextScoringConfig = TextScoringConfig(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score all rows.

    A text's tokens are its words, split on whitespace and with A-Z lowercased, plus one end-of-text token.
    The tree encodes each word followed by a space, then an end-of-text byte. Returns one row per document:

    - ``doc_id`` and ``trained_on``;
    - ``n_tokens``, ``n_known`` (tokens that occur in training) and ``train_tokens`` (N);
    - ``base_score``: the sum of log10((count + 0.5) / (N + 0.5 (V + 1))) for V distinct training tokens;
    - ``score``: the log10 probability of the text under the tree, which is not updated during scoring;
    - ``n_bytes`` and ``bits_per_byte``: the number of bytes encoded, and their mean code length.

    A null or empty text has only the end-of-text token. A null condition counts as false. Duplicate rows
    each count in training and are each scored. Without training rows every byte costs 8 bits.
    """
    trained_on = F.coalesce(is_training, F.lit(False)).alias("trained_on")
    texts_df = repartition_if_small(docs.select("doc_id", trained_on, "text"))
    gram_extractor = partial(_iter_byte_grams, depth=config.depth)
    with Workspace(
        docs.sparkSession, "text-scoring"
    ) as workspace, use_default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        word_counts_df = workspace.keep(_count_keys(texts_df, _words, "binary"))
        words_df = word_counts_df.selectExpr(
            "key",
            "n_all",
            "log10(n_train + 0.5D) AS log_count",
            "sign(n_train) AS known",
        )
        gram_counts_df = _count_keys(
            texts_df, gram_extractor, "long"
        ).withColumnRenamed("key", "gram")
        grams_df = workspace.keep(
            compute_gram_probabilities(
                gram_counts_df, config.depth, workspace
            ).withColumnRenamed("gram", "key")
        )

        short_words_df = words_df.filter(F.length("key") <= MAX_SHARED_WORD_BYTES)
        lookup_tables = {
            "rare_words": FrequentKeys(short_words_df, config.shared_words, _words),
            "rare_grams": FrequentKeys(grams_df, config.shared_grams, gram_extractor),
        }
        broadcast_tables = share(docs.sparkSession, lookup_tables)
        partial_df = workspace.keep(
            _add_frequent_key_scores(texts_df, broadcast_tables).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        broadcast_tables.destroy()
        sums_df = _add_rare_key_scores(
            _add_rare_key_scores(partial_df, partial_df, "rare_words", words_df),
            partial_df,
            "rare_grams",
            grams_df,
        )

        n_end_tokens = partial_df.filter("trained_on").count()
        n_words, n_distinct = word_counts_df.selectExpr(
            "coalesce(sum(n_train), 0)", "count_if(n_train > 0)"
        ).first()
        n_tokens = n_words + n_end_tokens
        vocab_size = n_distinct + (n_end_tokens > 0)
        log_total = math.log10(n_tokens + 0.5 * (vocab_size + 1))
        scores_df = sums_df.select(
            "doc_id",
            "trained_on",
            "n_tokens",
            (F.col("known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_count")
                + math.log10(n_end_tokens + 0.5)
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            F.col("log10_p").alias("score"),
            "n_bytes",
            (F.col("log10_p") * -math.log2(10) / F.col("n_bytes")).alias(
                "bits_per_byte"
            ),
        )
        return materialize(scores_df, "text-scores")


class FrequentKeys:
    """In-memory lookup for at most ``limit`` of the most frequent keys in a ``(key, n_all, values...)`` table."""

    def __init__(self, df: DataFrame, limit: int, source: KeyExtractor):
        frequency_bin = F.floor(4 * F.log2("n_all"))
        min_bin, n_rows = math.inf, 0
        for bin_id, count in sorted(
            df.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            if (n_rows := n_rows + count) > limit:
                break
            min_bin = bin_id
        frequent_df = (
            df.filter(frequency_bin >= min_bin)
            .withColumn("level", F.log2("n_all").cast("byte"))
            .drop("n_all")
        )
        table = (
            frequent_df.toArrow()
            .sort_by([("level", "descending")])
            .drop_columns("level")
        )
        self.keys = table["key"].combine_chunks()
        self.source = source
        # A missing key maps to row -1, which selects the appended zero.
        self.values = {
            name: np.append(table[name].to_numpy(), 0.0)
            for name in table.column_names[1:]
        }
        self._numbers = (
            IntHashIndex(self.keys.to_numpy())
            if pa.types.is_integer(self.keys.type)
            else None
        )

    @cached_property
    def _words(self) -> dict[bytes, int]:
        return dict(zip(self.keys.to_pylist(), itertools.count()))

    def _rows_of(self, keys: pa.Array) -> np.ndarray:
        """Return each key's row index, or -1 if missing. Only distinct words are converted to Python objects."""
        if self._numbers:
            return self._numbers.find(keys.to_numpy(), self.keys.to_numpy())
        encoded = keys.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(self._words.get, distinct_keys, itertools.repeat(-1)), np.int32
        ).take(encoded.indices)

    def add_up(self, words: TokenizedTexts) -> tuple[dict[str, np.ndarray], pa.Array]:
        """For each text, return the sum of each value column over its frequent keys, and a list of its rare keys."""
        n_texts = len(words.counts)
        sums = {name: np.zeros(n_texts) for name in self.values}
        rare_keys = [pa.array([], self.keys.type)]
        rare_text_ids = [np.empty(0, np.int64)]
        for keys, text_ids in self.source(words):
            row_indices = self._rows_of(keys)
            for name, total in sums.items():
                total += np.bincount(
                    text_ids, self.values[name].take(row_indices), n_texts
                )
            misses = np.flatnonzero(row_indices < 0)
            rare_keys.append(keys.take(misses))
            rare_text_ids.append(text_ids[misses])
        return sums, to_list_array(
            pa.concat_arrays(rare_keys), np.concatenate(rare_text_ids), n_texts
        )


class IntHashIndex:
    """A linear-probing hash table that stores only the indices of distinct integers, with load factor at most 0.5.

    On a collision the earlier key takes the slot, so pass the most frequent keys first.
    """

    def __init__(self, numbers: np.ndarray):
        self._bits = max(2 * len(numbers) - 1, 1).bit_length()
        self._places = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(numbers), dtype=np.int32)[::-1]
        slots = self._first_slots(numbers)[::-1]
        while len(pending):
            is_free = self._places[slots] < 0
            self._places[slots[is_free]] = pending[is_free]
            has_collision = self._places[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(self._places)

    def find(self, queries: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Return the position of each query in the indexed ``numbers``, or -1 if missing."""
        slots = self._first_slots(queries)
        indices = self._places[slots]
        pending = (
            np.flatnonzero((indices >= 0) & (numbers[indices] != queries))
            if len(numbers)
            else []
        )
        while len(pending):
            slots[pending] += 1
            indices[pending] = probed = self._places.take(slots[pending], mode="wrap")
            pending = pending[(probed >= 0) & (numbers[probed] != queries[pending])]
        return indices

    def _first_slots(self, numbers: np.ndarray) -> np.ndarray:
        return (
            numbers.view(np.uint64) * HASH_MULTIPLIERS[0] >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _words(words: TokenizedTexts) -> Iterator[tuple[pa.Array, np.ndarray]]:
    yield words.strings(), lengths_to_segment_ids(words.counts)


def _iter_byte_grams(
    words: TokenizedTexts, depth: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    data, offsets = byte_view(
        pc.binary_join_element_wise(END * depth, words.texts(), END, b"")
    )
    for chunk_start in range(0, len(data), GRAMS_AT_ONCE):
        starts, ends = (
            np.clip(bounds - chunk_start, 0, GRAMS_AT_ONCE)
            for bounds in (offsets[:-1], offsets[1:] - depth)
        )
        grams = extract_grams(
            data[chunk_start : chunk_start + GRAMS_AT_ONCE + depth], depth
        )
        yield pa.array(grams[ranges(starts, ends - starts)]), lengths_to_segment_ids(
            ends - starts
        )


def _count_keys(texts_df: DataFrame, source: KeyExtractor, key_type: str) -> DataFrame:
    """Count each key's occurrences in all texts and in the training texts, with map-side pre-aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches_by_bytes(batches, "text", TEXT_AT_ONCE):
            trained_on = batch["trained_on"].to_numpy(zero_copy_only=False)
            for keys, text_ids in source(TokenizedTexts(batch["text"])):
                buffer.append(_count_batch_keys(keys, trained_on[text_ids]))
                if sum(map(len, buffer)) > KEYS_PER_TASK:
                    buffer = [_sum_by_key(*pa.concat_batches(buffer).columns)]
                    if len(buffer[0]) > KEYS_PER_TASK * 2 // 3:
                        yield from _split_count_batches(buffer.pop())
        if buffer:
            yield from _split_count_batches(
                _sum_by_key(*pa.concat_batches(buffer).columns)
            )
        buffer.clear()
        pa.default_memory_pool().release_unused()

    partial_counts_df = texts_df.drop("doc_id").mapInArrow(
        count_partition, f"key {key_type}, n_all long, n_train long"
    )
    return partial_counts_df.groupBy("key").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _split_count_batches(counts: pa.RecordBatch) -> list[pa.RecordBatch]:
    return pa.table(counts).to_batches(KEYS_PER_TASK // 16)


def _count_batch_keys(keys: pa.Array, is_training: np.ndarray) -> pa.RecordBatch:
    """Count key occurrences in a batch. For integer keys, sorting is three times faster than hashing."""
    if not pa.types.is_integer(keys.type):
        return _sum_by_key(keys, None, is_training)
    packed_keys = np.sort(keys.to_numpy() << 1 | is_training)
    run_starts = np.flatnonzero(mark_run_starts(packed_keys >> 1))
    counts = [
        np.diff(run_starts, append=len(keys)),
        np.add.reduceat(packed_keys & 1, run_starts),
    ]
    return pa.record_batch([packed_keys[run_starts] >> 1, *counts], COUNT_COLUMNS)


def _sum_by_key(
    keys: pa.Array, n_all: pa.Array | None, n_train: pa.Array | np.ndarray
) -> pa.RecordBatch:
    encoded = keys.dictionary_encode()
    key_ids = encoded.indices.to_numpy().astype(np.int64)
    sums = [
        np.bincount(key_ids, weights).astype(np.int64) for weights in (n_all, n_train)
    ]
    return pa.record_batch([encoded.dictionary, *sums], COUNT_COLUMNS)


def _add_frequent_key_scores(
    texts_df: DataFrame, broadcast_tables: Broadcast
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", TEXT_AT_ONCE):
            words = TokenizedTexts(batch["text"])
            columns = {name: batch[name] for name in ("doc_id", "trained_on")}
            columns |= {
                "n_tokens": words.counts + 1,
                "n_bytes": np.diff(words.bounds[words.firsts]) + 1,
            }
            for name, table in broadcast_tables.value.items():
                sums, rare_keys = table.add_up(words)
                columns |= sums | {name: rare_keys}
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        score_partition,
        f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, trained_on boolean, n_tokens long, n_bytes long, "
        "log_count double, known double, rare_words array<binary>, log10_p double, rare_grams array<long>",
    )


def _add_rare_key_scores(
    sums_df: DataFrame, rare_keys_df: DataFrame, keys_col: str, lookup_df: DataFrame
) -> DataFrame:
    """Look up the keys in the array column ``keys_col`` in ``lookup_df`` and add their values to ``sums_df``."""
    value_cols = lookup_df.drop("key", "n_all").columns
    rare_scores_df = rare_keys_df.select("row", F.explode(keys_col).alias("key")).join(
        lookup_df, "key"
    )
    rare_scores_df = rare_scores_df.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest")
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
        for name in value_cols
    }
    return sums_df.join(rare_scores_df, "row", "left").withColumns(totals).drop("rest")
