"""Detect benchmark text in a corpus to prevent test data from leaking into training data.

The benchmark's word windows are indexed in Wu-Manber tables and broadcast, so the search needs no
shuffle of the corpus. A benchmark too large for one broadcast is processed in blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    PORTION_BYTES,
    byte_lengths,
    to_list_array,
    ranges,
    slice_by_weight,
)
from tonemill.llm.frames import (
    columns_except,
    repartition_if_small,
    row_key,
    materialize,
)
from tonemill.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tonemill.llm.wu_manber import PatternTable
from tonemill.operators.ordering import with_preceding_aggregates
from tonemill.session import share

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast, to within one item. The pattern tables are about 10x this size.
BLOCK_BYTES = 8 << 20
MATCHES_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each document against all word windows of the benchmark items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. Adds these columns:

    - ``n_words``: the document's word count;
    - ``hit_words``: the zero-based positions of the words covered by a matching window;
    - ``item_ids``: the distinct ids of the matching items, as sorted strings.

    Documents and items whose text is null or has no words never match. An item with a null id contributes
    to ``hit_words`` but not to ``item_ids``. Duplicate documents each get their own result row.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    docs_df = repartition_if_small(docs_df)
    *earlier_blocks, last_block = _blocks(benchmark_df, block_bytes)
    prior_hits_df = None
    for block in earlier_blocks:
        index = share(
            docs_df.sparkSession, BenchmarkIndex(block.toArrow(), window_words)
        )
        hits_df = docs_df.select(
            row_key(docs_df).alias("key"),
            F.inline(F.array(_search_index(index, docs_df["text"]))),
        )
        hits_df = (
            hits_df.filter("size(hit_words) > 0")
            .drop("n_words")
            .dropDuplicates(["key"])
        )
        agg_exprs = [
            F.expr(f"array_distinct(flatten(collect_list({name}))) AS {name}")
            for name in hits_df.columns[1:]
        ]
        prior_hits_df = materialize(
            (
                hits_df
                if prior_hits_df is None
                else hits_df.union(prior_hits_df).groupBy("key").agg(*agg_exprs)
            ),
            "hits",
        )
        index.destroy()

    matches = _search_index(
        share(docs_df.sparkSession, BenchmarkIndex(last_block.toArrow(), window_words)),
        docs_df["text"],
    )
    result_cols = {name: matches[name] for name in ("n_words", "hit_words", "item_ids")}
    result_df = docs_df
    if prior_hits_df is not None:
        result_df = docs_df.join(
            prior_hits_df, row_key(docs_df) == prior_hits_df["key"], "left"
        )
        for name in ("hit_words", "item_ids"):
            result_cols[name] = F.sort_array(
                F.array_union(matches[name], F.coalesce(prior_hits_df[name], F.array()))
            )
    return result_df.select(
        *columns_except(docs_df, result_cols),
        *(value.alias(name) for name, value in result_cols.items()),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs_df`` that contain no benchmark window."""
    packed_df = docs_df.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark_df, window_words)
        .filter("size(hit_words) = 0")
        .select("row.*")
    )


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark items into blocks of roughly ``block_bytes`` bytes."""
    items_df = benchmark_df.selectExpr("string(item_id) AS item_id", "text").filter(
        "text IS NOT NULL"
    )
    size_sql = "octet_length(text) + coalesce(octet_length(item_id), 0) + 8L"
    total_bytes = items_df.selectExpr(f"coalesce(sum({size_sql}), 0)").first()[0]
    if total_bytes <= block_bytes:
        return [items_df]
    hashed_df = items_df.withColumn("draw", F.xxhash64("item_id", "text"))
    offsets_df = materialize(
        with_preceding_aggregates(
            hashed_df, {"before": ("sum", size_sql)}, order=["draw"]
        ),
        "benchmark",
    )
    block_ids = range(-(-total_bytes // block_bytes))
    return [
        offsets_df.filter(f"before DIV {block_bytes} = {block_id}").select(
            *items_df.columns
        )
        for block_id in block_ids
    ]


def _search_index(index: Broadcast, text: Column) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_weight(byte_lengths(texts), PORTION_BYTES):
                yield index.value.search(texts[chunk])

    return F.arrow_udf(search, MATCHES_SCHEMA)(text)


class BenchmarkIndex:
    """Index of distinct benchmark windows: one pattern table per window length and a window-to-items mapping."""

    def __init__(self, items: pa.Table, window_words: int):
        items = items.sort_by("item_id")
        words = TokenizedTexts(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        rows, starts, lengths = words.windows(window_words)
        window_ids = words.window_numbers(starts, lengths).astype(np.int64)
        _, first_idx = np.unique(window_ids, return_index=True)
        strings, hashes = words.strings(), words.hashes()
        self.tables = []
        for length in np.unique(lengths).tolist():
            table_window_ids = np.flatnonzero(lengths[first_idx] == length)
            self.tables.append(
                (
                    PatternTable(
                        strings, hashes, starts[first_idx[table_window_ids]], length
                    ),
                    table_window_ids,
                )
            )

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_idx = encoded_ids.indices.fill_null(-1).to_numpy()[rows]
        sorted_window_ids, self.items = _distinct_pairs(
            window_ids[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self.item_bounds = np.searchsorted(
            sorted_window_ids, np.arange(len(first_idx) + 1)
        )
        self.item_ids = encoded_ids.dictionary

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the matches for each text as a ``MATCHES_SCHEMA`` struct."""
        words = TokenizedTexts(texts, NON_ALPHANUMERIC)
        strings, hashes = words.strings(), words.hashes()
        is_hit = np.zeros(len(words), bool)
        matches = [np.empty((2, 0), np.int64)]
        for table, table_window_ids in self.tables:
            positions, pattern_idx = table.search(strings, hashes)
            text_idx = np.searchsorted(words.firsts, positions, "right") - 1
            is_within_text = positions + table.length <= words.firsts[text_idx + 1]
            for offset in range(table.length):
                is_hit[positions[is_within_text] + offset] = True
            matches.append(
                np.stack(
                    [
                        text_idx[is_within_text],
                        table_window_ids[pattern_idx[is_within_text]],
                    ]
                )
            )

        text_idx, window_ids = _distinct_pairs(*np.concatenate(matches, axis=1))
        n_items = self.item_bounds[window_ids + 1] - self.item_bounds[window_ids]
        text_idx, item_idx = _distinct_pairs(
            np.repeat(text_idx, n_items),
            self.items[ranges(self.item_bounds[window_ids], n_items)],
        )
        hits = np.flatnonzero(is_hit)
        hit_text_idx = np.searchsorted(words.firsts, hits, "right") - 1
        fields = {
            "n_words": pa.array(words.counts),
            "hit_words": to_list_array(
                hits - words.firsts[hit_text_idx], hit_text_idx, len(texts)
            ),
            "item_ids": to_list_array(
                self.item_ids.take(item_idx), text_idx, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 31-bit integers."""
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF
