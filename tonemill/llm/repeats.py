"""Exact substring deduplication using suffix arrays.

Merging the suffix arrays of every pair of shards would take quadratic work, so text is first
partitioned by content to ensure that identical strings are processed by the same task:

1. Each window of ``min_bytes`` bytes has an *anchor* (a minimizer): the smallest hash of its
   fixed-length substrings. Identical windows share an anchor, so a window with a unique anchor cannot repeat.
2. Each remaining anchor gets a partition key, ``home``, derived from one of its locations. Consecutive
   windows with the same key form a *segment*, and identical segments are sent only once, with a count.
3. Each task splits its segments into shards, builds their suffix arrays and merges them.
   Duplicates are detected by comparing bytes; hashes only determine where they are compared.

Anchors in boilerplate can occur in any number of contexts, causing skew. An anchor whose windows exceed
a shard gets its own partition key. One that exceeds the task size limit is a *hot key*: its distinct
segments are repartitioned by the hash of the whole window to spread them across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIERS,
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    mark_run_starts,
    to_list_array,
    mix64,
    overlapping_view,
    lengths_to_segment_ids,
    split_batches_by_bytes,
    ranges,
    slice_by_weight,
    rebatch_by_group,
)
from tonemill.llm.frames import (
    Workspace,
    get_column,
    columns_except,
    growing,
    repartition_if_small,
    row_key,
    materialize,
)
from tonemill.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    mark_repeated_starts,
    mark_valid_starts,
)

# Maximum windows per segment; also the size of a text block whose anchors share a partition key.
WINDOWS_PER_SEGMENT = 4096
SHARDS_PER_MERGE = 4
HASHED_AT_ONCE = 1 << 16
REMAINDER_SCHEMA = "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, whole_characters binary"
MAX_CONTINUATION_BYTES = 3


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Duplicate search settings. Only ``min_bytes`` affects the result; the rest control partitioning."""

    min_bytes: int = 200
    anchor_bytes: int = 64
    shard_bytes: int = 1 << 18
    task_bytes: int = 1 << 24

    def __post_init__(self):
        if (
            min(self.min_bytes, self.anchor_bytes, self.shard_bytes, self.task_bytes)
            < 1
        ):
            raise ValueError("all sizes must be positive")
        if (
            max(self.shard_bytes, self.min_bytes + WINDOWS_PER_SEGMENT)
            > MAX_SHARD_BYTES
        ):
            raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES:,} bytes")


def find_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Mark every byte that belongs to a duplicate substring of at least ``min_bytes`` bytes.

    Texts are compared as UTF-8. Every occurrence is marked, including the first, whether its duplicate is
    in another document or overlaps it in the same one. Adds these columns:

    - ``removed_spans``: the maximal marked runs, as byte offsets ``start`` and ``end`` (exclusive);
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: ``kept_bytes`` as a string, without partial characters left at span boundaries.

    Null or short texts have no spans; a null text yields a null ``kept_text`` and empty ``kept_bytes``.
    Duplicate rows match each other, so both are fully marked if long enough. Ids do not affect the result.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    texts = texts.select(
        row_key(texts).alias("key"),
        F.col("text").cast("binary").alias("bytes"),
        F.lit(1).cast("long").alias("copies"),
    )
    with Workspace(docs.sparkSession, "repeats") as workspace:
        matches = _find_repeated_windows(texts, config, workspace)
        spans = F.struct(
            F.col("first").alias("start"),
            F.expr(f"first + n + {config.min_bytes - 1} AS end"),
        )
        doc_spans = materialize(
            matches.groupBy("key").agg(F.collect_set(spans).alias("spans")),
            "repeated-spans",
        )

    joined = docs.join(growing(doc_spans), row_key(docs) == doc_spans["key"], "left")
    has_spans = doc_spans["spans"].isNotNull()
    # Avoid sending texts without spans to the Python worker.
    cleaned = F.arrow_udf(_remove_spans, REMAINDER_SCHEMA)(
        F.when(has_spans, docs["text"].cast("binary")), doc_spans["spans"]
    )
    original_bytes = F.coalesce(docs["text"].cast("binary"), F.lit(b""))
    kept_text = F.coalesce(cleaned["whole_characters"], cleaned["kept_bytes"]).cast(
        "string"
    )
    results = {
        "removed_spans": cleaned["removed_spans"],
        "kept_bytes": F.when(has_spans, cleaned["kept_bytes"]).otherwise(
            original_bytes
        ),
        "kept_text": F.when(has_spans, kept_text).otherwise(docs["text"]),
    }
    return joined.select(
        *columns_except(docs, results),
        *(value.alias(name) for name, value in results.items()),
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``docs`` with the spans marked by ``find_repeats`` removed from each text.

    Documents whose entire text is removed are dropped; those with null or empty input text are kept.
    """
    nested = docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias("others")
    )
    deduplicated = find_repeats(nested, config).select(
        "others", F.inline(_remaining_text_array())
    )
    flattened = deduplicated.select("others.*", F.col("kept_text").alias("text"))
    return flattened.select(*(get_column(flattened, name) for name in docs.columns))


def _remaining_text_array() -> Column:
    """Return an array of zero or one remaining texts. Unlike a row filter, this evaluates the UDF only once."""
    remainder = F.array(F.struct("kept_text", F.size("removed_spans").alias("n_spans")))
    return F.filter(
        remainder, lambda entry: (entry["n_spans"] == 0) | (entry["kept_text"] != "")
    )


def _find_repeated_windows(
    texts: DataFrame, config: RepeatSearchConfig, workspace: Workspace
) -> DataFrame:
    """Find runs of repeated windows in ``(key, bytes, copies)`` rows and return them as ``(key, first, n)``."""
    segments = workspace.keep(
        _build_candidate_segments(texts, config, workspace).withColumn(
            "digest", _digest("bytes")
        )
    )
    distinct_segments = (
        segments.groupBy("home", "bytes")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("key", _digest("bytes"))
    )

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, ["home"], SHARDS_PER_MERGE * config.shard_bytes, "bytes"
        ):
            yield _find_repeats_in_segments(batch.sort_by("key"), config)

    matches = (
        distinct_segments.filter("home IS NOT NULL")
        .repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(find_partition_repeats, "key binary, first long, n long")
    )
    if not segments.filter("home IS NULL").isEmpty():
        skewed = workspace.keep(distinct_segments.filter("home IS NULL").drop("home"))
        matches = matches.unionByName(
            _find_repeated_windows(
                skewed, replace(config, anchor_bytes=config.min_bytes), workspace
            )
        )
    matches = workspace.keep(
        matches.selectExpr("key AS digest", "first AS skipped", "n")
    )
    return segments.join(matches, "digest").selectExpr(
        "key", "first + skipped AS first", "n"
    )


def _digest(name: str) -> Column:
    return F.substring(F.unhex(F.sha2(name, 256)), 1, 16)


def _build_candidate_segments(
    texts: DataFrame, config: RepeatSearchConfig, workspace: Workspace
) -> DataFrame:
    """Return the segments that may repeat, with their partition key ``home`` (null for hot anchors)."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes"):
            runs = list(_find_anchor_runs(batch, config))
            if runs:
                yield pa.concat_batches(runs)

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes"):
            yield from _extract_segments(batch, config.min_bytes)

    runs = workspace.keep(
        texts.mapInArrow(
            compute_anchors,
            f"{key_ddl}, first int, n int, anchor long, several boolean",
        )
    )
    block_hash = F.min(F.xxhash64("key", F.expr(f"first DIV {WINDOWS_PER_SEGMENT}")))
    size = F.sum(F.col("n") + config.min_bytes - 1)
    partition_key = F.when(size <= config.shard_bytes, block_hash).when(
        size <= config.task_bytes, F.col("anchor")
    )
    if config.anchor_bytes >= config.min_bytes:
        # Windows sharing a full-window anchor are identical, so their segments deduplicate regardless of count.
        partition_key = block_hash
    anchor_partitions = workspace.keep(
        runs.groupBy("anchor")
        .agg(
            partition_key.alias("home"),
            F.expr("count(*) > 1 OR any(several) AS shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    runs_by_key = runs.join(growing(anchor_partitions), "anchor").groupBy("key")
    runs_by_key = workspace.keep(
        runs_by_key.agg(
            F.expr("sort_array(collect_set(struct(first, n, home))) AS runs")
        )
    )
    texts_with_runs = texts.join(growing(runs_by_key), "key")
    return texts_with_runs.mapInArrow(
        split_into_segments,
        f"{key_ddl}, first long, home long, bytes binary, copies long",
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at every position using prefix doubling."""
    covered = min(width, 8)
    hashes = (
        overlapping_view(data, "<u8")[: len(data) - covered + 1]
        & LOW_BYTE_MASKS[covered]
    )
    while covered < width:
        step = min(covered, width - covered)
        head = hashes[:-step] * HASH_MULTIPLIERS[0]
        hashes = (head ^ (head >> np.uint64(29))) + hashes[step:]
        covered += step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_runs(
    texts: pa.RecordBatch, config: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows sharing an anchor; ``several`` flags a repeat within the run or its copies."""
    data, offsets = byte_view(texts["bytes"])
    length = config.min_bytes
    anchor_bytes = min(config.anchor_bytes, config.min_bytes)
    # Valid windows start before their text's stop offset; later ones would cross into the next text.
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.union1d(offsets, stops)
    for base in range(0, len(data) - length + 1, HASHED_AT_ONCE):
        hashes = _rolling_hashes(
            data[base : base + HASHED_AT_ONCE + length - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
        is_run_start = mark_run_starts(anchors)
        is_run_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(anchors))] - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        row = np.searchsorted(offsets, base + starts, "right") - 1
        has_duplicate = texts["copies"].to_numpy()[row] > 1
        # If the minimum is unchanged after the anchor leaves the window, the same hash occurs again later.
        recurrences = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start[1:]
        )
        has_duplicate[np.searchsorted(starts, recurrences, "right") - 1] = True
        runs = {
            "key": texts["key"].take(row),
            "first": (base + starts - offsets[row]).astype(np.int32),
            "n": np.diff(starts, append=len(anchors)).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "several": has_duplicate,
        }
        yield pa.record_batch(runs).filter(base + starts < stops[row])


def _extract_segments(texts: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same partition key and extract their bytes as segments."""
    data, offsets = byte_view(texts["bytes"])
    runs = texts["runs"].flatten()
    row = lengths_to_segment_ids(texts["runs"].value_lengths().to_numpy())
    first = runs.field("first").to_numpy()
    n = runs.field("n").to_numpy()
    partition_key = runs.field("home")
    is_group_start = mark_run_starts(
        row, first - lengths_to_offsets(n)[:-1], partition_key.fill_null(0).to_numpy()
    )
    group_starts = np.flatnonzero(
        is_group_start | partition_key.is_null().to_numpy(zero_copy_only=False)
    )
    n_windows = np.add.reduceat(n, group_starts)

    n_segments = -(-n_windows // WINDOWS_PER_SEGMENT)
    group_ids = lengths_to_segment_ids(n_segments)
    window_offsets = ranges(0, n_segments) * WINDOWS_PER_SEGMENT
    sizes = (
        np.minimum(n_windows[group_ids] - window_offsets, WINDOWS_PER_SEGMENT)
        + length
        - 1
    )
    for chunk in slice_by_weight(sizes, HASHED_AT_ONCE * 16):
        first_run = group_starts[group_ids[chunk]]
        starts = first[first_run] + window_offsets[chunk]
        content = data[ranges(offsets[row[first_run]] + starts, sizes[chunk])]
        yield pa.record_batch(
            {
                "key": texts["key"].take(row[first_run]),
                "first": starts,
                "home": partition_key.take(first_run),
                "bytes": to_binary_array(content, lengths_to_offsets(sizes[chunk])),
                "copies": texts["copies"].take(row[first_run]),
            }
        )


def _find_repeats_in_segments(
    segments: pa.RecordBatch, config: RepeatSearchConfig
) -> pa.RecordBatch:
    """Return the runs of windows that occur more than once among these segments and their copies."""
    data, offsets = byte_view(segments["bytes"])
    is_repeated = mark_repeated_starts(
        data, offsets, config.min_bytes, config.shard_bytes
    )
    has_copies = segments["copies"].to_numpy() > 1
    is_repeated |= mark_valid_starts(offsets, config.min_bytes) & np.repeat(
        has_copies, np.diff(offsets)
    )
    is_run_start = mark_run_starts(is_repeated)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    row = np.searchsorted(offsets, starts, "right") - 1
    runs = {
        "key": segments["key"].take(row),
        "first": starts - offsets[row],
        "n": np.diff(starts, append=len(data)),
    }
    return pa.record_batch(runs).filter(is_repeated[starts])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return a ``REMAINDER_SCHEMA`` struct per text. ``whole_characters`` is null unless a span splits a character."""
    data, offsets = byte_view(texts)
    row, starts, ends = _merge_spans(spans, offsets)
    removed = pa.StructArray.from_arrays(
        [starts - offsets[row], ends - offsets[row]], ["start", "end"]
    )

    char_starts = starts.copy()
    char_ends = ends.copy()
    for _ in range(MAX_CONTINUATION_BYTES):
        char_starts -= (char_starts > offsets[row]) & (data[char_starts] >> 6 == 0b10)
        char_ends += (char_ends < offsets[row + 1]) & (
            data.take(char_ends, mode="clip") >> 6 == 0b10
        )
    all_rows = np.arange(len(texts))
    misaligned = row[(char_starts != starts) | (char_ends != ends)]
    valid_utf8 = _delete_byte_ranges(data, offsets, char_starts, char_ends).take(
        pa.array(all_rows, mask=~np.isin(all_rows, misaligned))
    )
    fields = [
        to_list_array(removed, row, len(texts)),
        _delete_byte_ranges(data, offsets, starts, ends),
        valid_utf8,
    ]
    return pa.StructArray.from_arrays(
        fields, ["removed_spans", "kept_bytes", "whole_characters"]
    )


def _merge_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans; return row indices and offsets into the concatenated texts."""
    row = lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    starts, ends = (
        np.sort(offsets[row] + flat_spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_run_start = mark_run_starts(row)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    return row[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _delete_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Delete byte ranges from the texts delimited by ``offsets``. Ranges must be sorted, each within one text."""
    edges = np.maximum.accumulate(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    lengths = np.diff(edges)
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(lengths[1::2])[np.searchsorted(starts, offsets)],
    )
