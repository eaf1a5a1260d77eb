"""Pack documents into training sequences with best-fit decreasing, to limit splitting and padding.

Pieces of equal length are interchangeable, as are sequences with equal free space. The packing plan
for the whole corpus can therefore be computed from the histogram of piece lengths, whose size
depends only on the capacity. Spark then numbers the pieces of each length and joins them to the
plan. At any scale, the result matches a single sequential best-fit pass over all pieces.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    lengths_to_segment_ids,
    split_batches_by_bytes,
    ranges,
)
from tonemill.llm.encoding import ENCODE_BATCH_BYTES, TextEncoder
from tonemill.llm.frames import columns_except, repartition_if_small, materialize
from tonemill.operators.ordering import with_position
from tonemill.operators.ranges import MIN_ROW_BYTES, build_key_partitioner
from tonemill.session import share, ship_package

SEQUENCE_CAPACITY = 2048
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Placement(NamedTuple):
    """An assignment of ``n_pieces`` equal-length pieces to consecutive sequences, up to ``per_sequence`` in each."""

    length: int
    first_piece: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class OpenSequences:
    """Runs of consecutive sequences, indexed by free space in a max segment tree.

    Leaf ``r`` holds ``r`` if some sequence has that much free space, and 0 otherwise. Each internal
    node holds the maximum of its children, so the best fit is found in one descent.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._runs: dict[int, list[range]] = {}

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._runs.setdefault(free_space, []).append(sequences)
            self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit run for ``length`` tokens as ``(free_space, sequences)``, or return None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        sequences = self._runs[free_space].pop()
        if not self._runs[free_space]:
            self._set_leaf(free_space, 0)
        return free_space, sequences

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit placements for ``histogram[length]`` pieces of each length, longest first.

    A sequence remains the best fit until the length no longer fits, so a whole run of
    sequences is filled in one step.
    """
    open_sequences = OpenSequences(capacity)
    n_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            best_fit = open_sequences.take_tightest(length)
            if best_fit is None:
                n_needed = -(-(count - n_placed) // (capacity // length))
                best_fit = capacity, range(n_opened, n_opened + n_needed)
                n_opened += n_needed
            free_space, sequences = best_fit
            per_sequence = free_space // length
            n_pieces = min(count - n_placed, per_sequence * len(sequences))
            yield Placement(
                length,
                n_placed,
                n_pieces,
                per_sequence,
                sequences.start,
                capacity - free_space,
            )
            n_placed += n_pieces
            n_filled, remainder = divmod(n_pieces, per_sequence)
            n_used = n_filled + (remainder > 0)
            open_sequences.add(free_space % length, sequences[:n_filled])
            open_sequences.add(
                free_space - remainder * length, sequences[n_filled:n_used]
            )
            open_sequences.add(free_space, sequences[n_used:])


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split documents with ``split_into_pieces``, then add ``sequence_id`` and ``offset`` with ``place_pieces``."""
    return place_pieces(split_into_pieces(docs, encoder, capacity), capacity)


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize documents, and split those longer than ``capacity`` into full-length pieces and a remainder.

    A piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``ids`` as little-endian uint32. A null or empty text yields one piece with only the end token.
    Every row is encoded, including those with a null or duplicate id; other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    broadcast_encoder = share(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", ENCODE_BATCH_BYTES):
            token_ids, doc_offsets = broadcast_encoder.value.encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            n_pieces = -(-doc_tokens // capacity)
            doc_idx = lengths_to_segment_ids(n_pieces)
            start = ranges(0, n_pieces) * capacity
            length = np.minimum(doc_tokens[doc_idx] - start, capacity)
            serialized_ids = to_binary_array(
                token_ids.astype("<u4", copy=False), lengths_to_offsets(length)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": serialized_ids,
                }
            )

    return repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).mapInArrow(encode_and_split, PIECES_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, both 0-based with no gaps.

    Pieces of equal ``length`` are ordered by ``doc_id`` and ``start``, nulls first.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.select(*columns_except(pieces, ["sequence_id", "offset"])), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = np.array(list(best_fit_decreasing(histogram, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = spark.createDataFrame(pa.table(list(plan.T), names=Placement._fields))

    keyed_pieces = pieces.select(
        "length", "doc_id", "start", F.struct("*").alias("piece")
    )
    # Partition by bytes to avoid skew: rows with token ids grow with length, and long pieces sort together.
    row_bytes = f"{MIN_ROW_BYTES} + 4 * length" if "ids" in pieces.columns else None
    partitioner = build_key_partitioner(
        keyed_pieces, ["length", "doc_id", "start"], row_bytes
    )
    numbered = with_position(
        keyed_pieces,
        "piece_no",
        by=["length"],
        order=["doc_id", "start"],
        ranges=partitioner,
    )
    return (
        numbered.join(F.broadcast(placements), "length")
        .filter("piece_no >= first_piece AND piece_no < first_piece + n_pieces")
        .selectExpr(
            "piece.*",
            "first_sequence + (piece_no - first_piece) DIV per_sequence AS sequence_id",
            "first_offset + (piece_no - first_piece) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, their ``offsets``, ``n_tokens`` and ``input_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case a trainer
    can batch it without padding.
    """
    ship_package(placed_pieces.sparkSession)
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = F.arrow_udf(_concat_token_ids, "array<int>")(F.col("pieces.ids"))
    n_pads = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
        F.concat(token_ids, F.array_repeat(F.lit(pad_id), n_pads)).alias("input_ids"),
    )


def _concat_token_ids(pieces: pa.Array) -> pa.Array:
    data, byte_offsets = byte_view(pieces.flatten())
    offsets = byte_offsets[lengths_to_offsets(pieces.value_lengths().to_numpy())] // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data.view("<i4"))
