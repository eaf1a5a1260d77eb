from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, rows, table, collect_tuples
from tests.llm import plain
from tonemill.llm import queries
from tonemill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
    place_pieces,
)


def reference_sequence_lengths(lengths, capacity):
    """Return the sorted sequence lengths from a naive best-fit-decreasing packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    return sorted(loads)


def validated_sequence_lengths(placements):
    """Assert that ``(sequence, offset, length)`` placements are contiguous and return the sorted sequence lengths."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=120)
        )
    )
)
def test_histogram_packing_matches_reference(case):
    capacity, lengths = case
    placements = [
        (
            sequence + piece // per_sequence,
            offset + piece % per_sequence * length,
            length,
        )
        for length, _, n_pieces, per_sequence, sequence, offset in best_fit_decreasing(
            Counter(lengths), capacity
        )
        for piece in range(n_pieces)
    ]
    assert validated_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, capacity
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    plan = list(best_fit_decreasing(histogram, 2048))
    assert (
        sum(step.n_pieces for step in plan) == sum(histogram.values())
        and len(plan) < 10 * 2048
    )


def test_packed_pieces_cover_each_token_once_and_match_best_fit(
    spark, any_dir, library_ids
):
    docs = table(any_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            start,
            len(ids[start : start + 2048]),
            plain.ids_crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc, ids in zip(
            docs, library_ids("byte_bpe_50k.json", [doc["text"] for doc in docs])
        )
        for start in range(0, len(ids), 2048)
    ]
    pieces_df = queries.packed_pieces(spark, any_dir)
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = validated_sequence_lengths(
        collect_tuples(pieces_df.select("sequence_id", "offset", "length"))
    )
    assert sequence_lengths == reference_sequence_lengths(
        [piece[2] for piece in expected], 2048
    )


def test_sequences_are_padded_unless_length_is_power_of_two(corpus, library_ids):
    texts = [" a" * 9, " b" * 4]
    first_ids, second_ids = library_ids("byte_bpe_50k.json", texts)
    packed_df = pack_documents(
        corpus(texts), queries.load_encoder("byte_bpe_50k.json"), capacity=6
    )
    sequences = rows(
        assemble_sequences(packed_df, pad_id=0, capacity=6).orderBy("sequence_id")
    )
    assert [row["input_ids"] for row in sequences] == [
        first_ids[:6],
        [*second_ids, 0],
        first_ids[6:],
    ]
    assert [row["doc_ids"] for row in sequences] == [[0], [1], [0]]


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        place_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            capacity=8,
        )
