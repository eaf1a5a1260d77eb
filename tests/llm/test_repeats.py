import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows, rows, table
from tests.llm import plain
from tests.llm.corpora import make_unique_text
from tonemill.llm import queries, repeats, suffix_arrays
from tonemill.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"a" * 9]), max_size=90
).map(b"".join)


@settings(deadline=None, max_examples=150)
@given(REPETITIVE_BYTES, st.integers(1, 50))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data, depth)
    prefixes = [content[pos : pos + depth] for pos in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(content))) and padded == sorted(
        padded
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        suffix_arrays.build_lcp_array(data, suffix_array, depth).tolist()
        == expected_lcp
    )


@settings(deadline=None, max_examples=100)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=6),
    st.integers(1, 12),
    st.integers(1, 300),
)
@example(
    [
        make_unique_text(seed % 7, 300 + 90 * seed).encode()[40 * seed :]
        for seed in range(12)
    ],
    200,
    12_000,
)
def test_merged_shards_find_all_repeated_substrings(segments, length, shard_bytes):
    substrings = [
        segment[pos : pos + length]
        for segment in segments
        for pos in range(len(segment))
    ]
    counts = Counter(substrings)
    data = np.frombuffer(b"".join(segments), np.uint8)
    bounds = np.cumsum([0, *map(len, segments)])
    actual = suffix_arrays.mark_repeated_starts(data, bounds, length, shard_bytes)
    assert actual.tolist() == [
        len(substring) == length and counts[substring] > 1 for substring in substrings
    ]


@st.composite
def marked_texts(draw):
    content = draw(st.text("aé漢😀", max_size=8)).encode()
    span_strategy = (
        st.sets(st.integers(0, len(content)), min_size=2, max_size=2)
        .map(sorted)
        .map(tuple)
    )
    return (
        (content, draw(st.lists(span_strategy, max_size=4)))
        if content
        else (None, None)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(marked_texts(), min_size=1, max_size=5))
def test_batch_span_removal_matches_bytewise_reference(batch):
    expected = []
    for content, spans in batch:
        removal_mask = [
            any(start <= pos < end for start, end in spans)
            for pos in range(len(content or b""))
        ]
        runs = [
            (is_removed, list(offsets))
            for is_removed, offsets in itertools.groupby(
                range(len(removal_mask)), removal_mask.__getitem__
            )
        ]
        kept = [
            content[offsets[0] : offsets[-1] + 1]
            for is_removed, offsets in runs
            if not is_removed
        ]
        removed = [
            {"start": offsets[0], "end": offsets[-1] + 1}
            for is_removed, offsets in runs
            if is_removed
        ]
        expected.append(
            (
                removed,
                b"".join(kept),
                "".join(piece.decode(errors="ignore") for piece in kept),
            )
        )
    contents, spans = zip(*batch)
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    actual = map(
        dict.values,
        repeats._remove_spans(
            pa.array(contents, pa.binary()), pa.array(spans, spans_type)
        ).to_pylist(),
    )
    assert [
        (removed, kept, (kept if valid_utf8 is None else valid_utf8).decode())
        for removed, kept, valid_utf8 in actual
    ] == expected


def test_repeated_passages_match_brute_force_reference(spark, any_dir):
    docs = table(any_dir, "documents")
    contents = [(doc["text"] or "").encode() for doc in docs]
    expected = [
        (
            doc["doc_id"],
            len(content),
            len(content) - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc, content, (spans, kept) in zip(
            docs, contents, plain.repeated_spans(contents)
        )
    ]
    assert_rows(queries.repeated_passages(spark, any_dir), expected)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(24, 6, shard_bytes=300, task_bytes=1500),
        RepeatSearchConfig(24, 99),
    ],
)
def test_skewed_anchors_and_small_shards_do_not_affect_results(corpus, search):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "b", "é", "boilerplate "], k=size))
        for size in range(0, 150, 2)
    ]
    actual = sorted(
        rows(find_repeats(corpus(texts), search)), key=lambda row: row["doc_id"]
    )
    spans = [[tuple(span.values()) for span in row["removed_spans"]] for row in actual]
    expected = plain.repeated_spans([text.encode() for text in texts], 24)
    assert list(zip(spans, (row["kept_bytes"] for row in actual))) == list(expected)


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(corpus):
    passage, below_threshold = (
        make_unique_text(seed, 60).replace("é", "e")[:199] for seed in (1, 2)
    )
    # The two accented letters share their first UTF-8 byte, which extends the repeat to the 200-byte threshold.
    texts = [
        f"A{passage}é!",
        f"B{passage}è?",
        f"C{below_threshold}D",
        f"E{below_threshold}F",
        make_unique_text(3, 50),
        make_unique_text(3, 50),
        None,
        "",
    ]
    text_by_id = {
        row["doc_id"]: row["text"] for row in rows(remove_repeats(corpus(texts)))
    }
    assert text_by_id == {0: "A!", 1: "B?", 2: texts[2], 3: texts[3], 6: None, 7: ""}
