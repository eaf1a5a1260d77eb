"""Tests that results do not depend on batch or chunk boundaries."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import make_unique_text
from tonemill.llm import minhash, repeats, text_scoring, trigram_model
from tonemill.llm.batches import rebatch_by_group
from tonemill.llm.words import TokenizedTexts

TEXTS = pa.array(
    [
        make_unique_text(0, 300),
        None,
        "",
        "a",
        make_unique_text(1, 2),
        "ab " * 200,
        make_unique_text(0, 90),
    ]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text()))
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        text.decode().split(" ")[:-1] for text in tokenized.texts().to_pylist()
    ] == list(map(plain.words, texts))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_never_splits_groups(keys, batch_rows, max_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    chunks = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], max_rows)
    ]
    assert sum(chunks, []) == keys and sum(len(set(chunk)) for chunk in chunks) == len(
        set(keys)
    )
    assert all(len(chunk) <= max_rows or len(set(chunk)) == 1 for chunk in chunks)


def test_ngrams_and_signatures_are_independent_of_chunk_size(monkeypatch):
    def compute_features():
        iterators = text_scoring._iter_byte_grams(
            TokenizedTexts(TEXTS), 5
        ), trigram_model._hash_trigrams(TEXTS)
        ngrams = [
            np.concatenate([np.stack(chunk) for chunk in iterator], axis=1).tolist()
            for iterator in iterators
        ]
        return ngrams, minhash.compute_signatures(TokenizedTexts(TEXTS), 5, 8).tolist()

    expected = compute_features()
    monkeypatch.setattr(text_scoring, "GRAMS_AT_ONCE", 37)
    monkeypatch.setattr(trigram_model, "PORTION_BYTES", 37)
    monkeypatch.setattr(minhash, "SHINGLES_AT_ONCE", 37)
    assert compute_features() == expected


def test_equal_windows_get_equal_anchors_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(repeats, "HASHED_AT_ONCE", 101)
    rng = random.Random(0)
    contents = [bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 900, 5, 700)]
    batch = pa.record_batch({"key": range(6), "bytes": contents, "copies": [1] * 6})
    runs = pa.concat_batches(
        list(repeats._find_anchor_runs(batch, repeats.RepeatSearchConfig(12, 9)))
    ).to_pylist()
    windows = [
        (run["key"], run["first"] + step, run["anchor"])
        for run in runs
        for step in range(run["n"])
    ]
    expected_positions = [
        (key, pos)
        for key, content in enumerate(contents)
        for pos in range(len(content) - 11)
    ]
    assert [window[:2] for window in windows] == expected_positions
    anchors = {(contents[key][pos : pos + 12], anchor) for key, pos, anchor in windows}
    assert len(anchors) == len(dict(anchors)) < len(windows)
