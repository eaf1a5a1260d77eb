import os
from collections import Counter
from itertools import groupby

import numpy as np
import tokenizers

from tests.helpers import (
    assert_binomial,
    assert_rows,
    rows,
    expected_split_sizes,
    table,
    collect_tuples,
    unmask_ids,
)
from tonemill.config import MlmConfig
from tonemill.plans import datasets
from tonemill.queries import examples, splitting
from tonemill.sources.tables import read_table


def split_into_blocks(texts, block_size=128):
    """Concatenate ``(key, ids)`` texts and return the token IDs and source keys of each full block."""
    stream = [(key, token_id) for key, ids in texts for token_id in ids]
    blocks = [
        stream[start : start + block_size]
        for start in range(0, len(stream) - block_size + 1, block_size)
    ]
    return [
        ([token_id for _, token_id in block], list(dict(block))) for block in blocks
    ]


def build_post_blocks(data_dir, model):
    return split_into_blocks(
        sorted(
            (post["row_id"], model.ids(post["text"]))
            for post in table(data_dir, "posts")
        )
    )


def assert_whole_batches(batch_nos, split):
    batch_size = 32 if split == "train" else 16
    assert sorted(batch_nos) == [pos // batch_size for pos in range(len(batch_nos))]


def test_pack_blocks(spark, odd_dir, slow_model):
    expected = [
        (n, ids, [1] * 128, ids)
        for n, (ids, _) in enumerate(build_post_blocks(odd_dir, slow_model))
    ]
    assert_rows(examples.pack_blocks(spark, odd_dir), expected)


def test_pack_long_documents(spark, odd_dir):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    documents = sorted(
        table(odd_dir, "documents"), key=lambda row: (repr(row["lang"]), row["doc_id"])
    )
    expected = []
    for lang, lang_rows in groupby(documents, lambda row: row["lang"]):
        texts = [
            (row["doc_id"], [50257, *tokenizer.encode(row["text"] or "").ids, 50259])
            for row in lang_rows
        ]
        expected += [
            (lang, n, ids, keys[0], keys[-1])
            for n, (ids, keys) in enumerate(split_into_blocks(texts))
        ]
    assert_rows(examples.pack_long_documents(spark, odd_dir), expected)


def test_masking_matches_expected_rates_and_is_reversible(spark, small_dir, slow_model):
    original_ids = np.array(
        [ids for ids, _ in build_post_blocks(small_dir, slow_model)]
    )
    masked = sorted(
        collect_tuples(examples.mask_tokens(spark, small_dir)),
        key=lambda row: (row[1], row[0]),
    )
    input_ids, labels = (
        np.array([row[i] for row in masked]).reshape(5, -1, 128) for i in (2, 3)
    )
    selected = labels != -100
    n_eligible = (original_ids > 3).sum()
    assert (np.where(selected, labels, input_ids) == original_ids).all()
    replaced = selected & (input_ids != 8191) & (input_ids != labels)
    for epoch in range(5):
        assert_binomial(selected[epoch].sum(), n_eligible, 0.15)
        assert_binomial((input_ids[epoch] == 8191).sum(), n_eligible, 0.15 * 0.8)
        assert_binomial(
            (input_ids[epoch] == labels[epoch]).sum(), n_eligible, 0.15 * 0.1
        )
        assert_binomial(replaced[epoch].sum(), n_eligible, 0.15 * 0.1)
        assert_binomial(
            (selected[epoch] & selected[epoch - 1]).sum(), n_eligible, 0.15**2
        )
    for count in np.bincount(input_ids[replaced] // 1024):
        assert_binomial(count, replaced.sum(), 1 / 8)


def test_mlm_dataset_packs_each_split_in_shuffled_order(spark, odd_dir, slow_model):
    dataset = rows(examples.mlm_dataset(spark, odd_dir))
    texts = {post["row_id"]: post["text"] for post in table(odd_dir, "posts")}
    assignments = sorted(
        collect_tuples(splitting.three_way_split(spark, odd_dir)),
        key=lambda row: row[2],
    )
    for split, epochs in (("train", 5), ("val", 5), ("test", 1)):
        blocks = split_into_blocks(
            [
                (key, slow_model.ids(texts[key]))
                for key, name, _ in assignments
                if name == split
            ]
        )
        split_rows = [row for row in dataset if row["split"] == split]
        assert {row["epoch"] for row in split_rows} == set(range(epochs))
        for epoch in range(epochs):
            by_block = {
                row["block_no"]: row for row in split_rows if row["epoch"] == epoch
            }
            assert [
                (unmask_ids(by_block[n]), by_block[n]["row_ids"])
                for n in range(len(by_block))
            ] == blocks
            assert_whole_batches([row["batch_no"] for row in by_block.values()], split)
    assert {tuple(row["attention_mask"]) for row in dataset} == {(1,) * 128}
    assert len({tuple(row["labels"]) for row in dataset}) == len(dataset)


def test_rebuild_overwrites_dataset_and_is_independent_of_partitioning(
    spark, odd_dir, tokenizer, tmp_path
):
    posts = read_table(spark, odd_dir, "posts")
    original_df = datasets.build_mlm_dataset(
        posts, tokenizer, tmp_path, MlmConfig(epochs=2)
    )
    datasets.build_mlm_dataset(
        posts.repartition(5, "text"), tokenizer, tmp_path, MlmConfig(epochs=1)
    )
    assert_rows(
        datasets.read_dataset(spark, tmp_path),
        collect_tuples(original_df.filter("epoch = 0")),
    )
    assert list(tmp_path.glob("*/examples/split=val/epoch=0/*.parquet"))


def test_classification_dataset(spark, odd_dir, slow_model):
    posts = {post["row_id"]: post for post in table(odd_dir, "posts")}
    dataset = rows(examples.classification_dataset(spark, odd_dir))
    assert Counter(row["split"] for row in dataset) == expected_split_sizes(len(posts))
    for row in dataset:
        post = posts.pop(row["row_id"])
        ids = slow_model.ids(post["text"], 256)
        assert row["input_ids"] == ids + [1] * (256 - len(ids))
        assert row["attention_mask"] == [1] * len(ids) + [0] * (256 - len(ids))
        assert row["label"] == (
            None if post["sentiment"] is None else post["sentiment"] > 2
        )
    for counts in rows(splitting.dataset_counts(spark, odd_dir)):
        split_rows = [row for row in dataset if row["split"] == counts["split"]]
        assert sum(row["label"] == 1 for row in split_rows) == counts["n_positive"]
        passes = set(zip(*(row["batch_nos"] for row in split_rows), strict=True))
        assert len(passes) == (1 if counts["split"] == "test" else 5)
        for batch_nos in passes:
            assert_whole_batches(batch_nos, counts["split"])
