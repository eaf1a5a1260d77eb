import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import (
    assert_binomial,
    assert_rows,
    rows,
    expected_split_sizes,
    table,
    collect_tuples,
)
from tonemill.config import SPLITS, MlmConfig, SentimentConfig
from tonemill.functions.draws import draw
from tonemill.operators import splits
from tonemill.operators.batching import (
    explode_passes,
    uncollate,
    with_batch_numbers,
    with_permutation,
)
from tonemill.operators.splits import draw_holdout, draw_split
from tonemill.queries import splitting
from tonemill.sources.tables import read_table


def assert_uncorrelated(a, b):
    ranks = [np.argsort(np.argsort(values)) for values in (a, b)]
    assert abs(np.corrcoef(*ranks)[0, 1]) < 5 / math.sqrt(len(a))


@pytest.mark.parametrize("n", [0, 1, 2, 87, 300_000])
def test_split_sizes_are_exact(spark, n):
    keys = spark.range(n)
    split = draw_split(keys, "id", MlmConfig())
    assert split.sizes == expected_split_sizes(n)
    assert dict(collect_tuples(split.label(keys).groupBy("split").count())) == +Counter(
        expected_split_sizes(n)
    )


@pytest.mark.parametrize("fraction", [0, 0.15, 0.5, 1])
def test_refining_oversized_bin_selects_lowest_random_values(
    spark, monkeypatch, fraction
):
    monkeypatch.setattr(splits, "BINS_PER_DOUBLING", 0.05)
    monkeypatch.setattr(splits, "REFINING_BINS", 8)
    keys = spark.range(2000).withColumn("draw", draw("val", 1, "id"))
    holdout_df = keys.filter(draw_holdout(keys, "id", fraction, 1, "val").member)
    assert_rows(
        holdout_df,
        sorted(collect_tuples(keys), key=lambda row: row[1])[
            : math.ceil(2000 * fraction)
        ],
    )


def test_duplicate_keys_are_rejected(spark):
    with pytest.raises(ValueError, match="repeat"):
        draw_holdout(spark.range(10).selectExpr("7 AS id"), "id", 0.2, 1, "val")


def test_split_depends_only_on_keys_and_seeds(spark, small_dir):
    expected = collect_tuples(splitting.three_way_split(spark, small_dir))
    keys = read_table(spark, small_dir, "posts").repartition(7, "text").select("row_id")
    assert_rows(
        draw_split(keys, "row_id", MlmConfig()).number(keys).drop("split_size"),
        expected,
    )
    for name, size in expected_split_sizes(1000).items():
        assert sorted(pos for _, split, pos in expected if split == name) == list(
            range(size)
        )


def test_holdout_is_random_in_membership_and_order(spark, medium_dir):
    assignments = sorted(collect_tuples(splitting.holdout_split(spark, medium_dir)))
    for decile in np.array_split([is_holdout for _, is_holdout, _ in assignments], 10):
        assert_binomial(decile.sum(), len(decile), 0.2)
    for holdout_flag, size in ((True, 2000), (False, 8000)):
        positions = [
            pos for _, is_holdout, pos in assignments if is_holdout == holdout_flag
        ]
        assert sorted(positions) == list(range(size))
        assert_uncorrelated(positions, range(size))


def test_each_epoch_is_an_independent_permutation_of_all_rows(spark, medium_dir):
    orders = np.array(
        [
            pos
            for *_, pos in sorted(
                collect_tuples(splitting.epoch_shuffle(spark, medium_dir))
            )
        ]
    )
    orders = orders.reshape(-1, 5).T
    for epoch, order in enumerate(orders):
        assert sorted(order) == list(range(10_000))
        for other in [np.arange(10_000), *orders[:epoch]]:
            assert_uncorrelated(order, other)
            # Row pairs should share a batch in both orderings only at the rate expected by chance.
            n_repeated_pairs = sum(
                n * (n - 1) // 2
                for n in Counter(zip(order // 32, other // 32)).values()
            )
            assert_binomial(n_repeated_pairs, 10_000 * 31 // 2, 31 / 9999)


def test_permutations_are_complete_for_every_size(spark):
    indices_df = spark.range(1, 130).selectExpr(
        "id AS n", "explode(sequence(0L, id - 1)) AS i"
    )
    permuted_df = with_permutation(indices_df, "i", "n", "7")
    assert sorted(collect_tuples(permuted_df.select("n", "pos"))) == sorted(
        collect_tuples(indices_df)
    )


def test_permutations_do_not_overflow_on_trillions_of_rows(spark):
    indices_df = spark.range(1000).selectExpr(
        "9000000000000000L AS n", "9000000000000000L - 1 - id AS i"
    )
    positions = {
        row["pos"] for row in rows(with_permutation(indices_df, "i", "n", "7"))
    }
    assert (
        len(positions) == 1000 and 0 <= min(positions) and max(positions) < 9 * 10**15
    )


def test_batch_number_arrays_match_exploded_training_passes(spark):
    config = SentimentConfig()
    examples = spark.range(100).selectExpr(
        "id", "100L AS n", f"explode(array{SPLITS}) AS split"
    )
    batched_df = with_batch_numbers(examples, "id", "n", config)
    passes_df = explode_passes(examples, "id", "n", config).select(
        "id", "split", "epoch", "batch_no"
    )
    assert_rows(
        batched_df.selectExpr("id", "split", "posexplode(batch_nos)"),
        collect_tuples(passes_df),
    )


def test_uncollate_restores_original_rows(spark, odd_dir):
    blocks = read_table(spark, odd_dir, "masked_blocks")
    column_mapping = {"block_ids": "block_id"} | {
        name: name for name in ("input_ids", "attention_mask", "labels")
    }
    uncollated_df = uncollate(splitting.collate_batches(spark, odd_dir), column_mapping)
    assert_rows(uncollated_df.select(*blocks.columns), collect_tuples(blocks))


def test_dataset_counts(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    assigned_posts = rows(draw_split(posts, "row_id", SentimentConfig()).label(posts))
    expected = []
    for name, size in expected_split_sizes(len(table(odd_dir, "posts"))).items():
        counts = Counter(
            post["sentiment"] for post in assigned_posts if post["split"] == name
        )
        batch_size = 32 if name == "train" else 16
        class_counts = counts[3] + counts[4], counts[0] + counts[2], counts[None]
        expected.append(
            (name, size, batch_size, math.ceil(size / batch_size), *class_counts)
        )
    assert_rows(splitting.dataset_counts(spark, odd_dir), expected)


def test_mlm_and_classifier_splits_are_independent(spark, medium_dir):
    cells = rows(splitting.stage_split_overlap(spark, medium_dir))
    sizes = expected_split_sizes(10_000)
    assert len(cells) == 9
    for cell in cells:
        expected_overlap = sizes[cell["mlm_split"]] * sizes[cell["clf_split"]] / 10_000
        assert (
            abs(cell["n_shared"] - expected_overlap)
            <= 5 * math.sqrt(expected_overlap) + 1
        )
        for stage in ("mlm", "clf"):
            same_split_cells = [
                other
                for other in cells
                if other[f"{stage}_split"] == cell[f"{stage}_split"]
            ]
            assert (
                sum(other["n_shared"] for other in same_split_cells)
                == cell[f"{stage}_rows"]
            )
