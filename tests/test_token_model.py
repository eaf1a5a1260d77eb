from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import assert_rows, rows, table, unmask_ids
from tonemill.queries import token_model
from tonemill.sources.tables import read_table


def iter_masked_positions(blocks, split):
    for block in blocks:
        padded_ids = [8191, *block["input_ids"], 8191]
        for pos, label in enumerate(block["labels"] if block["split"] == split else []):
            if label != -100:
                yield (block["block_id"], block["epoch"], pos), padded_ids[
                    pos
                ], label, padded_ids[pos + 2]


def brute_force_mask_predictions(blocks):
    counts = defaultdict(lambda: np.zeros(8192))
    train_blocks = {
        block["block_id"]: unmask_ids(block)
        for block in blocks
        if block["split"] == "train"
    }
    for original_ids in train_blocks.values():
        for left, token, right in zip(
            [None, *original_ids], original_ids, [*original_ids[1:], None]
        ):
            for context in ("alone", ("left", left), ("right", right)):
                counts[context][token] += token > 3
    unigram = (counts["alone"] + 0.5) / (counts["alone"].sum() + 4096)

    def compute_conditional_probs(context):
        token_counts = counts[context]
        return (
            np.maximum(token_counts - 0.75, 0)
            + (0.75 * np.count_nonzero(token_counts) + 1) * unigram
        ) / (token_counts.sum() + 1)

    for position_key, left, token, right in iter_masked_positions(blocks, "test"):
        probs = 0.5 * compute_conditional_probs(
            ("left", left)
        ) + 0.5 * compute_conditional_probs(("right", right))
        assert probs.sum() == pytest.approx(1)
        yield (*position_key, token, int(probs.argmax()), float(probs[token]))


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_pruned_search_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = list(brute_force_mask_predictions(table(data_dir, "masked_blocks")))
    assert_rows(token_model.fill_masked_tokens(spark, data_dir), expected)


def test_context_model_outperforms_unigram_baseline_on_held_out_blocks(
    spark, medium_dir
):
    predictions = rows(token_model.fill_masked_tokens(spark, medium_dir))
    train_tokens = [
        token
        for _, _, token, _ in iter_masked_positions(
            table(medium_dir, "masked_blocks"), "train"
        )
    ]
    unigram = (np.bincount(train_tokens, minlength=8192) + 1) / (
        len(train_tokens) + 8192
    )
    assert (
        np.mean(
            [np.log(row["p_true"] / unigram[row["true_id"]]) for row in predictions]
        )
        > 0.5
    )
    assert (
        np.mean([row["predicted_id"] == row["true_id"] for row in predictions]) >= 0.15
    )
