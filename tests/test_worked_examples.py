"""Metric tests with small, hand-calculated examples."""

import math
from datetime import datetime

from tests.helpers import assert_rows
from tonemill.functions.classes import (
    binary_label,
    cross_entropy_loss,
    logit_margin,
    predicted_class,
)
from tonemill.operators.batch_metrics import (
    metric_points,
    compute_pass_metrics,
    compute_running_metrics,
)
from tonemill.operators.learning_curves import find_checkpoint_epochs
from tonemill.operators.tokenizing import to_fixed_length
from tonemill.sources.tables import SCHEMAS


def make_train_batch_log(spark, results, epoch=0):
    rows = [
        (1, epoch, "train", batch_no, *result)
        for batch_no, result in enumerate(results)
    ]
    return spark.createDataFrame(
        rows, SCHEMAS["batch_log"].removesuffix(", ts timestamp_ntz")
    )


def test_binary_label_is_positive_only_above_two(spark):
    sentiments_df = spark.sql("SELECT explode(array(0, 2, 3, 4, NULL)) AS sentiment")
    labelled_df = sentiments_df.withColumn("label", binary_label())
    assert_rows(labelled_df, [(0, 0), (2, 0), (3, 1), (4, 1), (None, None)])


def test_truncation_preserves_end_token(spark):
    tokens_df = spark.createDataFrame(
        [([0, 10, 2],), ([0, 10, 11, 12, 13, 2],)], "input_ids array<int>"
    )
    fixed_length_df = to_fixed_length(tokens_df, 5, pad_id=1).select(
        "input_ids", "attention_mask", "n_cut"
    )
    assert_rows(
        fixed_length_df,
        [([0, 10, 2, 1, 1], [1, 1, 1, 0, 0], 0), ([0, 10, 11, 12, 2], [1] * 5, 1)],
    )


def test_ties_predict_zero_and_large_logits_do_not_overflow(spark):
    cases = [
        ([2.0, 0.0], 0),
        ([0.0, 0.0], 1),
        ([1000.0, 0.0], 1),
        ([-1000.0, 1000.0], 1),
    ]
    logits_df = spark.createDataFrame(cases, "logits array<float>, label int")
    scored_df = logits_df.withColumn("margin", logit_margin())
    expected = [
        (0, math.log(1 + math.exp(-2))),
        (0, math.log(2)),
        (0, 1000.0),
        (1, 0.0),
    ]
    assert_rows(
        scored_df.select(predicted_class().alias("class"), cross_entropy_loss()),
        expected,
    )


def test_mean_loss_weights_batches_equally_and_accuracy_weights_by_size(spark):
    metrics_df = compute_pass_metrics(
        make_train_batch_log(spark, [(2.0, 2, 2), (8.0, 0, 1)])
    )
    expected = (5.0, 4.0, math.exp(4), 200 / 3)
    assert_rows(
        metrics_df.select("mean_loss", "pooled_loss", "perplexity", "accuracy"),
        [expected],
    )


def test_running_loss_is_cumulative_within_epoch_and_steps_are_global(spark):
    batch_log_df = make_train_batch_log(
        spark, [(loss, None, 1) for loss in (4.0, 2.0, 3.0, 1.0, 0.0)], epoch=2
    )
    running_df = compute_running_metrics(batch_log_df, interval=2).select(
        "batch_no", "running_loss"
    )
    assert_rows(running_df, [(0, 4.0), (2, 3.0), (4, 2.0)])
    expected_steps = [
        ("Loss/train_steps", *point) for point in ((10, 4.0), (12, 3.0), (14, 2.0))
    ]
    points_df = metric_points(batch_log_df, interval=2).select(
        "tag", "step", "metric_value"
    )
    assert_rows(points_df, [("Loss/train", 2, 2.0), *expected_steps])


def test_checkpoint_epochs_exclude_ties_zero_accuracy_and_nan(spark):
    curves = {
        1: ("Loss/val", [3, 2, 2, math.nan, 2.5]),
        2: ("Accuracy/val", [0, 70, 70, 80, math.nan]),
    }
    points = [
        (10 * run_key + epoch, run_key, tag, epoch, float(value), datetime(2023, 4, 1))
        for run_key, (tag, values) in curves.items()
        for epoch, value in enumerate(values)
    ]
    runs_df = spark.createDataFrame(
        [(1, "mlm"), (2, "clf")], "run_key bigint, stage string"
    )
    checkpoints_df = find_checkpoint_epochs(
        spark.createDataFrame(points, SCHEMAS["metric_points"]), runs_df
    )
    expected = [(1, 0, False), (1, 1, True), (2, 1, False), (2, 3, True)]
    assert_rows(checkpoints_df.select("run_key", "epoch", "is_final"), expected)
