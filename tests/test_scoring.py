import math
from collections import defaultdict
from itertools import accumulate

import numpy as np

from tests.brute_force import read_distinct_posts
from tests.helpers import assert_rows, rows, table
from tonemill.operators.scoring import with_sentiment
from tonemill.plans.inference import PREDICTIONS_TABLE, predict_posts
from tonemill.queries import evaluation, market, stored_model
from tonemill.sources.model_store import StoredModel
from tonemill.sources.tables import read_table
from tonemill.sources.versions import VersionedFolder


def test_encode_texts(spark, odd_dir, slow_model):
    expected = [
        (post["row_id"], slow_model.vector(post["text"]))
        for post in table(odd_dir, "posts")
    ]
    actual = {
        row["row_id"]: row["features"]
        for row in rows(stored_model.encode_texts(spark, odd_dir))
    }
    assert len(actual) == len(expected)
    for key, vector in expected:
        np.testing.assert_allclose(actual[key], vector, rtol=0, atol=1e-13)


def test_duplicate_texts_get_identical_scores(spark, odd_dir):
    scored_df = with_sentiment(
        read_table(spark, odd_dir, "posts"), StoredModel(spark, odd_dir).classifier()
    )
    pairs = {(row["text"], row["p_positive"]) for row in rows(scored_df)}
    assert len(pairs) == len(dict(pairs))


def test_evaluate_stored_model(spark, odd_dir, slow_model):
    losses, n_correct = [], 0
    for post in sorted(table(odd_dir, "posts"), key=lambda post: post["row_id"]):
        if post["sentiment"] is not None:
            logits = slow_model.logits(post["text"])
            label = int(post["sentiment"] > 2)
            losses.append(np.logaddexp(*logits) - logits[label])
            n_correct += int(logits.argmax() == label)
    batch_losses = [
        np.mean(losses[start : start + 16]) for start in range(0, len(losses), 16)
    ]
    assert len(losses) % 16
    expected = (
        len(losses),
        len(batch_losses),
        n_correct,
        100 * n_correct / len(losses),
        float(np.mean(batch_losses)),
    )
    assert_rows(stored_model.evaluate_stored_model(spark, odd_dir), [expected])


def test_inference_deduplicates_posts_and_is_idempotent(
    spark, odd_dir, slow_model, tmp_path
):
    expected = [
        (
            post["post_id"],
            post["created_at"] and post["created_at"].date(),
            *slow_model.score(post["text"]),
        )
        for post in read_distinct_posts(odd_dir)
    ]
    assert_rows(stored_model.batch_sentiment_inference(spark, odd_dir), expected)
    for _ in range(2):
        predict_posts(read_table(spark, odd_dir, "live_posts"), odd_dir, tmp_path)
    assert_rows(
        VersionedFolder(spark, tmp_path).current().read(PREDICTIONS_TABLE), expected
    )


def test_daily_sentiment_vs_index(spark, odd_dir, slow_model):
    predictions_by_day = defaultdict(list)
    for post in read_distinct_posts(odd_dir):
        if post["created_at"]:
            predictions_by_day[post["created_at"].date()].append(
                slow_model.score(post["text"])[0]
            )
    index_by_day = {
        row["index_day"]: row
        for row in rows(market.market_index_upsert(spark, odd_dir))
    }
    expected = []
    for day in {*predictions_by_day, *index_by_day}:
        predictions = predictions_by_day[day]
        index_row = index_by_day.get(day, {})
        positive_rate = sum(predictions) / len(predictions) if predictions else None
        index_fields = index_row.get("index_value"), index_row.get("classification")
        expected.append(
            (day, len(predictions), sum(predictions), positive_rate, *index_fields)
        )
    assert_rows(market.daily_sentiment_vs_index(spark, odd_dir), expected)


def test_accuracy_intervals_are_binomial_quantiles(spark, odd_dir):
    expected = []
    for row in rows(evaluation.evaluation_accuracy(spark, odd_dir).filter("n > 0")):
        n, p = row["n"], row["n_correct"] / row["n"]
        cdf = list(
            accumulate(
                math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
            )
        )
        bounds = [
            100 * int(np.searchsorted(cdf, quantile)) / n for quantile in (0.025, 0.975)
        ]
        expected.append(
            (row["run_key"], row["epoch"], row["split"], n, 100 * p, *bounds)
        )
    assert_rows(evaluation.accuracy_bootstrap_interval(spark, odd_dir), expected)
