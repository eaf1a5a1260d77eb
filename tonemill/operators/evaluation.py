"""Evaluation metrics computed from a classifier's per-example outputs.

The input has ``logits`` and the true ``label`` per ``run_key``, ``epoch``, ``split`` and
``row_id``. A row is valid if it has two finite logits and a label of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.classes import (
    cross_entropy_loss,
    logit_margin,
    positive_probability,
    predicted_class,
)
from tonemill.operators.batch_metrics import PASS_KEYS
from tonemill.operators.ranges import build_key_partitioner
from tonemill.operators.selection import top_per_group
from tonemill.sources.scratch import stage
from tonemill.sources.tables import collect_bounded

EXAMPLE_KEYS = (*PASS_KEYS, "row_id")
MAX_SPLITS = 1000


def _with_prediction_metrics(outputs: DataFrame) -> DataFrame:
    """Add ``margin``, ``prediction``, ``loss`` and ``is_right``. The loss is null for invalid rows."""
    return (
        outputs.withColumn("margin", logit_margin())
        .withColumns({"prediction": predicted_class(), "loss": cross_entropy_loss()})
        .selectExpr("*", "prediction = label AS is_right")
    )


def _get_distinct_valid_examples(outputs: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid examples. Only the example keys and ``columns`` are shuffled."""
    valid_examples = _with_prediction_metrics(outputs).filter(
        "margin IS NOT NULL AND label IN (0, 1)"
    )
    return valid_examples.select(*EXAMPLE_KEYS, *columns).distinct()


def predictions(outputs: DataFrame) -> DataFrame:
    """Return each example's predicted class, top logit and positive-class probability."""
    return (
        outputs.withColumn("margin", logit_margin())
        .selectExpr(
            *EXAMPLE_KEYS,
            "margin",
            "IF(margin IS NULL, NULL, double(array_max(logits))) AS top_logit",
        )
        .distinct()
        .withColumns(
            {"prediction": predicted_class(), "p_positive": positive_probability()}
        )
        .select(*EXAMPLE_KEYS, "prediction", "top_logit", "p_positive")
    )


def compute_example_losses(outputs: DataFrame) -> DataFrame:
    """Compute each example's cross-entropy loss, or null if the row is invalid."""
    return _with_prediction_metrics(outputs).select(*EXAMPLE_KEYS, "loss").distinct()


def accuracy(outputs: DataFrame) -> DataFrame:
    """Compute accuracy and loss per pass. ``mean_loss`` weights batches equally, regardless of size."""
    batch_totals = (
        _with_prediction_metrics(outputs)
        .select(*EXAMPLE_KEYS, "batch_no", "loss", "is_right")
        .distinct()
        .groupBy(*PASS_KEYS, "batch_no")
        .agg(
            F.expr("count(*) AS examples"),
            F.expr("count(loss) AS usable"),
            F.expr("count_if(is_right) AS correct"),
            F.expr("sum(loss) AS loss_sum"),
        )
    )
    return batch_totals.groupBy(*PASS_KEYS).agg(
        F.expr("sum(usable) AS n"),
        F.expr("sum(examples - usable) AS n_skipped"),
        F.expr("sum(correct) AS n_correct"),
        F.expr("try_divide(100D * sum(correct), sum(usable)) AS accuracy"),
        F.expr("avg(try_divide(loss_sum, usable)) AS mean_loss"),
        F.expr("try_divide(sum(loss_sum), sum(usable)) AS pooled_loss"),
    )


def compute_confusion_matrix(outputs: DataFrame) -> DataFrame:
    """Compute the confusion matrix per pass, with precision, recall and F1 for the positive class."""
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    count_exprs = [
        F.expr(f"count_if(prediction = {prediction} AND label = {label}) AS {name}")
        for name, (prediction, label) in cells.items()
    ]
    return (
        _get_distinct_valid_examples(outputs, "prediction", "label")
        .groupBy(*PASS_KEYS)
        .agg(*count_exprs)
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS pos_precision",
            "try_divide(tp, tp + fn) AS pos_recall",
            "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
        )
    )


def compute_roc_auc(outputs: DataFrame) -> DataFrame:
    """Compute exact ROC AUC per pass: the fraction of positive-negative pairs ranked correctly.

    Ties count as half. To avoid a cross join, counts are aggregated by score, then merged within
    and across score ranges, crediting each positive with the number of lower-scoring negatives.
    """
    partitioner = build_key_partitioner(
        outputs.withColumn("margin", logit_margin()), [*PASS_KEYS, "margin"]
    )
    score_counts = (
        _get_distinct_valid_examples(outputs, "margin", "label")
        .groupBy(*PASS_KEYS, "margin")
        .agg(F.expr("sum(label) AS n_positive"), F.expr("sum(1 - label) AS n_negative"))
        .withColumn("wins", F.expr("0.5D * n_positive * n_negative"))
        .transform(partitioner.add_to, "score_range")
    )
    merged = _merge_partial_auc(
        _merge_partial_auc(score_counts, ["score_range", *PASS_KEYS], "margin"),
        PASS_KEYS,
        "score_range",
    )
    auc_sql = "try_divide(wins, double(n_positive) * n_negative) AS auc"
    return merged.selectExpr(*PASS_KEYS, "n_positive", "n_negative", auc_sql)


def _merge_partial_auc(partials: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    negatives_below_sql = f"sum(n_negative) OVER (PARTITION BY {', '.join(by)} ORDER BY {order}) - n_negative"
    return (
        partials.selectExpr("*", f"{negatives_below_sql} AS below")
        .groupBy(*by)
        .agg(
            F.expr("sum(wins + double(n_positive) * below) AS wins"),
            F.expr("sum(n_positive) AS n_positive"),
            F.expr("sum(n_negative) AS n_negative"),
        )
    )


def find_hardest_examples(
    outputs: DataFrame, posts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most confidently misclassified examples per pass, with their text."""
    misclassified = _get_distinct_valid_examples(
        outputs, "margin", "label", "is_right"
    ).filter("NOT is_right")
    misclassified = misclassified.selectExpr(
        *EXAMPLE_KEYS, "label", "abs(margin) AS margin"
    )
    # Staging gives Spark an accurate size for this small result, so it can join the text without a shuffle.
    hardest = stage(
        top_per_group(misclassified, PASS_KEYS, [F.desc("margin"), "row_id"], k),
        "mistakes",
    )
    texts = posts.select("row_id", "text").join(hardest, "row_id", "left_semi")
    return hardest.join(texts, "row_id", "left").select(
        *PASS_KEYS, "place", "row_id", "label", "margin", "text"
    )


def compute_accuracy_by_author(outputs: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute accuracy per split and author across all runs, and each author's share of the split."""
    per_post = (
        _get_distinct_valid_examples(outputs, "is_right")
        .groupBy("split", "row_id")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(is_right) AS correct"))
    )
    per_author = (
        per_post.join(posts.select("row_id", "user_name"), "row_id", "left")
        .groupBy("split", "user_name")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_posts"),
            F.expr("100D * sum(correct) / sum(n) AS accuracy"),
        )
    )
    per_author = stage(per_author, "authors")
    totals = per_author.groupBy("split").agg(F.expr("sum(n) AS total"))
    totals = outputs.sparkSession.createDataFrame(
        collect_bounded(totals, MAX_SPLITS, "the list of splits")
    )
    return per_author.join(F.broadcast(totals), "split").selectExpr(
        *per_author.columns, "n / total AS share"
    )


def count_prediction_flips(outputs: DataFrame) -> DataFrame:
    """Count validation examples that become correct, become incorrect or stay unchanged between consecutive epochs."""
    epoch_window = "OVER (PARTITION BY row_id, run_key ORDER BY epoch)"
    was_correct_sql = f"IF(lag(epoch) {epoch_window} = epoch - 1, lag(is_right) {epoch_window}, NULL) AS was_right"
    return (
        _get_distinct_valid_examples(outputs.filter("split = 'val'"), "is_right")
        .selectExpr("run_key", "epoch", "is_right", was_correct_sql)
        .filter("was_right IS NOT NULL")
        .groupBy("run_key", "epoch")
        .agg(
            F.expr("count_if(is_right AND NOT was_right) AS n_learned"),
            F.expr("count_if(was_right AND NOT is_right) AS n_forgotten"),
            F.expr("count_if(was_right AND is_right) AS n_still_right"),
            F.expr("count_if(NOT was_right AND NOT is_right) AS n_still_wrong"),
        )
    )


def compute_accuracy_interval(
    outputs: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute the bootstrap percentile interval for each pass's accuracy, without resampling.

    The number of correct predictions in a resample of ``n`` rows is binomial, so the quantiles come
    from the binomial CDF. Probabilities are computed by recurrence for counts within eight standard
    deviations of the mean, so each pass needs only O(sqrt(n)) rows.
    """
    tail_prob = (1 - confidence) / 2
    half_width_sql = (
        "IF(correct IN (0, n), 0, ceil(8 * sqrt(correct * (1 - correct / n))) + 8)"
    )
    counts_sql = f"posexplode(sequence(greatest(correct - {half_width_sql}, 0), least(correct + {half_width_sql}, n)))"
    log_ratio_sql = "IF(i = 0, 0D, ln((n - k + 1) / k * correct / (n - correct)))"
    partition_clause = f"PARTITION BY {', '.join(PASS_KEYS)}"
    return (
        _get_distinct_valid_examples(outputs, "is_right")
        .groupBy(*PASS_KEYS)
        .agg(F.expr("count(*) AS n"), F.expr("count_if(is_right) AS correct"))
        .selectExpr("*", f"{counts_sql} AS (i, k)")
        .selectExpr(
            "*",
            f"exp(sum({log_ratio_sql}) OVER ({partition_clause} ORDER BY k)) AS odds",
        )
        .selectExpr(
            "*",
            f"sum(odds) OVER ({partition_clause} ORDER BY k) / sum(odds) OVER ({partition_clause}) AS cdf",
        )
        .groupBy(*PASS_KEYS, "n", F.expr("100D * correct / n AS accuracy"))
        .agg(
            F.expr(f"100D * min(k) FILTER (WHERE cdf >= {tail_prob}D) / n AS low"),
            F.expr(f"100D * min(k) FILTER (WHERE cdf >= {1 - tail_prob}D) / n AS high"),
        )
    )
