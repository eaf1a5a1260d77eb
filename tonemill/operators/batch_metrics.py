"""Metrics and timings from per-batch results.

The input has one row per ``run_key``, ``epoch``, ``split`` and ``batch_no``, with the batch's mean
``loss``, ``n_correct`` out of ``n`` predictions, and end timestamp ``ts``. NaN and infinite losses
are propagated, since dropping them would hide a diverged run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonemill.config import LOG_INTERVAL
from tonemill.functions.dates import seconds_between
from tonemill.operators.ranges import build_key_partitioner

PASS_KEYS = ("run_key", "epoch", "split")
RESULT_COLUMNS = ("loss", "n_correct", "n")

# Only non-empty batches with a non-null loss count towards metrics.
IS_VALID_BATCH_SQL = "(loss IS NOT NULL AND n > 0)"
ACCURACY_SQL = "try_divide(100D * sum(n_correct), sum(IF(n_correct IS NULL, 0, n)))"


def deduplicate_batches(
    batch_log: DataFrame, columns: Sequence[str] = RESULT_COLUMNS
) -> DataFrame:
    """Return one row per batch with its keys and ``columns``. Assumes re-logged batches are exact duplicates."""
    return batch_log.select(*PASS_KEYS, "batch_no", *columns).distinct()


def compute_pass_metrics(
    batches: DataFrame, by: Sequence[str] = PASS_KEYS
) -> DataFrame:
    """Compute loss, accuracy and perplexity for each pass.

    ``mean_loss`` weights all batches equally, including partial ones. ``pooled_loss``, ``accuracy``
    and ``perplexity`` weight all predictions equally.
    """
    return (
        batches.filter(IS_VALID_BATCH_SQL)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_batches"),
            F.expr("sum(n) AS n"),
            F.expr("avg(loss) AS mean_loss"),
            F.expr("sum(loss * n) / sum(n) AS pooled_loss"),
            F.expr("exp(sum(loss * n) / sum(n)) AS perplexity"),
            F.expr(f"{ACCURACY_SQL} AS accuracy"),
        )
    )


def _aggregate_log_intervals(batches: DataFrame, interval: int) -> DataFrame:
    """Aggregate train passes to one row per logging interval, and other passes to a single row.

    Pre-aggregating shrinks the input to downstream window functions by a factor of ``interval``.
    """
    interval_end = f"IF(split = 'train', (batch_no + {interval - 1}) DIV {interval} * {interval}, 0)"
    return batches.groupBy(*PASS_KEYS, F.expr(f"{interval_end} AS stretch_end")).agg(
        F.expr(f"count_if({IS_VALID_BATCH_SQL}) AS counted"),
        F.expr(f"sum(loss) FILTER (WHERE {IS_VALID_BATCH_SQL}) AS loss_sum"),
        F.expr(f"sum(n_correct) FILTER (WHERE {IS_VALID_BATCH_SQL}) AS correct"),
        F.expr(
            f"sum(n) FILTER (WHERE {IS_VALID_BATCH_SQL} AND n_correct IS NOT NULL) AS judged"
        ),
        F.expr(
            f"bool_or({IS_VALID_BATCH_SQL} AND batch_no % {interval} = 0) AS is_log_point"
        ),
        F.expr("max(batch_no) AS last_batch_no"),
    )


def _with_running_metrics(interval_totals: DataFrame) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(PASS_KEYS)} ORDER BY stretch_end)"
    return interval_totals.selectExpr(
        "*",
        f"sum(counted) {window} AS n_batches",
        f"try_divide(sum(loss_sum) {window}, sum(counted) {window}) AS running_loss",
        f"try_divide(100D * sum(correct) {window}, sum(judged) {window}) AS running_accuracy",
        f"lead(stretch_end) {window} IS NULL AS ends_pass",
    )


def compute_running_metrics(
    batches: DataFrame, interval: int = LOG_INTERVAL
) -> DataFrame:
    """Compute each epoch's running train loss and accuracy every ``interval`` batches, from batch 0."""
    running = _with_running_metrics(
        _aggregate_log_intervals(
            batches.filter(f"split = 'train' AND {IS_VALID_BATCH_SQL}"), interval
        )
    )
    return running.filter("is_log_point").selectExpr(
        "run_key",
        "epoch",
        "stretch_end AS batch_no",
        "n_batches",
        "running_loss",
        "running_accuracy",
    )


def metric_points(
    batches: DataFrame,
    interval: int = LOG_INTERVAL,
    batches_per_epoch: int | None = None,
) -> DataFrame:
    """Return metrics in long format: ``run_key``, ``epoch``, ``tag``, ``step`` and ``metric_value``.

    ``Loss/<split>`` and ``Accuracy/<split>`` use the epoch as the step. ``.../train_steps`` hold the
    running values at each log point; their steps count batches across epochs and never collide.
    ``batches_per_epoch`` defaults to the length of the run's longest train pass.
    """
    max_train_batches = (
        "max(IF(split = 'train', last_batch_no + 1, 0)) OVER (PARTITION BY run_key)"
    )
    interval_totals = _aggregate_log_intervals(
        batches.filter("split IN ('train', 'val')"), interval
    ).selectExpr(
        "*",
        f"bigint(epoch) * {batches_per_epoch or max_train_batches} + stretch_end AS batch_step",
    )
    is_train_log_point = "is_log_point AND split = 'train'"
    unpivot_sql = f"""stack(4,
        'Loss/' || split,       bigint(epoch), IF(ends_pass, running_loss, NULL),
        'Accuracy/' || split,   bigint(epoch), IF(ends_pass, running_accuracy, NULL),
        'Loss/train_steps',     batch_step,    IF({is_train_log_point}, running_loss, NULL),
        'Accuracy/train_steps', batch_step,    IF({is_train_log_point}, running_accuracy, NULL)
    ) AS (tag, step, metric_value)"""
    metrics = _with_running_metrics(interval_totals).selectExpr(
        "run_key", "epoch", unpivot_sql
    )
    return metrics.filter("metric_value IS NOT NULL")


def compute_step_timing(
    batch_log: DataFrame, interval: int = LOG_INTERVAL
) -> DataFrame:
    """Compute milliseconds per train batch between log points; null for each epoch's first log point."""
    log_points = deduplicate_batches(
        batch_log.filter(f"split = 'train' AND batch_no % {interval} = 0"), ["ts"]
    )
    epoch_window = Window.partitionBy("run_key", "epoch").orderBy("batch_no")
    batches_elapsed = F.col("batch_no") - F.lag("batch_no").over(epoch_window)
    seconds = seconds_between(F.lag("ts").over(epoch_window), F.col("ts"))
    return log_points.select(
        "run_key",
        "epoch",
        "batch_no",
        batches_elapsed.alias("batches_elapsed"),
        (seconds * 1000 / batches_elapsed).alias("ms_per_batch"),
    )


def compute_epoch_timing(batch_log: DataFrame) -> DataFrame:
    """Compute each epoch's duration (training plus validation) and longest gap between batches.

    Long epochs are range-partitioned into time spans. Gaps are measured within spans, then between them.
    """
    epoch_keys = ["run_key", "epoch"]
    train_val_log = batch_log.filter("split IN ('train', 'val')")
    timestamps = (
        deduplicate_batches(train_val_log, ["ts"])
        .groupBy(*epoch_keys, "ts")
        .agg(
            F.expr("count(*) AS n_batches"),
            F.expr("IF(count(*) > 1, 0D, NULL) AS longest_gap_seconds"),
        )
        .transform(
            build_key_partitioner(train_val_log, [*epoch_keys, "ts"]).add_to, "span"
        )
        .selectExpr("*", "ts AS first_ts", "ts AS last_ts")
    )
    per_epoch = _merge_spans(
        _merge_spans(timestamps, ["span", *epoch_keys]), epoch_keys
    )
    elapsed = seconds_between(F.col("first_ts"), F.col("last_ts")).alias(
        "elapsed_seconds"
    )
    return per_epoch.select(
        *epoch_keys, "n_batches", "first_ts", "last_ts", elapsed, "longest_gap_seconds"
    )


def _merge_spans(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    previous_end = F.expr(
        f"lag(last_ts) OVER (PARTITION BY {', '.join(by)} ORDER BY first_ts)"
    )
    return (
        spans.withColumn("gap", seconds_between(previous_end, F.col("first_ts")))
        .groupBy(*by)
        .agg(
            F.expr("sum(n_batches) AS n_batches"),
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
            F.expr("max(greatest(gap, longest_gap_seconds)) AS longest_gap_seconds"),
        )
    )
