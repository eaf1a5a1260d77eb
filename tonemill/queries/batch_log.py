"""Loss, accuracy and timing metrics from the per-batch results of training runs."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import batch_metrics
from tonemill.operators.batch_metrics import PASS_KEYS
from tonemill.plans.tracking import MetricLog
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table

VALID_BATCHES_SQL = (
    "(SELECT DISTINCT * FROM batch_log WHERE loss IS NOT NULL AND n > 0)"
)


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_metrics.deduplicate_batches(read_table(spark, data_dir, "batch_log"))


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and accuracy of each training, validation and test pass."""
    return batch_metrics.compute_pass_metrics(_batches(spark, data_dir)).drop(
        "n", "perplexity"
    )


PASS_LOSSES_SQL = f"""
SELECT run_key, epoch, split, count(*) AS n_batches, sum(loss) / count(*) AS mean_loss,
       sum(loss * n) / sum(n) AS pooled_loss,
       100 * sum(n_correct) / sum(n) FILTER (n_correct IS NOT NULL) AS accuracy
FROM {VALID_BATCHES_SQL} GROUP BY ALL
"""


def perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perplexity of each MLM run per epoch and split, weighting all tokens equally."""
    mlm_runs = read_table(spark, data_dir, "runs").filter("stage = 'mlm'")
    pass_metrics = batch_metrics.compute_pass_metrics(_batches(spark, data_dir))
    return pass_metrics.join(mlm_runs, "run_key").selectExpr(
        *PASS_KEYS, "model", "n AS n_tokens", "perplexity"
    )


PERPLEXITY_SQL = f"""
SELECT run_key, epoch, split, model, sum(n)::BIGINT AS n_tokens, exp(sum(loss * n) / sum(n)) AS perplexity
FROM {VALID_BATCHES_SQL} JOIN runs USING (run_key) WHERE stage = 'mlm' GROUP BY ALL
"""


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running training loss and accuracy within each epoch, reported every 5,000 batches."""
    return batch_metrics.compute_running_metrics(_batches(spark, data_dir))


RUNNING_METRICS_SQL = f"""
SELECT run_key, epoch, batch_no, count(*) OVER so_far AS n_batches,
       sum(loss) OVER so_far / count(*) OVER so_far AS running_loss,
       100 * sum(n_correct) OVER so_far
           / sum(n) FILTER (n_correct IS NOT NULL) OVER so_far AS running_accuracy
FROM {VALID_BATCHES_SQL} WHERE split = 'train'
WINDOW so_far AS (PARTITION BY run_key, epoch ORDER BY batch_no) QUALIFY batch_no % 5000 = 0
"""


def log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert batch results to a long-format metric log, store it per model and run, and read it back."""
    metric_log = MetricLog(spark, new_scratch_path(spark, "metric-log"))
    metric_log.log(
        read_table(spark, data_dir, "batch_log"), read_table(spark, data_dir, "runs")
    )
    return metric_log.read()


METRIC_LOG_SQL = f"""
WITH passes AS (SELECT * FROM ({PASS_LOSSES_SQL}) WHERE split != 'test'),
lengths AS (SELECT run_key, max(batch_no) + 1 AS batches FROM batch_log WHERE split = 'train' GROUP BY ALL),
steps AS (SELECT *, epoch * batches + batch_no AS step
          FROM ({RUNNING_METRICS_SQL}) JOIN lengths USING (run_key)),
points AS (
    SELECT run_key, 'Loss/' || split AS tag, epoch::BIGINT AS step, mean_loss AS metric_value FROM passes
    UNION ALL SELECT run_key, 'Accuracy/' || split, epoch, accuracy FROM passes
    UNION ALL SELECT run_key, 'Loss/train_steps', step, running_loss FROM steps
    UNION ALL SELECT run_key, 'Accuracy/train_steps', step, running_accuracy FROM steps
)
SELECT run_key, tag, step, model, metric_value
FROM points LEFT JOIN runs USING (run_key) WHERE metric_value IS NOT NULL
"""


def step_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training time in milliseconds per batch between logging steps."""
    return batch_metrics.compute_step_timing(read_table(spark, data_dir, "batch_log"))


STEP_TIMING_SQL = """
SELECT run_key, epoch, batch_no, batch_no - lag(batch_no) OVER points AS batches_elapsed,
       (epoch_us(ts) - lag(epoch_us(ts)) OVER points) / 1000 / batches_elapsed AS ms_per_batch
FROM (SELECT DISTINCT * FROM batch_log WHERE split = 'train' AND batch_no % 5000 = 0)
WINDOW points AS (PARTITION BY run_key, epoch ORDER BY batch_no)
"""


def epoch_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's duration and its longest gap between consecutive batches."""
    return batch_metrics.compute_epoch_timing(read_table(spark, data_dir, "batch_log"))


EPOCH_TIMING_SQL = """
SELECT run_key, epoch, count(*) AS n_batches, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS elapsed_seconds, max(gap) / 1e6 AS longest_gap_seconds
FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY run_key, epoch ORDER BY ts) AS gap
      FROM (SELECT DISTINCT * FROM batch_log WHERE split != 'test'))
GROUP BY ALL
"""
