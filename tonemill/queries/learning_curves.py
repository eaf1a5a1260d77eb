"""Queries for the learning curves, best epochs and resume points of all runs in the metric log."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import learning_curves
from tonemill.sources.tables import read_table

# The SQL here avoids isnan, which DuckDB constant-folds to false based on Parquet statistics that ignore NaN.
LATEST_POINTS_SQL = """(
    SELECT * FROM metric_points
    QUALIFY row_number() OVER (PARTITION BY run_key, tag, step ORDER BY wall_time DESC, point_id DESC) = 1
)"""


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss and accuracy, with one row per run and epoch."""
    return learning_curves.build_epoch_history(
        read_table(spark, data_dir, "metric_points")
    )


EPOCH_HISTORY_SQL = f"""
SELECT run_key, step AS epoch,
       first(metric_value) FILTER (tag = 'Loss/train') AS train_loss,
       first(metric_value) FILTER (tag = 'Loss/val') AS val_loss,
       first(metric_value) FILTER (tag = 'Accuracy/train') AS train_acc,
       first(metric_value) FILTER (tag = 'Accuracy/val') AS val_acc
FROM {LATEST_POINTS_SQL}
WHERE tag IN ('Loss/train', 'Loss/val', 'Accuracy/train', 'Accuracy/val') GROUP BY ALL
"""


def best_epoch_by_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's earliest epoch with the lowest validation loss."""
    return learning_curves.get_best_epoch_by_loss(
        read_table(spark, data_dir, "metric_points")
    )


LOWEST_LOSS_SQL = f"""
SELECT run_key, epoch AS best_epoch, val_loss FROM ({EPOCH_HISTORY_SQL})
WHERE (isfinite(val_loss) OR isinf(val_loss)) AND val_loss != 'inf'::DOUBLE
QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY val_loss, epoch) = 1
"""


def best_epoch_by_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's earliest epoch with the highest validation accuracy, and that epoch's loss."""
    return learning_curves.get_best_epoch_by_accuracy(
        read_table(spark, data_dir, "metric_points")
    )


HIGHEST_ACCURACY_SQL = f"""
SELECT run_key, epoch AS best_epoch, val_acc, val_loss FROM ({EPOCH_HISTORY_SQL})
WHERE (isfinite(val_acc) OR isinf(val_acc)) AND val_acc > 0
QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY val_acc DESC, epoch) = 1
"""


def checkpoint_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs at which each run's validation metric improved, triggering a checkpoint."""
    points = read_table(spark, data_dir, "metric_points")
    runs = read_table(spark, data_dir, "runs")
    return learning_curves.find_checkpoint_epochs(points, runs)


CHECKPOINTS_SQL = f"""
WITH curve AS (
    SELECT run_key, step AS epoch, stage, metric_value FROM {LATEST_POINTS_SQL} JOIN runs USING (run_key)
    WHERE tag = if(stage = 'mlm', 'Loss/val', 'Accuracy/val')
      AND (isfinite(metric_value) OR isinf(metric_value))
      AND if(stage = 'mlm', metric_value < 'inf'::DOUBLE, metric_value > 0)
)
SELECT *, epoch = max(epoch) OVER (PARTITION BY run_key) AS is_final FROM curve b
WHERE NOT EXISTS (
    SELECT 1 FROM curve a WHERE a.run_key = b.run_key AND a.epoch < b.epoch
    AND if(b.stage = 'mlm', a.metric_value <= b.metric_value, a.metric_value >= b.metric_value))
"""


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete runs and the checkpoint each would resume from."""
    points = read_table(spark, data_dir, "metric_points")
    runs = read_table(spark, data_dir, "runs")
    return learning_curves.find_resume_points(points, runs)


RESUME_POINTS_SQL = f"""
SELECT run_key, model, last_seen, epoch AS checkpoint_epoch, coalesce(epoch + 1, 0) AS resume_epoch,
       if(params.epochs IS NULL, NULL, greatest(params.epochs - resume_epoch, 0)) AS epochs_left
FROM runs
JOIN (SELECT run_key, max(wall_time) AS last_seen FROM metric_points GROUP BY run_key
      HAVING NOT bool_or(tag IN ('hparam/test_loss', 'hparam/test_acc'))) USING (run_key)
LEFT JOIN (SELECT run_key, epoch FROM ({CHECKPOINTS_SQL}) WHERE is_final) USING (run_key)
"""


def repair_step_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct within-epoch curves from legacy logs with colliding step numbers."""
    return learning_curves.repair_step_series(
        read_table(spark, data_dir, "metric_points")
    )


STEP_SERIES_SQL = """
WITH once AS (
    SELECT min(point_id) AS point_id, run_key, tag, step, metric_value, wall_time FROM metric_points
    WHERE regexp_full_match(tag, '(Loss|Accuracy)/train(_steps)?') GROUP BY ALL
), owned AS (
    SELECT *, last_value(if(tag LIKE '%/train', [point_id, step], NULL) IGNORE NULLS)
              OVER (PARTITION BY run_key, tag[1] ORDER BY wall_time, point_id) AS opener
    FROM once
)
SELECT point_id, run_key, tag, opener[2] AS epoch,
       (row_number() OVER (PARTITION BY opener ORDER BY wall_time, point_id) - 1)::INT AS point_no,
       metric_value
FROM owned WHERE tag LIKE '%steps' AND opener IS NOT NULL
"""
