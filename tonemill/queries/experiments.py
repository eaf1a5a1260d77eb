"""Queries for comparing runs and tracking the models they publish."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import experiments
from tonemill.plans import tracking
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table
from tonemill.streaming.arrivals import in_loads

TEST_RESULTS_SQL = """
results AS (
    SELECT * FROM metric_points
    QUALIFY row_number() OVER (PARTITION BY run_key, tag ORDER BY wall_time DESC, point_id DESC) = 1
), losses AS (SELECT run_key, metric_value AS test_loss FROM results WHERE tag = 'hparam/test_loss'),
accuracies AS (SELECT run_key, metric_value AS test_acc FROM results WHERE tag = 'hparam/test_acc'),
scored AS (
    SELECT runs.*, if(isfinite(metric_value), metric_value, NULL) AS score,
           if(stage = 'mlm', score, -score) AS badness, wall_time
    FROM runs LEFT JOIN results
      ON results.run_key = runs.run_key AND tag = if(stage = 'mlm', 'hparam/test_loss', 'hparam/test_acc')
), publications AS (
    SELECT model, run_key, wall_time, point_id, metric_value FROM metric_points JOIN runs USING (run_key)
    WHERE tag = 'hparam/test_loss' AND stage = 'mlm'
)"""


def _read_runs_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "runs"), read_table(
        spark, data_dir, "metric_points"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per run with its hyperparameters and test metrics."""
    return tracking.write_run_summaries(
        *_read_runs_and_points(spark, data_dir), new_scratch_path(spark, "summaries")
    )


RUN_SUMMARY_SQL = f"""
WITH {TEST_RESULTS_SQL}
SELECT run_key, run_id, stage, model, unnest(params), test_loss, test_acc
FROM runs LEFT JOIN losses USING (run_key) LEFT JOIN accuracies USING (run_key)
"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten completed runs per stage and dataset version."""
    return experiments.build_leaderboard(*_read_runs_and_points(spark, data_dir))


LEADERBOARD_SQL = f"""
WITH {TEST_RESULTS_SQL}
SELECT run_key, stage, params.dataset AS dataset, (row_number() OVER ranking)::INT AS place, model, score
FROM scored WHERE score IS NOT NULL
WINDOW ranking AS (PARTITION BY stage, params.dataset ORDER BY badness, started_at, run_key)
QUALIFY place <= 10
"""


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate test results by optimizer, learning rate and batch size."""
    return experiments.compute_hyperparameter_effects(
        *_read_runs_and_points(spark, data_dir)
    )


HYPERPARAMETER_EFFECTS_SQL = f"""
WITH {TEST_RESULTS_SQL}
SELECT stage, params.optimizer_name AS optimizer_name, params.learning_rate AS learning_rate,
       params.batch_size AS batch_size, count(*) AS n_runs, count(score) AS n_scored,
       avg(score) AS mean_score, median(score) AS median_score, arg_min(score, badness) AS best_score
FROM scored GROUP BY ALL
"""


def publish_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the registry of published language models from the metric log."""
    runs, points = _read_runs_and_points(spark, data_dir)
    registry = tracking.ModelRegistry(spark, new_scratch_path(spark, "registry"))
    for batch in in_loads(points, "point_id"):
        registry.apply(batch, runs)
    return registry.read()


PUBLISHED_MODELS_SQL = f"""
WITH {TEST_RESULTS_SQL}
SELECT model, run_key, wall_time AS published_at, metric_value AS test_loss FROM publications
QUALIFY row_number() OVER (PARTITION BY model ORDER BY wall_time DESC, point_id DESC) = 1
"""


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a model version for each run whose test score beats all earlier runs of that model."""
    return tracking.write_model_versions(
        *_read_runs_and_points(spark, data_dir), new_scratch_path(spark, "versions")
    )


MODEL_VERSIONS_SQL = f"""
WITH {TEST_RESULTS_SQL}, promoted AS (
    SELECT * FROM scored WHERE score IS NOT NULL
    QUALIFY coalesce(badness < min(badness) OVER (PARTITION BY stage, model ORDER BY wall_time, run_key
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT stage, model, (row_number() OVER history)::INT AS version, run_key, score, wall_time AS valid_from,
       lead(wall_time) OVER history AS valid_to
FROM promoted WINDOW history AS (PARTITION BY stage, model ORDER BY wall_time, run_key)
"""


def stage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base language model run for each sentiment run."""
    return experiments.resolve_lineage(*_read_runs_and_points(spark, data_dir))


LINEAGE_SQL = f"""
WITH {TEST_RESULTS_SQL}
SELECT c.run_key, base_model, p.run_key AS base_run_key, wall_time AS published_at,
       metric_value AS base_test_loss, test_acc
FROM (SELECT * FROM runs LEFT JOIN accuracies USING (run_key) WHERE stage = 'clf') c
LEFT JOIN publications p ON p.model = base_model AND wall_time <= started_at
QUALIFY row_number() OVER (PARTITION BY c.run_key ORDER BY wall_time DESC, point_id DESC) = 1
"""
