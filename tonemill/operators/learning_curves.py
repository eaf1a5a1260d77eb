"""Learning curves, best epochs and checkpoints from the long-format metric log.

A resumed run logs an epoch again, so points are deduplicated by run, tag and step, keeping the
latest regardless of its value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.operators.ordering import with_position, with_preceding_aggregates
from tonemill.operators.ranges import build_key_partitioner
from tonemill.operators.selection import get_latest_per_key
from tonemill.sources.scratch import stage

EPOCH_TAGS = {
    "train_loss": "Loss/train",
    "val_loss": "Loss/val",
    "train_acc": "Accuracy/train",
    "val_acc": "Accuracy/val",
}
VALIDATION_TAGS = {name: EPOCH_TAGS[name] for name in ("val_loss", "val_acc")}
TEST_TAGS = {"test_loss": "hparam/test_loss", "test_acc": "hparam/test_acc"}

# To qualify as best, an epoch needs a loss below infinity or an accuracy above 0. Spark orders NaN
# above every number, so only the accuracy predicate needs an explicit NaN check.
IS_ELIGIBLE_LOSS_SQL = "val_loss < double('inf')"
IS_ELIGIBLE_ACCURACY_SQL = "(val_acc > 0 AND NOT isnan(val_acc))"


def latest_value_sql(tag: str, column: str = "metric_value") -> str:
    """Return a SQL aggregate that selects ``column`` from the group's latest point with ``tag``."""
    return f"max_by({column}, struct(wall_time, point_id)) FILTER (WHERE tag = '{tag}')"


def build_epoch_history(
    points: DataFrame, tags: dict[str, str] = EPOCH_TAGS
) -> DataFrame:
    """Pivot ``tags`` into columns, with one row per run and epoch. Supports streaming DataFrames."""
    return (
        points.filter(F.col("tag").isin(*tags.values()))
        .groupBy("run_key", F.expr("step AS epoch"))
        .agg(
            *(
                F.expr(f"{latest_value_sql(tag)} AS {name}")
                for name, tag in tags.items()
            )
        )
    )


def _select_best_epoch(epochs: DataFrame, objective_sql: str) -> DataFrame:
    return get_latest_per_key(
        epochs, ["run_key"], [objective_sql, "-epoch"]
    ).withColumnRenamed("epoch", "best_epoch")


def get_best_epoch_by_loss(points: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the lowest validation loss."""
    history = build_epoch_history(points, {"val_loss": EPOCH_TAGS["val_loss"]})
    return _select_best_epoch(history.filter(IS_ELIGIBLE_LOSS_SQL), "-val_loss")


def get_best_epoch_by_accuracy(points: DataFrame) -> DataFrame:
    """Return each run's earliest epoch with the highest validation accuracy, and that epoch's loss."""
    best_epochs = _select_best_epoch(
        build_epoch_history(points, VALIDATION_TAGS).filter(IS_ELIGIBLE_ACCURACY_SQL),
        "val_acc",
    )
    return best_epochs.select("run_key", "best_epoch", "val_acc", "val_loss")


def _get_eligible_epochs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the epochs that are eligible under their stage's metric, with a higher-is-better ``merit``."""
    return (
        history.join(runs.select("run_key", "stage"), "run_key")
        .filter(
            f"IF(stage = 'mlm', {IS_ELIGIBLE_LOSS_SQL}, {IS_ELIGIBLE_ACCURACY_SQL})"
        )
        .selectExpr(
            "run_key",
            "stage",
            "epoch",
            "IF(stage = 'mlm', val_loss, val_acc) AS metric_value",
            "IF(stage = 'mlm', -val_loss, val_acc) AS merit",
        )
    )


def get_best_epoch_by_stage(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's best epoch: by loss for a language model, by accuracy for a classifier."""
    return _select_best_epoch(_get_eligible_epochs(history, runs), "merit").drop(
        "merit"
    )


def find_checkpoint_epochs(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return epochs that strictly improve on all earlier ones; ``is_final`` marks a run's last checkpoint."""
    epoch_window = "PARTITION BY run_key ORDER BY epoch"
    previous_best_sql = f"max(merit) OVER ({epoch_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_final_sql = f"lead(epoch) OVER ({epoch_window}) IS NULL"
    return (
        _get_eligible_epochs(build_epoch_history(points, VALIDATION_TAGS), runs)
        .selectExpr("*", f"{previous_best_sql} AS record")
        .filter("record IS NULL OR merit > record")
        .selectExpr(
            "run_key", "epoch", "stage", "metric_value", f"{is_final_sql} AS is_final"
        )
    )


def find_resume_points(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Find runs with logged points but no test metrics, and the epoch to resume at after their best checkpoint."""
    incomplete_runs = (
        points.groupBy("run_key")
        .agg(
            F.expr("max(wall_time) AS last_seen"),
            F.expr(f"bool_or(tag IN {tuple(TEST_TAGS.values())}) AS tested"),
        )
        .filter("NOT tested")
    )
    best_epochs = get_best_epoch_by_stage(
        build_epoch_history(points, VALIDATION_TAGS), runs
    ).select("run_key", "best_epoch")
    resume_epoch_sql = "coalesce(best_epoch + 1, 0)"
    return (
        runs.join(incomplete_runs, "run_key")
        .join(best_epochs, "run_key", "left")
        .selectExpr(
            "run_key",
            "model",
            "last_seen",
            "best_epoch AS checkpoint_epoch",
            f"{resume_epoch_sql} AS resume_epoch",
            f"params.epochs - least(params.epochs, {resume_epoch_sql}) AS epochs_left",
        )
    )


def repair_step_series(points: DataFrame) -> DataFrame:
    """Assign each step-level point its epoch and index within it, for logs whose step numbers collide.

    A ``.../train_steps`` point takes its epoch from the latest preceding ``.../train`` point of the same metric.
    """
    tags = [
        f"{metric}/train{suffix}"
        for metric in ("Loss", "Accuracy")
        for suffix in ("", "_steps")
    ]
    train_points = points.filter(F.col("tag").isin(tags))
    deduplicated = (
        train_points.groupBy("run_key", "tag", "step", "metric_value", "wall_time")
        .agg(F.expr("min(point_id) AS point_id"))
        .selectExpr(
            "*",
            "substring_index(tag, '/', 1) AS metric",
            "endswith(tag, '/train') AS opens",
        )
    )
    window_kwargs = {
        "by": ["run_key", "metric"],
        "order": ["wall_time", "point_id"],
        "ranges": build_key_partitioner(
            train_points, ["run_key", "wall_time", "point_id"]
        ),
    }
    numbered = stage(with_position(deduplicated, "place", **window_kwargs), "series")
    epoch_start_agg = ("max", "IF(opens, struct(place, step), NULL)")
    return (
        with_preceding_aggregates(
            numbered, {"opener": epoch_start_agg}, **window_kwargs
        )
        .filter("NOT opens AND opener IS NOT NULL")
        .selectExpr(
            "point_id",
            "run_key",
            "tag",
            "opener.step AS epoch",
            "int(place - opener.place - 1) AS point_no",
            "metric_value",
        )
    )
