"""Run comparison, model version history and model lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.classes import finite_sql
from tonemill.operators.learning_curves import TEST_TAGS, latest_value_sql
from tonemill.operators.ordering import with_position, with_preceding_aggregates
from tonemill.operators.ranges import build_key_partitioner
from tonemill.operators.selection import get_latest_per_key, top_per_group
from tonemill.sources.scratch import stage

POINT_ORDER = ("wall_time", "point_id")
PUBLICATION_ORDER = ("published_at", "point_id")


def _get_latest_test_metrics(
    points: DataFrame, tags: dict[str, str] = TEST_TAGS
) -> DataFrame:
    """Return each run's latest test metrics, with their log timestamps as ``<metric>_at``."""
    value_exprs = [
        F.expr(f"{latest_value_sql(tag)} AS {name}") for name, tag in tags.items()
    ]
    time_exprs = [
        F.expr(f"{latest_value_sql(tag, 'wall_time')} AS {name}_at")
        for name, tag in tags.items()
    ]
    return (
        points.filter(F.col("tag").isin(*tags.values()))
        .groupBy("run_key")
        .agg(*value_exprs, *time_exprs)
    )


def summarize_runs(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per run with its hyperparameters and test metrics."""
    return runs.join(_get_latest_test_metrics(points), "run_key", "left").select(
        "run_key", "run_id", "stage", "model", "params.*", *TEST_TAGS
    )


def score_runs(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Add each run's ``score``, its ``scored_at`` timestamp and a higher-is-better ``merit``.

    The score is the test loss for a language model and the test accuracy for a classifier.
    Non-finite scores become null.
    """
    score_sql = "IF(stage = 'mlm', test_loss, test_acc)"
    return (
        runs.join(_get_latest_test_metrics(points), "run_key", "left")
        .selectExpr(
            *runs.columns,
            f"IF({finite_sql(score_sql)}, {score_sql}, NULL) AS score",
            "IF(stage = 'mlm', test_loss_at, test_acc_at) AS scored_at",
        )
        .selectExpr("*", "IF(stage = 'mlm', -score, score) AS merit")
    )


def build_leaderboard(runs: DataFrame, points: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` runs per stage and dataset version, breaking ties by earliest start."""
    scored_runs = (
        score_runs(runs, points)
        .filter("score IS NOT NULL")
        .selectExpr("*", "params.dataset")
    )
    top_runs = top_per_group(
        scored_runs, ["stage", "dataset"], [F.desc("merit"), "started_at", "run_key"], k
    )
    return top_runs.select("run_key", "stage", "dataset", "place", "model", "score")


def compute_hyperparameter_effects(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the mean, exact median and best score per stage, optimizer, learning rate and batch size.

    The groups are skewed because most runs use the default configuration, so the median is computed
    from distributed ranks instead of collecting a group's scores in a single task.
    """
    group_keys = ["stage", "optimizer_name", "learning_rate", "batch_size"]
    score_counts = (
        score_runs(runs, points)
        .select("stage", "params.*", "score", "merit")
        .groupBy(*group_keys, "score", "merit")
        .agg(F.expr("count(*) AS runs"), F.expr("count(score) AS scored"))
    )
    ranked = with_preceding_aggregates(
        stage(score_counts, "scores"),
        {"below": ("sum", "scored")},
        by=group_keys,
        order=["score"],
        totals={"total": "below"},
    )

    def score_at_rank_sql(rank: str) -> str:
        return f"max(score) FILTER (WHERE {rank} >= below AND {rank} < below + scored)"

    return ranked.groupBy(*group_keys).agg(
        F.expr("sum(runs) AS n_runs"),
        F.expr("sum(scored) AS n_scored"),
        F.expr("try_divide(sum(score * scored), sum(scored)) AS mean_score"),
        F.expr(
            f"({score_at_rank_sql('(total - 1) DIV 2')} + {score_at_rank_sql('total DIV 2')}) / 2 AS median_score"
        ),
        F.expr("max_by(score, merit) AS best_score"),
    )


def get_promotions(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return each model's version history (SCD Type 2): the runs that beat all earlier test scores."""
    model_keys = ["stage", "model"]
    order = ["scored_at", "run_key"]
    scored_runs = score_runs(runs, points).filter("score IS NOT NULL")
    scored_runs = stage(
        scored_runs.select(*model_keys, *order, "score", "merit"), "results"
    )
    window_kwargs = {
        "by": model_keys,
        "order": order,
        "ranges": build_key_partitioner(scored_runs, model_keys + order),
    }
    with_previous_best = with_preceding_aggregates(
        scored_runs, {"record": ("max", "merit")}, **window_kwargs
    )
    promoted = with_previous_best.filter("record IS NULL OR merit > record")
    versions = stage(
        with_position(promoted, "earlier", **window_kwargs).selectExpr(
            *model_keys,
            "int(earlier + 1) AS version",
            "run_key",
            "score",
            "scored_at AS valid_from",
        ),
        "versions",
    )
    end_times = versions.selectExpr(
        *model_keys, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, [*model_keys, "version"], "left")


def get_publications(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per publication. A language-model run is published each time it logs a test loss."""
    return (
        points.filter(f"tag = '{TEST_TAGS['test_loss']}'")
        .join(runs.filter("stage = 'mlm'").select("run_key", "model"), "run_key")
        .selectExpr(
            "model",
            "run_key",
            "wall_time AS published_at",
            "metric_value AS test_loss",
            "point_id",
        )
    )


def get_latest_publications(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return the latest publication for each model name, regardless of its loss."""
    test_losses = points.filter(f"tag = '{TEST_TAGS['test_loss']}'")
    latest_per_run = get_publications(
        runs, get_latest_per_key(test_losses, ["run_key"], POINT_ORDER)
    )
    return get_latest_per_key(latest_per_run, ["model"], PUBLICATION_ORDER)


def resolve_lineage(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Match each sentiment run to its base model's latest publication as of the run's start time.

    This as-of join unions publication and start events into one timeline per model name and
    forward-fills the latest publication, which avoids a many-to-many join between runs.
    """
    publish_events = get_publications(runs, points).selectExpr(
        "model AS base_model",
        "published_at AS moment",
        "false AS is_start",
        "point_id AS event_id",
        "struct(published_at, point_id, run_key, test_loss) AS publication",
    )
    start_events = runs.filter("stage = 'clf'").selectExpr(
        "base_model", "started_at", "true", "run_key", "NULL"
    )
    timeline = with_preceding_aggregates(
        stage(publish_events.union(start_events), "timeline"),
        {"base": ("max", "publication")},
        by=["base_model"],
        order=["moment", "is_start", "event_id"],
    )
    lineage = timeline.filter("is_start").selectExpr(
        "event_id AS run_key",
        "base_model",
        "base.run_key AS base_run_key",
        "base.published_at",
        "base.test_loss AS base_test_loss",
    )
    accuracies = _get_latest_test_metrics(points, {"test_acc": TEST_TAGS["test_acc"]})
    return lineage.join(accuracies.select("run_key", "test_acc"), "run_key", "left")
