"""Retraining of a deployed model on human-annotated feed posts, with promotion only if test accuracy improves."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.config import RetrainingConfig
from tonemill.functions.classes import binary_label
from tonemill.operators.scoring import with_sentiment
from tonemill.operators.selection import get_latest_per_key, deduplicate
from tonemill.plans.datasets import KEY
from tonemill.plans.inference import predict_posts
from tonemill.plans.sentiment import HeadTraining
from tonemill.plans.training import NoBestEpochError
from tonemill.sources.model_store import (
    VOCABULARY,
    WEIGHTS,
    ModelContents,
    ModelStore,
    Run,
    StoredModel,
)
from tonemill.sources.scratch import stage
from tonemill.sources.versions import VersionedFolder

DECISION_TABLE = "decision"
DECISION_SCHEMA = pa.schema(
    {
        "n_test": pa.int64(),
        "old_accuracy": pa.float64(),
        "new_accuracy": pa.float64(),
        "promoted": pa.bool_(),
    }
)


def retrain(
    feed: DataFrame,
    annotations: DataFrame,
    deployed_model_path: str,
    output_dir: str,
    model_name: str,
    config: RetrainingConfig = RetrainingConfig(),
    run_id: str | None = None,
) -> DataFrame:
    """Fine-tune the deployed head, promote it if test accuracy strictly improves, and rescore the feed.

    A post's ``label`` comes from its latest annotation with a non-null sentiment. Training uses a
    separate run (see ``get_candidate_run``), and a promoted candidate is published as ``model_name``.
    The resulting serving model's predictions are written to ``predictions`` under ``output_dir``.

    Returns each distinct post with its ``split`` and ``label`` (null if unlabelled), both models'
    probabilities, whether the candidate was ``promoted``, and the stored ``prediction``. If there are
    too few labels to train on, ``p_new`` is null and nothing is promoted.
    """
    store = ModelStore(feed.sparkSession, output_dir)
    run = get_candidate_run(store, model_name, run_id)
    run_start = run.start.latest()
    deployed = StoredModel(
        store.spark,
        deployed_model_path,
        run_start and run_start.info.get("base_version"),
    )

    labels = annotations.filter("sentiment IS NOT NULL").select(
        "post_id", "sentiment", "annotated_at", "annotation_id"
    )
    latest_labels = get_latest_per_key(
        labels, ["post_id"], ["annotated_at", "annotation_id"]
    )
    posts = deduplicate(feed.select("post_id", "text"), ["post_id"]).join(
        latest_labels, "post_id", "left"
    )
    posts = stage(
        posts.selectExpr(f"post_id AS {KEY}", "text", "sentiment"), "judged-posts"
    )

    training = HeadTraining(
        posts.filter("sentiment IS NOT NULL"),
        deployed,
        config,
        deployed.classifier().head,
    )
    models = {"p_old": deployed, "p_new": _train_candidate(training, run)}
    split = F.when(F.col("sentiment").isNotNull(), training.split.name)
    scored = posts.withColumns({"split": split, "label": binary_label()})
    for probability_col, model in models.items():
        scored = _with_probability(scored, model, probability_col)

    if promoted := _decide_promotion(scored.filter("split = 'test'"), run):
        result = run.result.current()
        tables = {name: result.link(name) for name in (WEIGHTS, VOCABULARY)}
        store.publish(
            model_name, ModelContents(tables, result.info | {"model": model_name})
        )
    serving_path = store.published_path(model_name) if promoted else deployed.path
    predictions = predict_posts(feed, serving_path, f"{output_dir}/predictions")
    comparison = scored.selectExpr(
        f"{KEY} AS post_id", "split", "label", *models, f"{promoted} AS promoted"
    )
    return comparison.join(predictions.select("post_id", "prediction"), "post_id")


def get_candidate_run(
    store: ModelStore, model_name: str, run_id: str | None = None
) -> Run:
    """Return the retraining run. It uses a separate model name so that finishing it does not deploy the model."""
    return store.run(f"{model_name}-candidate", run_id)


def read_decision(run: Run) -> DataFrame:
    """Read the one-row promotion decision: test set size, both models' accuracy in percent, and the outcome."""
    return (
        VersionedFolder(run.spark, f"{run.path}/{DECISION_TABLE}")
        .current()
        .read(DECISION_TABLE)
    )


def _train_candidate(training: HeadTraining, run: Run) -> StoredModel | None:
    if not training.split.sizes["train"]:
        return None
    try:
        training.train(run)
    except NoBestEpochError:
        return None
    return run.final_model()


def _with_probability(
    posts: DataFrame, model: StoredModel | None, probability_col: str
) -> DataFrame:
    if model is None:
        return posts.withColumn(probability_col, F.lit(None).cast("double"))
    return with_sentiment(posts, model.classifier()).withColumnRenamed(
        "p_positive", probability_col
    )


def _decide_promotion(test_df: DataFrame, run: Run) -> bool:
    correct_count_exprs = (
        f"sum(int(int({name} > 0.5) = label))" for name in ("p_old", "p_new")
    )
    n_test, old_correct, new_correct = test_df.selectExpr(
        "count(*)", *correct_count_exprs
    ).first()
    accs = [
        None if count is None else 100 * count / n_test
        for count in (old_correct, new_correct)
    ]
    decision = dict(
        zip(
            DECISION_SCHEMA.names,
            (n_test, *accs, new_correct is not None and new_correct > old_correct),
        )
    )
    decision_table = pa.Table.from_pylist([decision], DECISION_SCHEMA)
    VersionedFolder(run.spark, f"{run.path}/{DECISION_TABLE}").save(
        {DECISION_TABLE: decision_table}
    )
    return decision["promoted"]
