"""Batch inference and evaluation with a stored sentiment model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.config import RunConfig
from tonemill.functions.classes import cross_entropy_loss
from tonemill.models.classifier import Classifier
from tonemill.operators.scoring import score_feed, with_sentiment
from tonemill.operators.spreading import spread
from tonemill.plans.datasets import KEY, select_text_and_label
from tonemill.sources.model_store import StoredModel
from tonemill.sources.versions import VersionedFolder

PREDICTIONS_TABLE = "predictions"


def predict_posts(feed: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Score the deduplicated feed, replace the predictions in ``output_dir`` and return them."""
    model = StoredModel(feed.sparkSession, model_path)
    scored = score_feed(feed, model.classifier()).select(
        "post_id", "post_day", "prediction", "p_positive"
    )
    version = VersionedFolder(feed.sparkSession, output_dir).save(
        {PREDICTIONS_TABLE: scored}, model=model.path
    )
    return version.read(PREDICTIONS_TABLE)


def evaluate(
    posts: DataFrame,
    classifier: Classifier,
    batch_size: int = RunConfig.eval_batch_size,
) -> DataFrame:
    """Return one row with the accuracy and mean batch loss over all labelled posts.

    Batches follow ``row_id`` order. Rows in full batches have equal weight, so only the first key of
    a final partial batch is needed. This avoids globally sorting and numbering the posts.
    """
    labelled = select_text_and_label(posts.filter("sentiment IS NOT NULL"))
    n_full_batches, remainder = divmod(labelled.count(), batch_size)
    rows_in_batch = F.lit(batch_size)
    n_batches = F.lit(n_full_batches + (remainder > 0)).cast("long")
    if remainder:
        last_batch_keys = labelled.select(KEY).orderBy(F.desc(KEY)).take(remainder)
        rows_in_batch = F.when(
            F.col(KEY) >= last_batch_keys[-1][KEY], remainder
        ).otherwise(batch_size)
    scored = with_sentiment(spread(labelled, KEY), classifier)
    return scored.withColumn("share", cross_entropy_loss() / rows_in_batch).agg(
        F.expr("count(*) AS n_examples"),
        n_batches.alias("n_batches"),
        F.expr("count_if(prediction = label) AS n_correct"),
        F.expr("try_divide(100D * count_if(prediction = label), count(*)) AS accuracy"),
        F.try_divide(F.sum("share"), n_batches).alias("loss"),
    )
