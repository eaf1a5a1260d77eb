"""Queries for saving, loading and running inference with the sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.models.head import extract_head
from tonemill.operators.scoring import with_features, with_logits
from tonemill.plans import inference
from tonemill.queries.inputs import post_texts
from tonemill.sources.model_store import (
    VOCABULARY,
    WEIGHTS,
    ModelContents,
    ModelStore,
    StoredModel,
)
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table


def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model as a run checkpoint, reload it by name, and join its weights to the vocabulary."""
    root = new_scratch_path(spark, "models")
    model_name = "sentiment"
    run_id = "pretrained"
    tables = {name: read_table(spark, data_dir, name) for name in (WEIGHTS, VOCABULARY)}
    ModelStore(spark, root).run(model_name, run_id).save_best(
        ModelContents(tables, {}), epoch=0, val_loss=None
    )

    loaded_model = ModelStore(spark, root).run(model_name, run_id).best_model()
    return (
        loaded_model.table(WEIGHTS)
        .join(
            loaded_model.table(VOCABULARY),
            F.expr("layer = 'embedding' AND unit_no = token_code"),
            "left",
        )
        .drop("token_code")
    )


WEIGHTS_WITH_TOKENS_SQL = """
SELECT layer, unit_no, weights, bias, token, merge_left, merge_right
FROM model_weights LEFT JOIN bpe_vocab ON if(layer = 'embedding', unit_no, NULL) = token_code
"""


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each post using the stored encoder's hidden state at the start token."""
    encoder = StoredModel(spark, data_dir).text_encoder()
    return with_features(post_texts(spark, data_dir), encoder).select(
        "row_id", "features"
    )


def classifier_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored classifier head's two logits per precomputed embedding, or null if it is invalid."""
    head = extract_head(StoredModel(spark, data_dir).weights)
    scored = with_logits(read_table(spark, data_dir, "embeddings"), head, "embedding")
    return scored.selectExpr("vec_id", "logits[0] AS logit_0", "logits[1] AS logit_1")


HEAD_LOGITS_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64
), hidden AS (
    SELECT vec_id, list(greatest(0, list_dot_product(weights::DOUBLE[], x) + bias) ORDER BY unit_no) AS h
    FROM usable JOIN model_weights ON layer = 'pre_classifier' GROUP BY vec_id
), outputs AS (
    SELECT vec_id, list(list_dot_product(weights::DOUBLE[], h) + bias ORDER BY unit_no) AS z
    FROM hidden JOIN model_weights ON layer = 'classifier' GROUP BY vec_id
)
SELECT vec_id, z[1] AS logit_0, z[2] AS logit_1 FROM embeddings LEFT JOIN outputs USING (vec_id)
"""


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's accuracy and loss on the full labelled corpus."""
    return inference.evaluate(
        read_table(spark, data_dir, "posts"), StoredModel(spark, data_dir).classifier()
    )


def batch_sentiment_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct feed post with the stored model and write the predictions."""
    feed = read_table(spark, data_dir, "live_posts")
    return inference.predict_posts(
        feed, data_dir, new_scratch_path(spark, "predictions")
    )
