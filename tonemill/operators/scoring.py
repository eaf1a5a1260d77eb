"""Model inference on DataFrames. The model is broadcast, so scoring requires no shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DoubleType

from tonemill.functions.classes import positive_probability, predicted_class
from tonemill.models.arrays import to_lists, to_matrix
from tonemill.models.classifier import Classifier, TextEncoder
from tonemill.models.head import compute_head_logits, get_input_width
from tonemill.models.weights import Weights
from tonemill.operators.selection import deduplicate
from tonemill.session import share


def with_features(
    df: DataFrame, text_encoder: TextEncoder, text_col: str = "text"
) -> DataFrame:
    """Add a ``features`` column with each text's embedding. Null text is treated as empty."""
    broadcast_encoder = share(df.sparkSession, text_encoder)

    @F.arrow_udf(
        ArrayType(from_arrow_type(pa.from_numpy_dtype(text_encoder.encoder.dtype)))
    )
    def embed_texts(texts: pa.Array) -> pa.Array:
        return to_lists(broadcast_encoder.value.vectors(texts))

    return df.withColumn("features", embed_texts(text_col))


def with_logits(
    df: DataFrame, head: Weights, features_col: str = "features"
) -> DataFrame:
    """Add the head's two ``logits``, or null if the feature vector is null, the wrong length or non-finite."""
    broadcast_head = share(df.sparkSession, head)
    width = get_input_width(head)

    @F.arrow_udf(ArrayType(DoubleType()))
    def compute_logits(vectors: pa.Array) -> pa.Array:
        if not pa.types.is_list(vectors.type):
            return to_lists(
                compute_head_logits(broadcast_head.value, to_matrix(vectors, width))
            )
        is_valid = vectors.value_lengths().fill_null(0).to_numpy() == width
        matrix = to_matrix(vectors.filter(is_valid), width)
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid[is_valid] = is_finite
        logits = to_lists(compute_head_logits(broadcast_head.value, matrix[is_finite]))
        return logits.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return df.withColumn("logits", compute_logits(features_col))


def with_sentiment(
    df: DataFrame, classifier: Classifier, text_col: str = "text"
) -> DataFrame:
    """Add the logit ``margin``, ``prediction`` and ``p_positive`` columns for each text.

    The tokenizer, encoder and head run in a single UDF, so only one value per text is returned to the JVM.
    """
    broadcast_model = share(df.sparkSession, classifier)

    @F.arrow_udf(DoubleType())
    def compute_margin(texts: pa.Array) -> pa.Array:
        logits = compute_head_logits(
            broadcast_model.value.head,
            broadcast_model.value.text_encoder.vectors(texts),
        )
        return pa.array(logits[:, 1] - logits[:, 0])

    return df.withColumn("margin", compute_margin(text_col)).withColumns(
        {"prediction": predicted_class(), "p_positive": positive_probability()}
    )


def score_feed(feed: DataFrame, classifier: Classifier) -> DataFrame:
    """Deduplicate and score the posts in ``feed``, which may be a streaming DataFrame."""
    posts = deduplicate(feed.select("post_id", "created_at", "text"), ["post_id"])
    return with_sentiment(posts, classifier).selectExpr(
        "post_id",
        "created_at",
        "date(created_at) AS post_day",
        "prediction",
        "p_positive",
    )
