"""Labels, predictions and losses for binary classification.

Predictions, probabilities and losses depend only on the difference between the two logits, so they
are computed from that ``margin``. This also avoids overflow for arbitrarily large logits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEUTRAL_SENTIMENT = 2


def binary_label(
    sentiment_col: str = "sentiment", threshold: int = NEUTRAL_SENTIMENT
) -> Column:
    """Return 1 if the sentiment is strictly above the threshold, otherwise 0. Nulls are preserved."""
    return F.expr(f"int({sentiment_col} > {threshold})")


def finite_sql(value_expr: str) -> str:
    """Return a SQL predicate that checks for a finite value. Spark orders NaN above infinity."""
    return f"abs({value_expr}) < double('inf')"


def logit_margin(logits_col: str = "logits") -> Column:
    """Return the second logit minus the first, or null unless there are exactly two finite logits."""
    margin_expr = f"double(get({logits_col}, 1)) - double(get({logits_col}, 0))"
    return F.expr(
        f"IF(size({logits_col}) = 2 AND {finite_sql(margin_expr)}, {margin_expr}, NULL)"
    )


def predicted_class(margin_col: str = "margin") -> Column:
    """Return the class with the larger logit, or 0 on a tie."""
    return F.expr(f"int({margin_col} > 0)")


def positive_probability(margin_col: str = "margin") -> Column:
    """Return the softmax probability of class 1."""
    return F.expr(f"1 / (1 + exp(-{margin_col}))")


def cross_entropy_loss(margin_col: str = "margin", label_col: str = "label") -> Column:
    """Return the negative log-likelihood of the true class in nats, or null unless the label is 0 or 1."""
    error_margin = (
        f"CASE {label_col} WHEN 0 THEN {margin_col} WHEN 1 THEN -{margin_col} END"
    )
    return F.expr(f"greatest({error_margin}, 0) + log1p(exp(-abs({error_margin})))")
