"""Label-free input drift monitoring: compare the feed's token distribution with the training corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonemill.models.tokenizer import Tokenizer
from tonemill.operators.selection import deduplicate
from tonemill.operators.tokenizing import tokenize


def compute_daily_drift(
    feed: DataFrame, corpus: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Compute ``n_posts``, ``n_tokens``, ``n_unseen`` (tokens not in the corpus) and ``divergence`` per ``post_day``.

    ``divergence`` is the Jensen-Shannon divergence in bits (0 to 1), or null if either side has no tokens.
    Feed posts are deduplicated, and those without a timestamp are dropped. Each text has one start id,
    so counting it gives the post count and keeps days with only empty texts in the result.
    """
    start_id = tokenizer.ids.start
    end_id = tokenizer.ids.end

    def count_by_token(texts: DataFrame, *by: str) -> DataFrame:
        tokens = tokenize(texts, tokenizer).selectExpr(
            *by, "explode_outer(input_ids) AS token"
        )
        counts = (
            tokens.groupBy(*by, "token")
            .count()
            .selectExpr("*", f"IF(token IN ({start_id}, {end_id}), 0, count) AS n")
        )
        return counts.withColumn("total", F.sum("n").over(Window.partitionBy(*by)))

    posts = feed.filter("created_at IS NOT NULL").selectExpr(
        "post_id", "date(created_at) AS post_day", "text"
    )
    # The baseline is small enough to broadcast: like each day, it has at most one row per vocabulary token.
    baseline = F.broadcast(
        count_by_token(corpus).selectExpr("token", "n AS base_n", "total AS base_total")
    )
    frequencies = (
        count_by_token(deduplicate(posts, ["post_id"]), "post_day")
        .join(baseline, "token", "left")
        .selectExpr(
            "*",
            "try_divide(n, total) AS p",
            "coalesce(try_divide(base_n, base_total), 0) AS q",
        )
    )
    kl_terms = " + ".join(
        f"IF({prob} > 0, {prob} * log2(2 * {prob} / (p + q)), 0)" for prob in "pq"
    )
    # Tokens absent from a day contribute exactly their baseline probability, so they need no rows in the join.
    missing_mass = "try_divide(max(base_total) - sum(base_n), max(base_total))"
    divergence = f"least(greatest((sum({kl_terms}) + {missing_mass}) / 2, 0), 1)"
    return frequencies.groupBy("post_day").agg(
        F.expr(f"sum(IF(token = {start_id}, count, 0)) AS n_posts"),
        F.expr("sum(n) AS n_tokens"),
        F.expr("sum(IF(base_n IS NULL, n, 0)) AS n_unseen"),
        F.expr(
            f"IF(sum(n) > 0 AND max(base_total) > 0, {divergence}, NULL) AS divergence"
        ),
    )
