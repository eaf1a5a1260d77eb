"""Compare post sentiment with the daily market sentiment index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.classes import binary_label
from tonemill.functions.dates import parse_post_date


def join_daily_index(scored_posts: DataFrame, market_index: DataFrame) -> DataFrame:
    """Full outer join daily sentiment counts with the index. Missing values are not forward-filled."""
    daily_counts = scored_posts.groupBy(F.expr("post_day AS calendar_day")).agg(
        F.expr("count(*) AS posts"), F.expr("sum(prediction) AS positive")
    )
    market_index = market_index.withColumnRenamed("index_day", "calendar_day")
    return daily_counts.join(market_index, "calendar_day", "full").selectExpr(
        "calendar_day",
        "coalesce(posts, 0) AS n_posts",
        "coalesce(positive, 0) AS n_positive",
        "positive / posts AS positive_share",
        "index_value",
        "classification",
    )


def compute_lagged_correlation(
    posts: DataFrame, market_index: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Correlate the daily share of positive labels with the index value ``lag_days`` later.

    A positive lag measures whether sentiment leads the index. The correlation is null if either
    series is constant or there are fewer than two matching days.
    """
    daily_shares = (
        posts.filter("sentiment IS NOT NULL")
        .groupBy(parse_post_date("date_text").alias("day"))
        .agg(F.avg(binary_label()).alias("share"))
    )
    correlation_sql = """IF(min(share) < max(share) AND min(index_value) < max(index_value),
        covar_pop(share, index_value) / (stddev_pop(share) * stddev_pop(index_value)), NULL)"""
    lagged_pairs = (
        market_index.selectExpr(
            "*", f"explode(sequence({-max_lag}, {max_lag})) AS lag_days"
        )
        .selectExpr("lag_days", "index_value", "date_sub(index_day, lag_days) AS day")
        .join(daily_shares, "day")
        .select("lag_days", "share", "index_value")
    )
    all_lags = posts.sparkSession.range(-max_lag, max_lag + 1, 1, 1)
    return (
        lagged_pairs.union(all_lags.selectExpr("int(id)", "NULL", "NULL"))
        .groupBy("lag_days")
        .agg(
            F.expr("count(share) AS n_days"),
            F.expr(f"{correlation_sql} AS correlation"),
        )
    )
