"""Streaming jobs that score the post feed and monitor model accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.functions.classes import binary_label
from tonemill.models.classifier import Classifier
from tonemill.operators.scoring import score_feed, with_sentiment
from tonemill.sources.stored_tables import KeyedTable, PartitionedTable
from tonemill.streaming.jobs import StreamConfig, StreamJob, start_update_query, start


def store_predictions(
    feed_df: DataFrame,
    classifier: Classifier,
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamJob:
    """Append one prediction per post. Spark's file sink commits each micro-batch exactly once."""
    spark = feed_df.sparkSession
    path = f"{output_dir}/predictions"
    scored_df = score_feed(feed_df, classifier).drop("post_day")
    query = start(
        spark,
        scored_df.writeStream.format("parquet").option("path", path),
        output_dir,
        config,
    )
    return StreamJob(query, lambda: spark.read.schema(scored_df.schema).parquet(path))


def track_hourly_sentiment(
    feed_df: DataFrame,
    classifier: Classifier,
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamJob:
    """Maintain hourly aggregates of predicted sentiment. Late posts update their event-time window."""
    hourly_df = (
        score_feed(feed_df.filter("created_at IS NOT NULL"), classifier)
        .groupBy(F.window("created_at", "1 hour"))
        .agg(
            F.expr("count(*) AS n_posts"),
            F.expr("sum(prediction) AS n_positive"),
            F.expr("avg(p_positive) AS mean_p_positive"),
        )
        .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
    )
    hourly_table = KeyedTable(
        feed_df.sparkSession, f"{output_dir}/hours", ["hour_start"]
    )
    return StreamJob(
        start_update_query(hourly_df, hourly_table.upsert, output_dir, config),
        hourly_table.read,
    )


def monitor_accuracy(
    feed_df: DataFrame,
    annotations_df: DataFrame,
    classifier: Classifier,
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamJob:
    """Track daily accuracy against the latest human label for each post.

    Posts and labels are unioned and aggregated by post ID, so either can arrive first, and duplicates and
    additional labels do not grow the state. Each micro-batch reads and rewrites only the affected days.
    """
    predictions_df = with_sentiment(
        feed_df.filter("created_at IS NOT NULL"), classifier
    )
    labels_df = annotations_df.filter("sentiment IS NOT NULL").withColumn(
        "verdict", binary_label()
    )
    matched_df = (
        predictions_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(
            F.expr("max(date(created_at)) AS post_day"),
            F.expr("max(prediction) AS prediction"),
            F.expr("max_by(verdict, struct(annotated_at, annotation_id)) AS verdict"),
        )
    )
    posts_table = PartitionedTable(
        feed_df.sparkSession, f"{output_dir}/posts", ["post_day", "post_id"]
    )
    daily_table = KeyedTable(feed_df.sparkSession, f"{output_dir}/days", ["post_day"])

    def upsert_batch(updates_df: DataFrame) -> None:
        daily_table.upsert(
            posts_table.upsert(updates_df.filter("post_day IS NOT NULL"))
            .groupBy("post_day")
            .agg(
                F.expr("count(*) AS n_posts"),
                F.expr("count(verdict) AS n_judged"),
                F.expr("count_if(prediction = verdict) AS n_correct"),
            )
            .selectExpr("*", "try_divide(100D * n_correct, n_judged) AS accuracy")
        )

    return StreamJob(
        start_update_query(matched_df, upsert_batch, output_dir, config),
        daily_table.read,
    )
