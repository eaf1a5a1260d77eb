"""Streaming jobs, each backfilled from historical data until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.queries.batch_log import VALID_BATCHES_SQL
from tonemill.queries.inputs import extract_csv_files, load_stored_tokenizer
from tonemill.queries.learning_curves import CHECKPOINTS_SQL
from tonemill.sources.model_store import StoredModel
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table
from tonemill.streaming import feed, runs
from tonemill.streaming.arrivals import BACKFILL_LOADS, arriving_files, backfill
from tonemill.streaming.ingest import ingest_arriving_files
from tonemill.streaming.jobs import StreamConfig


def _create_backfill_config(
    spark: SparkSession, label: str
) -> tuple[str, StreamConfig]:
    """Return a backfill's output path and config. State is temporary, so it is sized for the current cluster."""
    partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return new_scratch_path(spark, label), StreamConfig(
        state_partitions=int(partitions)
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each input file exactly once into a table of tokenized examples."""
    files_per_batch = -(
        -read_table(spark, data_dir, "csv_files").count() // BACKFILL_LOADS
    )
    files = arriving_files(spark, extract_csv_files(spark, data_dir), files_per_batch)
    tokenizer = load_stored_tokenizer(spark, data_dir)
    examples = ingest_arriving_files(
        files, tokenizer, *_create_backfill_config(spark, "ingest")
    ).result()
    return examples.select("file_id", "ids", "label", "input_ids")


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed stream and write each post's prediction exactly once."""
    posts = backfill(spark, data_dir, "live_posts")
    classifier = StoredModel(spark, data_dir).classifier()
    return feed.store_predictions(
        posts, classifier, *_create_backfill_config(spark, "scoring")
    ).result()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's predicted sentiment by hour, updating results for late-arriving posts."""
    posts = backfill(spark, data_dir, "live_posts")
    classifier = StoredModel(spark, data_dir).classifier()
    return feed.track_hourly_sentiment(
        posts, classifier, *_create_backfill_config(spark, "hourly")
    ).result()


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the deployed model's daily accuracy against delayed human annotations."""
    posts = backfill(spark, data_dir, "live_posts")
    annotations = backfill(spark, data_dir, "annotations")
    classifier = StoredModel(spark, data_dir).classifier()
    return feed.monitor_accuracy(
        posts, annotations, classifier, *_create_backfill_config(spark, "monitor")
    ).result()


def stream_training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's current epoch and batch, with its running loss and accuracy."""
    batch_log = backfill(spark, data_dir, "batch_log")
    return runs.track_progress(
        batch_log, *_create_backfill_config(spark, "progress")
    ).result()


TRAINING_PROGRESS_SQL = f"""
SELECT run_key, epoch, count(*) AS n_batches, max(batch_no) AS last_batch_no, max(ts) AS last_ts,
       sum(loss) / count(*) AS running_loss,
       100 * sum(n_correct) / sum(n) FILTER (n_correct IS NOT NULL) AS running_accuracy
FROM {VALID_BATCHES_SQL} WHERE split = 'train' GROUP BY run_key, epoch
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_key)
"""


def stream_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's best epoch, accounting for epochs that a resumed run logs again."""
    points = backfill(spark, data_dir, "metric_points")
    known_runs = read_table(spark, data_dir, "runs")
    return runs.track_best_checkpoints(
        points, known_runs, *_create_backfill_config(spark, "best")
    ).result()


BEST_CHECKPOINTS_SQL = f"""
SELECT run_key, stage, epoch AS best_epoch, metric_value FROM ({CHECKPOINTS_SQL}) WHERE is_final
"""
