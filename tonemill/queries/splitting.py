"""Queries for labelling, splitting, shuffling and batching the corpus."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.config import MlmConfig, RunConfig, SentimentConfig
from tonemill.operators import batching, corpus_reports
from tonemill.operators.splits import draw_split, hold_out
from tonemill.plans.datasets import KEY, select_text_and_label
from tonemill.sources.tables import read_table


def _read_post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts").select(KEY)


def select_text_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text and binary label: 1 if sentiment is above 2, otherwise 0."""
    return select_text_and_label(read_table(spark, data_dir, "posts"))


TEXT_AND_LABEL_SQL = "SELECT row_id, text, (sentiment > 2)::INT AS label FROM posts"


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of the posts. The split has an exact size and is reproducible."""
    return hold_out(_read_post_keys(spark, data_dir), KEY)


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a split (train, val or test) and a shuffled position within that split."""
    keys = _read_post_keys(spark, data_dir)
    return draw_split(keys, KEY, MlmConfig()).number(keys).drop("split_size")


def epoch_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle the full corpus for each of five epochs and return each post's position."""
    return batching.shuffle_epochs(_read_post_keys(spark, data_dir), KEY)


def make_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into batches of 32 in file order and return each post's batch number and slot."""
    return batching.assign_batches(
        _read_post_keys(spark, data_dir), [KEY], RunConfig.batch_size
    )


POST_BATCHES_SQL = """
SELECT row_id, p // 32 AS batch_no, (p % 32)::INT AS slot,
       (count(*) OVER (PARTITION BY p // 32))::INT AS batch_rows
FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS p FROM posts)
"""


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate the masked blocks of each split and epoch into batch matrices for training."""
    group_cols = ["split", "epoch"]
    size = batching.batch_size_sql(MlmConfig())
    batched = batching.assign_batches(
        read_table(spark, data_dir, "masked_blocks"), ["block_id"], size, group_cols
    )
    collate_cols = {"block_ids": "block_id"} | {
        name: name for name in ("input_ids", "attention_mask", "labels")
    }
    return batching.collate(batched, collate_cols, group_cols)


COLLATED_BATCHES_SQL = """
SELECT split, epoch, batch_no, list(block_id ORDER BY block_id) AS block_ids,
       list(input_ids ORDER BY block_id) AS input_ids,
       list(attention_mask ORDER BY block_id) AS attention_mask, list(labels ORDER BY block_id) AS labels
FROM (SELECT *, (row_number() OVER (PARTITION BY split, epoch ORDER BY block_id) - 1)
                // if(split = 'train', 32, 16) AS batch_no
      FROM masked_blocks)
GROUP BY split, epoch, batch_no
"""


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the example count, batch count and class balance of each classifier split."""
    posts = read_table(spark, data_dir, "posts")
    config = SentimentConfig()
    return corpus_reports.summarize_splits(
        posts, draw_split(posts, KEY, config), config
    )


def stage_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage by counting the classifier's held-out posts in the MLM training split."""
    keys = _read_post_keys(spark, data_dir)
    mlm_split = draw_split(keys, KEY, MlmConfig())
    clf_split = draw_split(keys, KEY, SentimentConfig())
    return corpus_reports.count_split_overlap(keys, mlm_split, clf_split)
