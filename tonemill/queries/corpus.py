"""Corpus profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.config import MlmConfig
from tonemill.operators import corpus_reports
from tonemill.operators.drift import compute_daily_drift
from tonemill.operators.splits import draw_split
from tonemill.operators.tokenizing import count_tokens
from tonemill.queries.inputs import (
    read_document_texts,
    post_texts,
    load_stored_tokenizer,
)
from tonemill.sources.tables import read_table


def _count_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_tokens(
        post_texts(spark, data_dir), load_stored_tokenizer(spark, data_dir)
    )


def block_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 128-token blocks and dropped tokens in each split of the documents."""
    split = draw_split(read_table(spark, data_dir, "documents"), "doc_id", MlmConfig())
    token_counts = count_tokens(
        read_document_texts(spark, data_dir), load_stored_tokenizer(spark, data_dir)
    )
    return corpus_reports.compute_block_yield(token_counts, split)


def max_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest text for each sentiment, in characters and in tokens."""
    return corpus_reports.find_longest_texts(
        _count_post_tokens(spark, data_dir), "row_id", ["sentiment"]
    )


def padding_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncation and padding overhead for sequence lengths from 32 to 512, compared with packing."""
    return corpus_reports.compute_padding_costs(_count_post_tokens(spark, data_dir))


def odd_text_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token usage of links, mentions, contractions and uppercase words to guide text cleaning."""
    return corpus_reports.compute_tokens_per_word(
        post_texts(spark, data_dir), load_stored_tokenizer(spark, data_dir)
    )


def approx_token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of post length per sentiment to help choose a sequence length."""
    return corpus_reports.compute_length_quantiles(
        _count_post_tokens(spark, data_dir), "sentiment"
    )


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data card statistics per class: row count and approximate distinct posts, authors and texts."""
    return corpus_reports.profile_corpus(read_table(spark, data_dir, "posts"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that make up at least 0.1% of the corpus, with their vocabulary strings."""
    counts = corpus_reports.find_frequent_tokens(
        post_texts(spark, data_dir), load_stored_tokenizer(spark, data_dir)
    )
    return (
        read_table(spark, data_dir, "bpe_vocab")
        .select("token_code", "token")
        .join(counts, "token_code")
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of the feed's token distribution from the training corpus."""
    feed = read_table(spark, data_dir, "live_posts")
    return compute_daily_drift(
        feed, post_texts(spark, data_dir), load_stored_tokenizer(spark, data_dir)
    )
