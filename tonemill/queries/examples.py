"""Queries that build training examples from text: tokenization, padding, packing and masking."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tonemill.config import MlmConfig, SentimentConfig
from tonemill.functions.tokens import attention_mask
from tonemill.models.tokenizer import Tokenizer
from tonemill.operators.masking import audit_masking, mask_blocks
from tonemill.operators.packing import lm_examples, pack
from tonemill.operators.spreading import spread
from tonemill.operators.tokenizing import count_tokens, to_fixed_length, tokenize
from tonemill.plans import datasets
from tonemill.queries.inputs import (
    BLOCK_TOKEN_IDS,
    read_document_texts,
    post_texts,
    load_stored_tokenizer,
)
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize posts with byte-level BPE, adding start and end tokens, without cleaning or truncation."""
    return (
        tokenize(post_texts(spark, data_dir), load_stored_tokenizer(spark, data_dir))
        .withColumn("attention_mask", attention_mask("input_ids"))
        .selectExpr(
            "row_id", "input_ids", "attention_mask", "size(input_ids) AS n_tokens"
        )
    )


def tokenize_lowercased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize lowercased feed posts and count their tokens with and without lowercasing."""
    cased_tokenizer = load_stored_tokenizer(spark, data_dir)
    posts = spread(
        read_table(spark, data_dir, "live_posts").select("post_id", "text").distinct(),
        "post_id",
    )
    tokenized = tokenize(posts, Tokenizer(cased_tokenizer.vocabulary, lowercase=True))
    return count_tokens(tokenized, cased_tokenizer, name="n_tokens_cased").selectExpr(
        "post_id", "input_ids", "size(input_ids) AS n_tokens", "n_tokens_cased"
    )


def pad_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each document to 256 tokens, adding an attention mask and a truncated token count."""
    tokenizer = load_stored_tokenizer(spark, data_dir)
    tokenized = tokenize(read_document_texts(spark, data_dir), tokenizer)
    fixed_length = to_fixed_length(
        tokenized, SentimentConfig.max_len, tokenizer.ids.pad
    )
    return fixed_length.select("doc_id", "input_ids", "attention_mask", "n_cut")


def _build_post_blocks(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer
) -> DataFrame:
    return pack(tokenize(post_texts(spark, data_dir), tokenizer), "row_id").select(
        "block_no", "input_ids"
    )


def pack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the tokenized corpus and split it into 128-token language model examples."""
    return lm_examples(
        _build_post_blocks(spark, data_dir, load_stored_tokenizer(spark, data_dir))
    )


def pack_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into blocks per language, using a pretrained vocabulary of 50,257 tokens.

    The vocabulary is read from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_json(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    )
    return pack(
        tokenize(read_document_texts(spark, data_dir), tokenizer), "doc_id", by=["lang"]
    ).selectExpr(
        "lang",
        "block_no",
        "input_ids",
        "sources[0] AS first_doc_id",
        "array_max(sources) AS last_doc_id",
    )


def mask_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply dynamic masking to the packed corpus, with a new mask for each of five epochs."""
    tokenizer = load_stored_tokenizer(spark, data_dir)
    epoch_blocks = _build_post_blocks(spark, data_dir, tokenizer).selectExpr(
        "block_no",
        f"explode(sequence(0, {MlmConfig.epochs - 1})) AS epoch",
        "input_ids",
    )
    return mask_blocks(epoch_blocks, ["epoch", "block_no"], tokenizer.ids)


def masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a masked dataset's selected and replaced tokens, and the positions first selected in each epoch."""
    return audit_masking(
        spread(read_table(spark, data_dir, "masked_blocks"), "block_id"),
        BLOCK_TOKEN_IDS,
    )


MASKING_COUNTS_SQL = """
WITH positions AS (
    SELECT block_id, split, epoch, generate_subscripts(labels, 1) AS pos,
           unnest(input_ids) AS shown, unnest(labels) AS label
    FROM masked_blocks
), blocks AS (
    SELECT split, epoch,
           count_if(if(label = -100, shown, label) NOT IN (0, 1, 2, 3, 8191)) AS eligible,
           count_if(label != -100) AS selected,
           count_if(label != -100 AND shown = 8191) AS masked,
           count_if(shown != 8191 AND shown = label) AS kept,
           count_if(label != -100 AND epoch = first_selected) AS fresh
    FROM (SELECT *, min(epoch) FILTER (label != -100) OVER (PARTITION BY block_id, pos) AS first_selected
          FROM positions)
    GROUP BY block_id, split, epoch
)
SELECT split, epoch, count(*) AS n_blocks, sum(eligible)::BIGINT AS n_eligible,
       sum(selected)::BIGINT AS n_selected, sum(masked)::BIGINT AS n_masked, sum(kept)::BIGINT AS n_kept,
       sum(selected - masked - kept)::BIGINT AS n_replaced, sum(fresh)::BIGINT AS n_new,
       count(*) FILTER (selected = 0) AS n_idle_blocks
FROM blocks GROUP BY split, epoch
"""


def mlm_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the MLM (stage one) dataset of split, packed, masked and batched blocks."""
    posts = read_table(spark, data_dir, "posts")
    tokenizer = load_stored_tokenizer(spark, data_dir)
    return datasets.build_mlm_dataset(
        posts, tokenizer, new_scratch_path(spark, "mlm-dataset")
    )


def classification_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the classification (stage two) dataset of split, fixed-length, batched examples."""
    posts = read_table(spark, data_dir, "posts")
    tokenizer = load_stored_tokenizer(spark, data_dir)
    return datasets.build_classification_dataset(
        posts, tokenizer, new_scratch_path(spark, "sentiment-dataset")
    )
