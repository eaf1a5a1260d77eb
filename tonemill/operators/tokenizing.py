"""Tokenization of text columns. Only the text column is sent to Python workers, in Arrow batches."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tonemill.functions.tokens import attention_mask, pad_ids, truncate_ids
from tonemill.models.arrays import pack_lists
from tonemill.models.tokenizer import Tokenizer
from tonemill.session import share


def tokenize(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    max_len: int | None = None,
) -> DataFrame:
    """Add ``input_ids``, including the start and end tokens. Null text is treated as empty."""
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode_to_ids(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts, max_len)

    return df.withColumn("input_ids", encode_to_ids(text_col))


def tokenize_to_bytes(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the same ``input_ids`` as ``tokenize``, packed as binary using the vocabulary's ``dtype``."""
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    @F.arrow_udf(BinaryType())
    def encode_to_bytes(texts: pa.Array) -> pa.Array:
        return pack_lists(
            broadcast_tokenizer.value.encode(texts), broadcast_tokenizer.value.ids.dtype
        )

    return df.withColumn("input_ids", encode_to_bytes("text"))


def count_tokens(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", name: str = "n_tokens"
) -> DataFrame:
    """Add the length of each text's ``input_ids`` without returning the ids to the JVM."""
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    @F.arrow_udf(IntegerType())
    def compute_token_counts(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts).value_lengths()

    return df.withColumn(name, compute_token_counts(text_col))


def to_fixed_length(tokenized: DataFrame, max_len: int, pad_id: int) -> DataFrame:
    """Truncate or pad ``input_ids`` to ``max_len``; add ``attention_mask`` and ``n_cut`` (tokens truncated)."""
    truncation_cols = {
        "input_ids": truncate_ids("input_ids", max_len),
        "n_cut": F.expr(f"greatest(size(input_ids) - {max_len}, 0)"),
    }
    padding_cols = {
        "input_ids": pad_ids("input_ids", max_len, pad_id),
        "attention_mask": attention_mask("input_ids", max_len),
    }
    return tokenized.withColumns(truncation_cols).withColumns(padding_cols)
