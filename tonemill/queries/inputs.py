"""Input helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.models.tokenizer import TokenIds, Tokenizer
from tonemill.operators.spreading import spread
from tonemill.sources.labeled_csv import unpack_files
from tonemill.sources.model_store import StoredModel
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table

# Special token ids and size of the vocabulary used to encode ``masked_blocks``.
BLOCK_TOKEN_IDS = TokenIds(start=0, pad=1, end=2, unknown=3, mask=8191, size=8192)


def load_stored_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    return StoredModel(spark, data_dir).tokenizer


def post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``posts``, partitioned so that tokenization uses all cores."""
    return spread(read_table(spark, data_dir, "posts"), "row_id")


def read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, partitioned so that tokenization uses all cores."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def extract_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the ``csv_files`` archive and return the output directory."""
    return unpack_files(
        read_table(spark, data_dir, "csv_files"), new_scratch_path(spark, "delivered")
    )
