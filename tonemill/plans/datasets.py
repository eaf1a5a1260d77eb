"""Jobs that build the MLM and classification datasets from a corpus of ``row_id``, ``sentiment`` and ``text``.

Padding and attention masks can be derived from an example's length and would dominate the output
for short posts. Each dataset therefore stores its sequence length as metadata, and both are added on read.
"""

from pyspark.sql import DataFrame, SparkSession

from tonemill.config import MlmConfig, SentimentConfig
from tonemill.functions.classes import binary_label
from tonemill.models.tokenizer import Tokenizer
from tonemill.operators.batching import explode_passes, with_batch_numbers
from tonemill.operators.masking import mask_blocks
from tonemill.operators.packing import pack, pack_bytes
from tonemill.operators.ranges import build_uniform_partitioner
from tonemill.operators.splits import Split, draw_split
from tonemill.operators.spreading import has_file_per_core, spread
from tonemill.operators.tokenizing import to_fixed_length, tokenize, tokenize_to_bytes
from tonemill.sources.versions import Version, VersionedFolder

KEY = "row_id"
EXAMPLES_TABLE = "examples"
# Columns that seed each block's random mask.
MASK_KEYS = ("split", "epoch", "block_no")


def select_text_and_label(
    posts: DataFrame, text_col: str = "text", target_col: str = "sentiment"
) -> DataFrame:
    """Select the classifier's training columns: ``row_id``, ``text`` and a binary ``label``."""
    return posts.withColumn("label", binary_label(target_col)).selectExpr(
        KEY, f"{text_col} AS text", "label"
    )


def build_block_passes(
    posts: DataFrame, split: Split, tokenizer: Tokenizer, config: MlmConfig
) -> DataFrame:
    """Return one row per block and epoch, with its batch for that epoch and the ``n_blocks`` of its split.

    Blocks are packed once and exploded into epochs only after the last shuffle.
    """
    texts = split.label(spread(posts.select(KEY, "text"), KEY))
    blocks = pack(
        tokenize(texts, tokenizer),
        KEY,
        config.chunk_size,
        by=["split"],
        order=["split_order"],
        ranges=build_uniform_partitioner(posts, "split_order"),
    )
    return explode_passes(blocks, "block_no", "n_blocks", config).drop("pos")


def build_binary_block_passes(
    posts: DataFrame, split: Split, tokenizer: Tokenizer, config: MlmConfig
) -> DataFrame:
    """Return the rows of ``build_block_passes`` in training format: binary ``input_ids`` and no ``sources``."""
    texts = posts.select(KEY, "text")
    blocks = pack_bytes(
        tokenize_to_bytes(
            split.label(texts if has_file_per_core(texts) else spread(texts, KEY)),
            tokenizer,
        ),
        KEY,
        tokenizer.ids.dtype.itemsize,
        config.chunk_size,
        by=["split"],
        order=["split_order"],
        ranges=build_uniform_partitioner(posts, "split_order"),
    )
    return explode_passes(blocks, "block_no", "n_blocks", config).drop("pos")


def build_mlm_dataset(
    posts: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    config: MlmConfig = MlmConfig(),
) -> DataFrame:
    """Split, pack, mask and batch the corpus, and write the blocks partitioned by split and epoch."""
    passes = build_block_passes(
        posts, draw_split(posts, KEY, config), tokenizer, config
    )
    examples = mask_blocks(
        passes, MASK_KEYS, tokenizer.ids, config.mask_probability, config.seed
    ).selectExpr(
        "split",
        "epoch",
        "block_no",
        "batch_no",
        "sources AS row_ids",
        "input_ids",
        "labels",
    )
    return _write_dataset(
        examples, output_dir, ["split", "epoch"], config.chunk_size, tokenizer.ids.pad
    )


def build_classification_dataset(
    posts: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    config: SentimentConfig = SentimentConfig(),
) -> DataFrame:
    """Write fixed-length examples with their batch number for each pass, partitioned by split.

    The texts are shuffled once and tokenized after the shuffle.
    """
    numbered = draw_split(posts, KEY, config).number(select_text_and_label(posts))
    batched = with_batch_numbers(numbered, "split_pos", "split_size", config)
    tokenized = tokenize(batched, tokenizer, max_len=config.max_len)
    examples = tokenized.select(KEY, "split", "input_ids", "label", "batch_nos")
    return _write_dataset(
        examples, output_dir, ["split"], config.max_len, tokenizer.ids.pad
    )


def read_dataset(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest dataset version in ``output_dir``. Filters on partition columns use partition pruning."""
    return _read_padded_dataset(VersionedFolder(spark, output_dir).current())


def _write_dataset(
    examples: DataFrame, path: str, partition_by: list[str], seq_len: int, pad_id: int
) -> DataFrame:
    with VersionedFolder(examples.sparkSession, path).replace(
        length=seq_len, pad_id=pad_id
    ) as version:
        version.write(EXAMPLES_TABLE, examples, partition_by)
    return _read_padded_dataset(version)


def _read_padded_dataset(dataset: Version) -> DataFrame:
    examples = dataset.read(EXAMPLES_TABLE)
    columns = examples.columns
    columns.insert(columns.index("input_ids") + 1, "attention_mask")
    return to_fixed_length(
        examples, dataset.info["length"], dataset.info["pad_id"]
    ).selectExpr(*columns)
