"""Input tables and their declared schemas."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The size Spark reports for a table without statistics.
UNKNOWN_SIZE = (1 << 63) - 1

RUN_PARAMS = (
    "batch_size int, eval_batch_size int, epochs int, learning_rate double, "
    "optimizer_name string, chunk_size int, max_len int, dropout double, dataset string"
)

SCHEMAS = {
    "posts": (
        "row_id bigint, sentiment int, ids bigint, date_text string, flag string, "
        "user_name string, text string"
    ),
    "csv_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, file_bytes binary",
    "live_posts": (
        "post_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, "
        "user_name string, text string"
    ),
    "annotations": "annotation_id bigint, post_id bigint, sentiment int, annotated_at timestamp_ntz",
    "bpe_vocab": "token_code bigint, token string, merge_left string, merge_right string",
    "model_weights": "layer string, unit_no bigint, weights array<float>, bias float",
    "masked_blocks": (
        "block_id bigint, split string, epoch int, input_ids array<int>, "
        "attention_mask array<int>, labels array<int>"
    ),
    "runs": (
        "run_key bigint, run_id string, stage string, model string, base_model string, "
        f"started_at timestamp_ntz, params struct<{RUN_PARAMS}>"
    ),
    "metric_points": (
        "point_id bigint, run_key bigint, tag string, step bigint, metric_value double, "
        "wall_time timestamp_ntz"
    ),
    "batch_log": (
        "run_key bigint, epoch int, split string, batch_no bigint, loss double, "
        "n_correct bigint, n bigint, ts timestamp_ntz"
    ),
    "eval_logits": (
        "run_key bigint, epoch int, split string, batch_no bigint, row_id bigint, "
        "logits array<float>, label int"
    ),
    "index_payloads": "fetch_id bigint, fetched_at timestamp_ntz, payload string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, without schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` to the driver as an Arrow table. Raises ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows:,} rows, too many to hold in memory"
        )
    return table


def stored_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics without running a job. Unknown sizes are skipped."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_SIZE)
