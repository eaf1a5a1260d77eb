"""Test that a training run's shared storage usage scales with text size rather than feature vector size."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_rows, rows, collect_tuples
from tonemill.config import HeadConfig, MlmConfig
from tonemill.models.arrays import pack_lists, unpack_lists
from tonemill.operators.splits import draw_split
from tonemill.plans.datasets import build_binary_block_passes, build_block_passes
from tonemill.session import FIXED_PLAN_SETTINGS, changed_settings
from tonemill.sources.model_store import ModelStore
from tonemill.sources.scratch import new_scratch_path

N_EXAMPLES = 2000
# Smaller than one copy of the lowest-dimensional vectors used here (64 values of 4 bytes each).
MAX_BYTES = 200 * N_EXAMPLES
CONFIG = HeadConfig(epochs=1)


@pytest.fixture(scope="module")
def posts(spark):
    """Return synthetic posts, each with a unique text."""
    text_expr = "concat('day ', id, IF(id % 2 = 0, ' is bad', ' is good'))"
    return spark.range(0, N_EXAMPLES, 1, 2).selectExpr(
        "id AS row_id", "int(id % 2 * 4) AS sentiment", f"{text_expr} AS text"
    )


@pytest.fixture
def run(spark, tmp_path):
    return ModelStore(spark, tmp_path).run("tone")


@pytest.fixture
def scratch(spark):
    """Return a function that reports the size in bytes of each intermediate table written during the test."""
    root = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_dirs = set(root.iterdir())
    return lambda: {
        table_dir.name: sum(
            file.stat().st_size for file in table_dir.rglob("*.parquet")
        )
        for table_dir in set(root.iterdir()) - existing_dirs
    }


@pytest.mark.parametrize("top", [255, 65535, 65536])
def test_packed_lists_round_trip_after_slicing(top):
    lists = pa.array([[1], [0, top, 2], [], [top], [3]], pa.list_(pa.int32()))
    dtype = np.min_scalar_type(top)
    packed = pack_lists(lists[1:], dtype)
    assert unpack_lists(packed, dtype) == lists[1:]
    assert (
        unpack_lists(packed.cast(pa.large_binary())[1:3], dtype)
        == unpack_lists(packed[1:3], dtype)
        == lists[2:4]
    )


@pytest.mark.parametrize("chunk_size", [3, 128])
def test_binary_blocks_match_dataset_token_ids(posts, tokenizer, chunk_size):
    config = MlmConfig(epochs=1, chunk_size=chunk_size)
    split = draw_split(posts, "row_id", config)
    columns = ["split", "block_no", "n_blocks", "batch_no", "input_ids"]
    binary_rows = collect_tuples(
        build_binary_block_passes(posts, split, tokenizer, config).select(columns)
    )
    expected = [
        (*keys, np.frombuffer(ids, tokenizer.ids.dtype).tolist())
        for *keys, ids in binary_rows
    ]
    assert {len(block[-1]) for block in expected} == {chunk_size}
    assert_rows(
        build_block_passes(posts, split, tokenizer, config).select(columns), expected
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written to Parquet during the test, using static query plans."""

    def record_write(writer, *args, original_write=DataFrameWriter.parquet, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    written_dfs = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with changed_settings(spark, FIXED_PLAN_SETTINGS):
        yield written_dfs
