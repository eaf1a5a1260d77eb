"""Test that compaction rewrites a growing table's recent loads and skips the older, larger (settled) ones."""

import math
import random

import pyarrow as pa
import pytest

from tests.helpers import assert_rows
from tonemill.sources import stored_tables
from tonemill.sources.stored_tables import (
    MAX_OPEN_LOADS,
    SMALL_LOAD_BYTES,
    GroupTable,
    KeyedTable,
    PartitionedTable,
    count_settled_loads,
)

N_LOADS = 10_000
LOAD_SIZES = {
    "equal": lambda load_no: 10,
    "growing": lambda load_no: 2 + load_no,
    "shrinking": lambda load_no: 2 + N_LOADS - load_no,
    "skewed": lambda load_no: int(2 * random.Random(load_no).paretovariate(1)),
}
CHANGES_SCHEMA = pa.schema({"key": pa.int64(), "rank": pa.int64(), "value": pa.int64()})


@pytest.fixture
def early_folds(monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_OPEN_LOADS", 3)
    monkeypatch.setattr(stored_tables, "SMALL_LOAD_BYTES", 0)


def make_changes_table(*rows):
    return pa.Table.from_pylist(
        [dict(zip(CHANGES_SCHEMA.names, row)) for row in rows], CHANGES_SCHEMA
    )


def test_load_is_settled_while_larger_than_all_later_loads_combined():
    cases = {
        (): 0,
        (2,): 1,
        (1,): 0,
        (9, 4, 2, 1): 3,
        (8, 4, 2, 2): 0,
        (20, 3, 2, 2): 1,
        (2, 100): 0,
    }
    assert {
        sizes: count_settled_loads([size * SMALL_LOAD_BYTES for size in sizes])
        for sizes in cases
    } == cases


@pytest.mark.parametrize("kind", LOAD_SIZES)
def test_read_and_write_amplification_grow_logarithmically(kind):
    sizes, rewritten_bytes = [], 0
    for load_no in range(N_LOADS):
        sizes.append(LOAD_SIZES[kind](load_no) * SMALL_LOAD_BYTES)
        if len(sizes) - (n_settled := count_settled_loads(sizes)) >= MAX_OPEN_LOADS:
            sizes[n_settled:] = [sum(sizes[n_settled:])]
            rewritten_bytes += sizes[-1]
        assert len(sizes) <= MAX_OPEN_LOADS + math.log2(sum(sizes) / SMALL_LOAD_BYTES)
    assert rewritten_bytes <= sum(sizes) * math.log2(N_LOADS)


def test_compaction_preserves_tombstones_for_keys_in_settled_loads(
    spark, tmp_path, early_folds
):
    table = KeyedTable(spark, tmp_path, ["key"], keep="value IS NOT NULL")
    table.upsert(make_changes_table(*((key, 0, key) for key in range(5000))))
    for load_no in range(7):
        table.upsert(make_changes_table((load_no, 0, None), (100, 0, -load_no)))
    loads = table.versions.current().info["loads"]
    assert loads[0] == 1 and len(loads) <= 4
    assert_rows(
        table.read(), [(key, 0, -6 if key == 100 else key) for key in range(7, 5000)]
    )


def test_late_row_does_not_override_higher_ranked_tombstone(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], ["rank"], keep="value IS NOT NULL")
    for load_no in range(MAX_OPEN_LOADS):
        table.upsert(make_changes_table((1, 5, None), (2, 0, load_no)))
    assert len(table.versions.current().info["loads"]) == 1
    table.upsert(make_changes_table((1, 4, 40)))
    assert_rows(table.read(), [(2, 0, MAX_OPEN_LOADS - 1)])


def test_buckets_are_compacted_independently_by_size(
    spark, tmp_path, early_folds, monkeypatch
):
    monkeypatch.setattr(stored_tables, "SMALL_LOAD_BYTES", 4096)
    table = GroupTable(spark, tmp_path, ["bucket", "key"], ["bucket"])
    table.upsert(
        spark.range(0, 5000, 1, 1).selectExpr(
            "least(id, 1) AS bucket", "id AS key", "id AS value"
        )
    )
    for load_no, small_bucket_loads, large_bucket_loads in [
        (1, [1, 2], [1, 2]),
        (2, [4], [1, 2, 3]),
        (3, [4, 5], [1, 6]),
    ]:
        table.upsert(
            spark.range(0, 2, 1, 1).selectExpr(
                "id AS bucket", "id AS key", f"{-load_no}L AS value"
            )
        )
        assert table.versions.current().info["buckets"] == {
            "bucket=0": small_bucket_loads,
            "bucket=1": large_bucket_loads,
        }
    assert_rows(
        table.read(),
        [(min(key, 1), key, -3 if key < 2 else key) for key in range(5000)],
    )


def test_small_loads_do_not_rewrite_a_large_partition(spark, tmp_path, early_folds):
    table = PartitionedTable(spark, tmp_path, ["day", "id"])
    table.upsert(spark.range(0, 5000, 1, 1).selectExpr("1 AS day", "id", "id AS value"))
    for load_no in (1, 2, 3):
        affected_df = table.upsert(
            spark.sql(f"SELECT 1 AS day, {load_no}L AS id, {-load_no}L AS value")
        )
    assert table.versions.current().info["loads"] == {"part=1": [1, 5]}
    assert_rows(
        affected_df, [(1, key, -key if key <= 3 else key) for key in range(5000)]
    )
