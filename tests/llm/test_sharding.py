import itertools
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, rows, table, collect_tuples
from tonemill.llm import queries
from tonemill.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_dimensions, bits):
    points = [
        (list(point),)
        for point in itertools.product(range(1 << bits), repeat=n_dimensions)
    ]
    cells_df = spark.createDataFrame(points, "cells array<int>")
    indexes, path = zip(
        *sorted(
            collect_tuples(
                cells_df.select(
                    hilbert_index(F.col("cells"), n_dimensions, bits), "cells"
                )
            )
        )
    )
    assert indexes == tuple(range(len(points)))
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


def test_shards_are_balanced_with_contiguous_slots_in_hilbert_order(spark, any_dir):
    contents = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in table(any_dir, "documents")
    ]
    sharded_df = queries.hilbert_shards(spark, any_dir)
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert_rows(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        expected,
    )
    assignments = sorted(collect_tuples(sharded_df.select("shard", "slot", "curve")))
    sizes = [len(range(shard, len(contents), 8)) for shard in range(8)]
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def test_skewed_cell_is_split_by_id_regardless_of_partitioning(spark):
    skewed_df = spark.range(10).selectExpr(
        "id AS doc_id", "'same' AS source", "double(NULL) AS score"
    )
    for n_partitions, n_shards, sizes in [(1, 3, [4, 3, 3]), (7, 12, [1] * 10)]:
        sharded_df = assign_shards(
            skewed_df.repartition(n_partitions), ["source", "score"], n_shards
        )
        expected = [
            (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
        ]
        assert (
            collect_tuples(sharded_df.orderBy("doc_id").select("shard", "slot"))
            == expected
        )


def test_filter_on_any_dimension_prunes_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(1.5, id % 64) AS skewed", "lpad(id DIV 64, 2, '0') name"
    )
    boxes = rows(
        write_shards(grid_df, str(tmp_path), ["skewed", "name"], 16).read("boxes")
    )
    assert Counter(box["low"]["name"] for box in boxes) == {
        "00": 4,
        "16": 4,
        "32": 4,
        "48": 4,
    }
    assert sum(box["low"]["skewed"] <= 100 for box in boxes) == 4
    filtered_df = read_shards(
        spark, str(tmp_path), {"skewed": (0, 100), "name": ("20", "21")}
    )
    assert filtered_df.count() == 12 * 2
    assert (
        "PartitionFilters: [isnotnull(shard"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_shard_assignments_match_reference(spark, any_dir):
    docs, cells = table(any_dir, "documents"), []
    for name in queries.SHARD_DIMENSIONS:
        non_null = sorted(doc[name] for doc in docs if doc[name] is not None)
        ranks = {
            value: bisect_left(non_null, value) + bisect_right(non_null, value)
            for value in non_null
        }
        cells.append([ranks.get(doc[name], 0) * 128 // len(non_null) for doc in docs])
    cells_df = spark.createDataFrame(
        [(list(point),) for point in zip(*cells)], "cells array<int>"
    )
    indexes = [
        index
        for (index,) in collect_tuples(
            cells_df.select(hilbert_index(F.col("cells"), 3, 8))
        )
    ]
    ordered = sorted(
        zip(indexes, docs),
        key=lambda row: (row[0], row[1]["doc_id"] is not None, row[1]["doc_id"]),
    )
    assignments = [
        (shard, slot) for shard in range(8) for slot in range(len(docs[shard::8]))
    ]
    expected = [
        (doc["doc_id"], index, *assignment)
        for (index, doc), assignment in zip(ordered, assignments)
    ]
    assert_rows(
        queries.hilbert_shards(spark, any_dir).select(
            "doc_id", "curve", "shard", "slot"
        ),
        expected,
    )


def test_files_hold_contiguous_slots_and_filter_skips_files_within_shard(
    spark, tmp_path
):
    grid_df = spark.range(65_536).selectExpr(
        "id AS doc_id", "id % 256 AS x", "id DIV 256 AS y"
    )
    boxes = rows(
        write_shards(grid_df, str(tmp_path), ["x", "y"], 1)
        .read("boxes")
        .orderBy("first_slot")
    )
    assert [box["first_slot"] for box in boxes[1:]] == [
        box["first_slot"] + box["n_rows"] for box in boxes[:-1]
    ]
    filtered_df = read_shards(spark, str(tmp_path), {"x": (0, 9), "y": (0, 9)})
    assert len(filtered_df.collect()) == 100
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1 < len(boxes)
