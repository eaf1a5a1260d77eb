import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, collect_tuples
from tonemill.operators import ordering, ranges
from tonemill.operators.ordering import with_position, with_preceding_aggregates
from tonemill.operators.ranges import build_uniform_partitioner, build_key_partitioner
from tonemill.session import changed_settings


@pytest.fixture(params=["one level", "two levels", "two levels without broadcasts"])
def any_levels(spark, request, monkeypatch):
    """Run with default limits, then with limits that force two levels of range bounds and totals on a small table."""
    if request.param != "one level":
        for name, value in {"MAX_CUT_BITS": 2, "TASK_BYTES": 10_000}.items():
            monkeypatch.setattr(ranges, name, value)
        monkeypatch.setattr(ordering, "TOTALS_PER_TASK", 20)
    with changed_settings(
        spark,
        (
            {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            if "without" in request.param
            else {}
        ),
    ):
        yield


def test_running_aggregates_match_sequential_scan_per_group(spark, any_levels):
    rng = random.Random(0)
    groups = ["hot", "hot", "hot", "", None, "rare"]
    data = [
        (rng.choice(groups), (n - 300) ** 5, rng.choice([None, *range(-9, 9)]))
        for n in range(2000)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(data, key=lambda row: (repr(row[0]), row[1])), lambda row: row[0]
    ):
        group_rows, preceding = list(group_rows), []
        for row in group_rows:
            total = sum(value or 0 for *_, value in group_rows)
            expected.append(
                (
                    *row,
                    sum(preceding),
                    min(preceding, default=None),
                    max(preceding, default=None),
                    total,
                )
            )
            preceding += [] if row[2] is None else [row[2]]

    df = spark.createDataFrame(data, "g string, k long, v long")
    aggregates = {"s": ("sum", "v"), "low": ("min", "v"), "high": ("max", "v")}
    assert_rows(
        with_preceding_aggregates(
            df, aggregates, by=["g"], order=["k"], totals={"t": "s"}
        ),
        expected,
    )


def test_with_position_orders_extreme_and_null_keys(spark, any_levels):
    keys = [None, -math.inf, -1e300, -5e-324, 0.0, 0.1, 1e300, math.inf, math.nan]
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "k double")
    assert_rows(
        with_position(df, "pos", order=["k"]),
        [(key, pos) for pos, key in enumerate(keys)],
    )


@pytest.mark.parametrize(
    "first", ["IF(id % 3 = 0, 0, id)", "TIMESTAMP_NTZ '2023-04-01 00:00:00.000007'"]
)
def test_key_partitioner_splits_skewed_leading_key(spark, first):
    df = spark.range(60_000).selectExpr(f"{first} AS a", "id * id AS b")
    sizes = [
        size
        for _, size in collect_tuples(
            build_key_partitioner(df, ["a", "b"])
            .add_to(df, "range")
            .groupBy("range")
            .count()
        )
    ]
    assert max(sizes) < 60_000 / 50


def max_partition_size(df, partitioner, weight="1"):
    tasks = partitioner.add_to(df, "range").groupBy(
        F.expr(f"bigint(range) * {partitioner.n_tasks} DIV {partitioner.count}")
    )
    return tasks.agg(F.expr(f"sum({weight}) AS size")).agg(F.max("size")).first()[0]


def test_max_partition_size_stays_bounded_with_multilevel_partitioning(spark):
    rows_per_task = 1024
    for n_tasks in (256, 1024, 4096):
        df = spark.range(n_tasks * rows_per_task).selectExpr("id * id AS key")
        partitioner = build_key_partitioner(
            df, ["key"], row_bytes=str(ranges.TASK_BYTES // rows_per_task)
        )
        assert partitioner.n_tasks == n_tasks and partitioner.count >= 7 * n_tasks
        assert max_partition_size(df, partitioner) < 1.5 * rows_per_task


def test_partitions_are_balanced_by_bytes_when_large_rows_are_clustered(spark):
    df = spark.range(100_000).selectExpr(
        "id", "IF(id < 5000, 1000000, 1000) AS n_bytes"
    )
    assert (
        max_partition_size(df, build_key_partitioner(df, ["id"], "n_bytes"), "n_bytes")
        < 1.5 * ranges.TASK_BYTES
    )


def test_small_limit_on_large_table_uses_one_task(spark):
    assert build_key_partitioner(spark.range(10**13).limit(5), ["id"]).n_tasks == 1


def test_uniform_partitioner_scales_with_table_size_without_scanning(spark):
    partitioner = build_uniform_partitioner(spark.range(10**13), "id")
    assert (
        8 * 10**13 / partitioner.n_tasks <= ranges.TASK_BYTES
        and partitioner.count >= 8 * partitioner.n_tasks
    )


def test_each_partition_has_contiguous_positions(spark):
    numbered_df = with_position(
        spark.range(80_000).selectExpr("xxhash64(id) AS key"), "pos", order=["key"]
    )
    partition_stats = collect_tuples(
        numbered_df.groupBy(F.spark_partition_id()).agg(
            F.max("pos") - F.min("pos") + 1, F.count("*")
        )
    )
    assert len(partition_stats) > 1 and all(
        span == n_rows for _, span, n_rows in partition_stats
    )
