"""Test the physical plan properties that keep jobs fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_tuples
from tonemill.operators import spreading
from tonemill.operators.neighbours import DISCOUNTED_SMOOTHING, NeighbourModel
from tonemill.operators.ordering import with_position
from tonemill.operators.ranges import build_key_partitioner
from tonemill.queries import (
    batch_log,
    corpus,
    evaluation,
    examples,
    experiments,
    splitting,
    stored_model,
)
from tonemill.queries.inputs import BLOCK_TOKEN_IDS
from tonemill.session import changed_settings
from tonemill.sources.tables import read_table


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        examples.tokenize_corpus,
        examples.tokenize_lowercased,
        examples.pad_truncate,
        corpus.block_yield,
        corpus.padding_cost_report,
        corpus.approx_frequent_tokens,
        corpus.approx_token_length_quantiles,
        stored_model.evaluate_stored_model,
    ],
)
def test_text_udfs_run_once_in_arrow_batches(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    [udf_calls] = re.findall(r"ArrowEvalPython \[(.*?)\]", plan)
    udf_names = re.findall(r"(\w+)\(text", udf_calls)
    assert len(udf_names) == len(set(udf_names))
    assert "BatchEvalPython" not in plan


def test_large_corpus_is_tokenized_without_shuffle(spark, small_dir, monkeypatch):
    monkeypatch.setattr(spreading, "ROW_GROUP_BYTES", 1)
    plan = get_executed_plan(examples.tokenize_corpus(spark, small_dir))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<row_id:bigint,text:string>" in plan


def test_large_corpus_is_evaluated_without_shuffling_text(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(spreading, "ROW_GROUP_BYTES", 1)
    plan = get_executed_plan(stored_model.evaluate_stored_model(spark, small_dir))
    [exchange_child] = re.findall(r"Exchange .*\n(.*)", plan)
    assert "partial_count" in exchange_child and "text" not in exchange_child


def test_range_bounds_keep_plan_small_for_large_tables_and_clusters(spark):
    keys = spark.range(1 << 40, (1 << 40) + 300_000)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        ranges_df = (
            build_key_partitioner(keys, ["id"], row_bytes="1e9")
            .add_to(keys, "range")
            .select("range")
        )
    assert len(ranges_df._jdf.queryExecution().analyzed().toString()) < 100_000
    assert ranges_df.distinct().count() > 4 * 4096


def test_split_assignment_does_not_shuffle_rows(spark, small_dir):
    plan = get_executed_plan(splitting.stage_split_overlap(spark, small_dir))
    assert "hashpartitioning" not in plan
    assert "ReadSchema: struct<row_id:bigint>" in plan


@pytest.mark.parametrize(
    "query", [batch_log.running_metrics, evaluation.prediction_flips]
)
def test_split_filters_are_pushed_down(spark, small_dir, settings, query):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(split,",
        get_executed_plan(query(spark, small_dir)),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(experiments.run_leaderboard(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_with_position_balances_skewed_group_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(80_000).selectExpr("IF(id % 10 = 0, id, -1) AS g", "id")
    by_partition = with_position(df, "pos", by=["g"], order=["id"]).groupBy(
        F.spark_partition_id()
    )
    sizes = [
        size
        for _, size, _ in collect_tuples(by_partition.agg(F.count("*"), F.max("pos")))
    ]
    assert max(sizes) < 2 * 80_000 / 8


def test_frequent_token_pairs_and_contexts_use_skew_joins(spark, settings):
    positions = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "int(IF(id % 2 = 0, 5, id % 50)) AS token",
        "int(IF(id % 2 = 0, 5, id % 51)) AS left_id",
        "int(IF(id % 2 = 0, 5, id % 52)) AS right_id",
    )
    model = NeighbourModel.fit(positions, BLOCK_TOKEN_IDS, DISCOUNTED_SMOOTHING)
    broadcast_join_rows = sorted(collect_tuples(model.score(positions)))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    scored_df = model.score(positions)
    assert get_executed_plan(scored_df).count("SortMergeJoin(skew=true)") == 2
    assert sorted(collect_tuples(scored_df)) == broadcast_join_rows
    assert (
        get_executed_plan(model.predict(positions)).count("SortMergeJoin(skew=true)")
        == 1
    )
