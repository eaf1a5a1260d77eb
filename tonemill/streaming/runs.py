"""Streaming jobs that monitor training runs from their logs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tonemill.operators.batch_metrics import IS_VALID_BATCH_SQL
from tonemill.operators.learning_curves import (
    VALIDATION_TAGS,
    get_best_epoch_by_stage,
    build_epoch_history,
)
from tonemill.operators.selection import get_latest_per_key
from tonemill.session import ship_package
from tonemill.sources.stored_tables import KeyedTable
from tonemill.streaming.jobs import StreamConfig, StreamJob, start_update_query

# Batch numbers are bucketed into ranges of this size (the ``stretch`` column) to spread a long run across tasks.
BATCHES_PER_BUCKET = 1 << 16
UNIX_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
TOTALS_SCHEMA = "epoch int, n_batches long, last_batch_no long, last_micros long, loss_sum double, correct long, judged long"


class StretchTotals(NamedTuple):
    """Running totals for one bucket of batches, covering the latest epoch seen in that bucket."""

    epoch: int = -1
    n_batches: int = 0
    last_batch_no: int = 0
    last_micros: int = -(1 << 63)
    loss_sum: float = 0.0
    correct: int = 0
    judged: int = 0

    def plus(self, batches_pdf: pd.DataFrame) -> "StretchTotals":
        return StretchTotals(
            self.epoch,
            self.n_batches + len(batches_pdf),
            max(self.last_batch_no, int(batches_pdf["batch_no"].max())),
            max(self.last_micros, int(batches_pdf["micros"].max())),
            self.loss_sum + float(batches_pdf["loss"].sum(skipna=False)),
            self.correct + int(batches_pdf["correct"].sum()),
            self.judged + int(batches_pdf["judged"].sum()),
        )


def track_progress(
    batch_log_df: DataFrame, output_dir: str, config: StreamConfig = StreamConfig()
) -> StreamJob:
    """Track each run's current epoch and batch, along with its running training loss and accuracy.

    The state holds a few totals per bucket and one bit per batch for deduplication. Each new epoch
    overwrites the previous epoch's state, so state size does not grow with the number of epochs.
    """
    spark = batch_log_df.sparkSession
    ship_package(spark)
    batches_df = batch_log_df.where(
        f"split = 'train' AND {IS_VALID_BATCH_SQL}"
    ).selectExpr(
        "run_key",
        f"batch_no DIV {BATCHES_PER_BUCKET} AS stretch",
        "epoch",
        "batch_no",
        "loss",
        f"timestampdiff(MICROSECOND, {UNIX_EPOCH_SQL}, ts) AS micros",
        "coalesce(n_correct, 0) AS correct",
        "IF(n_correct IS NULL, 0, n) AS judged",
    )
    totals_df = batches_df.groupBy("run_key", "stretch").applyInPandasWithState(
        _update_progress_state,
        outputStructType=f"run_key long, stretch long, {TOTALS_SCHEMA}",
        stateStructType=f"seen binary, {TOTALS_SCHEMA}",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    totals_table = KeyedTable(spark, f"{output_dir}/stretches", ["run_key", "stretch"])
    progress_table = KeyedTable(spark, f"{output_dir}/progress", ["run_key"])

    def upsert_batch(updates_df: DataFrame) -> None:
        affected_runs_df = totals_table.upsert(updates_df).select("run_key")
        epochs_df = (
            totals_table.read()
            .join(affected_runs_df, "run_key", "left_semi")
            .groupBy("run_key", "epoch")
            .agg(
                F.expr("sum(n_batches) AS n_batches"),
                F.expr("max(last_batch_no) AS last_batch_no"),
                F.expr(
                    f"timestampadd(MICROSECOND, max(last_micros), {UNIX_EPOCH_SQL}) AS last_ts"
                ),
                # NaN becomes null when converted from pandas, so restore it.
                F.expr(
                    "sum(coalesce(loss_sum, double('NaN'))) / sum(n_batches) AS running_loss"
                ),
                F.expr(
                    "try_divide(100D * sum(correct), sum(judged)) AS running_accuracy"
                ),
            )
        )
        progress_table.upsert(get_latest_per_key(epochs_df, ["run_key"], ["epoch"]))

    return StreamJob(
        start_update_query(totals_df, upsert_batch, output_dir, config),
        progress_table.read,
    )


def _update_progress_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add new batches to a bucket's totals, ignoring duplicates and batches from earlier epochs."""
    bitmap, *stored_totals = state.getOption or (b"",)
    totals = StretchTotals(*stored_totals)
    seen = np.zeros(BATCHES_PER_BUCKET, bool)
    seen[: 8 * len(bitmap)] = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for batches_pdf in arrivals:
        if (latest_epoch := int(batches_pdf["epoch"].max())) > totals.epoch:
            totals = StretchTotals(latest_epoch)
            seen = np.zeros_like(seen)
        is_new = (batches_pdf["epoch"] == totals.epoch) & ~seen[
            batches_pdf["batch_no"] % BATCHES_PER_BUCKET
        ]
        if is_new.any():
            new_batches_pdf = batches_pdf[is_new].drop_duplicates("batch_no")
            seen[new_batches_pdf["batch_no"] % BATCHES_PER_BUCKET] = True
            totals = totals.plus(new_batches_pdf)
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"), *totals))
    yield pd.DataFrame(
        [(*key, *totals)], columns=["run_key", "stretch", *StretchTotals._fields]
    )


def track_best_checkpoints(
    metrics_df: DataFrame,
    runs_df: DataFrame,
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamJob:
    """Track each run's best epoch.

    An epoch that is logged again may no longer be the best, so all epochs are stored and the best one is
    recomputed for each run in the micro-batch. Runs that no longer have a best epoch are deleted.
    """
    epochs_table = KeyedTable(
        metrics_df.sparkSession, f"{output_dir}/epochs", ["run_key", "epoch"]
    )
    best_epochs_table = KeyedTable(
        metrics_df.sparkSession,
        f"{output_dir}/best",
        ["run_key"],
        keep="best_epoch IS NOT NULL",
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        affected_runs_df = epochs_table.upsert(updates_df).select("run_key")
        best_epochs_df = get_best_epoch_by_stage(
            epochs_table.read().join(affected_runs_df, "run_key", "left_semi"), runs_df
        )
        best_epochs_table.upsert(
            affected_runs_df.distinct().join(best_epochs_df, "run_key", "left")
        )

    return StreamJob(
        start_update_query(
            build_epoch_history(metrics_df, VALIDATION_TAGS),
            upsert_batch,
            output_dir,
            config,
        ),
        best_epochs_table.read,
    )
