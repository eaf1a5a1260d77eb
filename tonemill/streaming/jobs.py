"""Helpers for starting checkpointed streaming jobs whose progress and state survive restarts.

Rows can arrive weeks late and must still be counted, so the jobs set no watermark. Their state is a
few numbers per key and is stored in RocksDB, on disk rather than on the heap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonemill.session import changed_settings, use_default_settings

# Defaults, applied unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark uses one task per file when listing a micro-batch's input.
PARTITION_DISCOVERY_PARALLELISM_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True, kw_only=True)
class StreamConfig:
    """Trigger interval and state partition count for a streaming job."""

    # Trigger interval, such as "1 minute". If empty, process all available input and then stop.
    every: str = ""
    # Fixed once the checkpoint is created, so size it for the job's expected state growth.
    state_partitions: int = 200

    def __post_init__(self) -> None:
        if self.state_partitions < 1:
            raise ValueError(
                f"state_partitions must be positive, not {self.state_partitions}"
            )


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, config: StreamConfig
) -> StreamingQuery:
    """Start a query with its checkpoint under ``output_dir``, resuming from it if it exists.

    Without a trigger interval, this blocks until the query terminates.
    """
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    # A query copies the session's settings when it starts.
    with (
        use_default_settings(
            spark,
            STATE_SETTINGS
            | {
                PARTITION_DISCOVERY_PARALLELISM_KEY: str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ),
        changed_settings(
            spark, {"spark.sql.shuffle.partitions": str(config.state_partitions)}
        ),
    ):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .start()
        )
        if not config.every:
            query.awaitTermination()
    return query


def start_update_query(
    aggregates_df: DataFrame,
    upsert_batch: Callable[[DataFrame], object],
    output_dir: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's changed rows to ``upsert_batch``.

    The rows contain totals rather than deltas, so replaying a micro-batch after a restart is idempotent.
    """
    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: upsert_batch(updates_df)
    )
    return start(aggregates_df.sparkSession, writer, output_dir, config)
